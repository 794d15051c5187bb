"""Word queries over ``text_lines``: tokens, counts and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.operators import aggregates, sketches
from heatline.operators.keywords import keywords
from heatline.operators.scan import BUCKET, with_order_bucket
from heatline.sources.tables import read_table


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "text_lines").select("line_id", "value")
    return aggregates.tokenize(lines, "value", keep=["line_id"], pos="pos", token="token")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    return _tokens(spark, folder).select("line_id", "pos", "token")


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each token occurrence with the count of its word so far, in line order."""
    # The buckets of the scan are cut over lines, which are fewer than tokens.
    lines = with_order_bucket(read_table(spark, folder, "text_lines").select("line_id", "value"), "line_id")
    t = aggregates.tokenize(lines, "value", keep=["line_id", BUCKET], token="word")
    return (aggregates.running_word_count(t, "word", ["line_id", "pos"])
            .select("line_id", "pos", "word", "count"))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every distinct token."""
    return aggregates.word_count(_tokens(spark, folder), "token")


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct tokens, within 2%."""
    return _tokens(spark, folder).agg(sketches.approx_distinct(F.col("token")).alias("distinct_words"))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent tokens with counts within 0.0001 of all tokens."""
    top = sketches.approx_top(_tokens(spark, folder), "token", k=100)
    return top.select(F.col("token").alias("word"), "count")


def source_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return keywords(read_table(spark, folder, "text_lines"))


# Tokens in SQL: split the line without trailing spaces at single spaces; a
# non-empty line of only spaces has none.
_TOKENS = """
WITH l AS (SELECT line_id, value, rtrim(value, ' ') AS s FROM text_lines),
t AS (SELECT line_id, unnest(string_split(s, ' ')) AS token,
             unnest(range(len(string_split(s, ' ')))) AS pos
      FROM l WHERE NOT (value <> '' AND s = ''))
"""

TOKENIZE_SQL = _TOKENS + "SELECT line_id, pos, token FROM t"

RUNNING_WORD_COUNT_SQL = _TOKENS + """
SELECT line_id, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS count
FROM t
"""

WORD_COUNT_SQL = _TOKENS + "SELECT token AS word, count(*) AS count FROM t GROUP BY token"

SOURCE_KEYWORDS_SQL = """
WITH w AS (SELECT source, unnest(string_split(value, ' ')) AS word FROM text_lines),
c AS (SELECT source, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
s AS (SELECT source, word, count, round(count * ln((SELECT count(DISTINCT source) FROM text_lines)
                                                   / count(*) OVER (PARTITION BY word)), 10) AS score FROM c)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS rank, word, count, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
