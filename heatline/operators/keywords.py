"""Words that set one text apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keywords(lines: DataFrame, k: int = 10, source: str = "source", text: str = "value") -> DataFrame:
    """``(source, rank, word, count, score)``: the ``k`` best words of each source.

    A word's score in a source is its count there times ``ln(N / n)``, if ``n``
    of all ``N`` sources have it; words of every source score 0 and are left
    out. Words stand between spaces and are compared as they are. Equal scores
    go by the word.

    Occurrences are counted before anything is joined, so a very common word
    takes part with one row per source only.
    """
    words = lines.select(source, F.explode(F.split(text, " ")).alias("word")).where("word != ''")
    counts = words.groupBy(source, "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("sources"))
    everywhere = lines.agg(F.count_distinct(source)).scalar()
    # Rounded, so that scores that are equal but for their last bits tie.
    score = F.round(F.col("count") * F.log(everywhere / F.col("sources")), 10)
    scored = counts.join(spread, "word").select(source, "word", "count", score.alias("score")).where("score > 0")
    best = Window.partitionBy(source).orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(source, "rank", "word", "count", "score"))
