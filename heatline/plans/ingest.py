"""Ingest checks over landing-file lines and queue records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.operators import ingest
from heatline.sources.tables import read_table


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-file lines the reading parser rejects, unchanged."""
    lines = read_table(spark, folder, "sensor_lines")
    return ingest.bad_lines(ingest.with_parsed(lines), ["line_id", "file", "line_no", "value"])


def ingest_quality_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: lines, good lines and bad lines."""
    lines = read_table(spark, folder, "sensor_lines").select("file", "value")
    return ingest.quality_counts(ingest.with_parsed(lines), ["file"]).select("file", "lines", "good", "bad")


def feed_quality_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: records, tombstones, bad and good values, offsets."""
    feed = read_table(spark, folder, "sensor_feed").select("topic", "partition_id", "record_offset", "value")
    parsed = ingest.parse_feed(feed, topic=None)
    is_null = F.col("value").isNull()
    good = F.col("_parsed").isNotNull()
    return (parsed.groupBy("topic", "partition_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(is_null.cast("long")).alias("null_values"),
                 F.sum((~is_null & ~good).cast("long")).alias("bad_values"),
                 F.sum(good.cast("long")).alias("good"),
                 F.min("record_offset").alias("min_offset"),
                 F.max("record_offset").alias("max_offset")))


# The reading parser in SQL, over a relation ``src(value, ...)``.
def parsed_sql(src: str, value: str = "value") -> str:
    trim = "regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"""
(SELECT *,
   len(string_split({value}, ',')) >= 3
   AND regexp_full_match(f_ts, '[+-]?[0-9]+') AND try_cast(f_ts AS BIGINT) IS NOT NULL
   AND regexp_full_match(f_t, '[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
   AND try_cast(f_t AS DOUBLE) IS NOT NULL AS good,
   try_cast(f_ts AS BIGINT) AS p_ts, try_cast(f_t AS DOUBLE) AS p_t
 FROM (SELECT *, {trim.format(f"string_split({value}, ',')[1]")} AS f_id,
                 {trim.format(f"string_split({value}, ',')[2]")} AS f_ts,
                 {trim.format(f"string_split({value}, ',')[3]")} AS f_t
       FROM {src}))
"""


QUARANTINED_LINES_SQL = f"""
SELECT line_id, file, line_no, value FROM {parsed_sql("sensor_lines")} p
WHERE NOT coalesce(good, false)
"""

INGEST_QUALITY_PER_FILE_SQL = f"""
SELECT file, count(*) AS lines, count(*) FILTER (WHERE coalesce(good, false)) AS good,
       count(*) FILTER (WHERE NOT coalesce(good, false)) AS bad
FROM {parsed_sql("sensor_lines")} p GROUP BY file
"""

FEED_QUALITY_PER_PARTITION_SQL = f"""
SELECT topic, partition_id, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT coalesce(good, false)) AS bad_values,
       count(*) FILTER (WHERE coalesce(good, false)) AS good,
       min(record_offset) AS min_offset, max(record_offset) AS max_offset
FROM {parsed_sql("(SELECT *, try(decode(value)) AS text FROM sensor_feed)", "text")} p
GROUP BY topic, partition_id
"""
