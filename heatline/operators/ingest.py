"""Turning raw lines and queue records into typed readings.

Parsing is a column expression (``heatline.functions.parse_reading``), so a
good/bad split is two filters over one projection and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.parsing import decode_utf8, parse_reading


def with_parsed(df: DataFrame, line: str = "value", out: str = "_parsed") -> DataFrame:
    """Add ``out``: the parsed reading struct, null for a bad line."""
    return df.withColumn(out, parse_reading(F.col(line)))


def good_readings(parsed: DataFrame, keep: list[str], out: str = "_parsed") -> DataFrame:
    """Rows that parsed, as ``keep`` columns plus ``id, ts_sec, temperature``."""
    return (parsed.where(F.col(out).isNotNull())
            .select(*keep, f"{out}.id", f"{out}.ts_sec", f"{out}.temperature"))


def bad_lines(parsed: DataFrame, keep: list[str], out: str = "_parsed") -> DataFrame:
    """Rows that did not parse, with ``keep`` columns unchanged."""
    return parsed.where(F.col(out).isNull()).select(*keep)


def decode_feed(records: DataFrame, topic: str | None = "sensor.readings",
                out: str = "text") -> DataFrame:
    """Queue records with ``out``: the value as UTF-8 text, null when the value
    is null or not valid UTF-8. Keeps only ``topic`` unless it is None.
    """
    x = records if topic is None else records.where(F.col("topic") == topic)
    return x.withColumn(out, decode_utf8(F.col("value")))


def parse_feed(records: DataFrame, topic: str | None = "sensor.readings") -> DataFrame:
    """Decoded and parsed queue records (``_parsed`` null for bad records)."""
    return with_parsed(decode_feed(records, topic), "text")


def deliveries(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Landing lines and queue records in one frame: where each came from and its text.

    ``channel`` is ``file`` or ``queue``, ``place`` the file or the topic and
    partition, ``position`` the line number or offset. ``text`` is null if the
    record has no value or one that isn't UTF-8; ``raw`` is the value as it came.
    """
    from_files = lines.select(F.lit("file").alias("channel"), F.col("file").alias("place"), F.col("line_no").cast("long").alias("position"),
                              F.col("value").alias("text"), F.col("value").cast("binary").alias("raw"))
    from_queue = decode_feed(records, None).select(
        F.lit("queue").alias("channel"), F.concat_ws("/", "topic", "partition_id").alias("place"),
        F.col("record_offset").alias("position"), "text", F.col("value").alias("raw"))
    return from_files.unionByName(from_queue)


def measurements(parsed: DataFrame, out: str = "_parsed") -> DataFrame:
    """One row per distinct reading among parsed ``deliveries``, with the number of times each channel brought it.

    -0.0 equals 0.0 here, and NaN equals NaN.
    """
    good = parsed.where(F.col(out).isNotNull()).select("channel", f"{out}.*")
    return (good.groupBy("id", "ts_sec", (F.col("temperature") + 0.0).alias("temperature"))
            .agg(F.count_if(F.col("channel") == "file").alias("file_deliveries"),
                 F.count_if(F.col("channel") == "queue").alias("queue_deliveries")))


def quality_counts(parsed: DataFrame, group: list[str], out: str = "_parsed") -> DataFrame:
    """Per group: lines, good and bad counts (lines = good + bad)."""
    good = F.col(out).isNotNull().cast("long")
    return (parsed.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(good).alias("good"))
            .withColumn("bad", F.col("lines") - F.col("good")))


def line_and_record_values(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Landing lines and queue records of all topics as ``topic, partition_id, position, text, raw``.

    Lines have no topic or partition, and their id as position. ``text`` is null
    if a record has no value or one that isn't UTF-8.
    """
    from_files = lines.select(F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition_id"),
                              F.col("line_id").alias("position"), F.col("value").alias("text"), F.col("value").cast("binary").alias("raw"))
    return from_files.unionByName(decode_feed(records, None).select(
        "topic", "partition_id", F.col("record_offset").alias("position"), "text", F.col("value").alias("raw")))
