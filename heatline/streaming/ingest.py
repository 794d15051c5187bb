"""Streaming ingest: landing-file lines and queue records to typed tables.

Each micro-batch is parsed once (persisted while both outputs are written):
good rows go to the readings table, bad rows unchanged to a quarantine table.
Both writes replace the batch's own folder, and the stream checkpoint records
which input was consumed, so a stop and restart neither loses nor repeats a
line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatline.operators import ingest
from heatline.streaming.runner import drain, write_batch


def _split_writer(good_dir: str, bad_dir: str, parse, good_cols: list[str], bad_cols: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist()
        try:
            write_batch(ingest.good_readings(parsed, good_cols), good_dir, batch_id)
            write_batch(ingest.bad_lines(parsed, bad_cols), bad_dir, batch_id)
        finally:
            parsed.unpersist()
    return write


def ingest_lines(lines: DataFrame, out_dir: str, checkpoint: str,
                 key_cols: tuple[str, ...] = ("line_id",),
                 raw_cols: tuple[str, ...] = ("line_id", "file", "line_no", "value")) -> StreamingQuery:
    """Parse a stream of lines into ``<out_dir>/readings`` (``key_cols`` plus
    ``id, ts_sec, temperature``) and ``<out_dir>/quarantine`` (``raw_cols``).
    """
    writer = lines.writeStream.foreachBatch(_split_writer(
        f"{out_dir}/readings", f"{out_dir}/quarantine", ingest.with_parsed,
        list(key_cols), list(raw_cols)))
    return drain(writer, checkpoint)


FEED_KEY = ["partition_id", "record_offset", "record_time"]
FEED_RAW = ["topic", "partition_id", "record_offset", "record_time", "value"]


def ingest_feed(records: DataFrame, out_dir: str, checkpoint: str,
                topic: str = "sensor.readings") -> StreamingQuery:
    """Parse queue records of ``topic`` into ``<out_dir>/readings`` and
    quarantine null, undecodable and unparsable records with their topic,
    partition and offset. Output rows are keyed by (partition, offset), so
    each record lands once across restarts.
    """
    def parse(batch: DataFrame) -> DataFrame:
        return ingest.parse_feed(batch, topic)

    writer = records.writeStream.foreachBatch(_split_writer(
        f"{out_dir}/readings", f"{out_dir}/quarantine", parse, FEED_KEY, FEED_RAW))
    return drain(writer, checkpoint)


def raw_sources(lines: DataFrame, records: DataFrame, topic: str = "sensor.readings") -> DataFrame:
    """Lines and queue records, unparsed, in one frame labelled by source.

    Record values are decoded as UTF-8 with each invalid sequence replaced by
    U+FFFD; lines pass unchanged.
    """
    file_rows = lines.select(F.lit("file source").alias("label"),
                             F.lit(None).cast("int").alias("partition_id"),
                             F.col("line_id").alias("origin"), "value")
    feed_rows = (records.where(F.col("topic") == topic)
                 .select(F.lit("kafka source").alias("label"), "partition_id",
                         F.col("record_offset").alias("origin"),
                         F.make_valid_utf8(F.col("value").cast("string")).alias("value")))
    return reduce(DataFrame.unionByName, [file_rows, feed_rows])


def write_raw_sources(lines: DataFrame, records: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Stream both sources into one parquet table partitioned by label (the
    file sink's commit log makes each micro-batch land exactly once)."""
    writer = (raw_sources(lines, records).writeStream.format("parquet")
              .option("path", out_dir).partitionBy("label"))
    return drain(writer, checkpoint)
