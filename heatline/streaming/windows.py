"""Streaming window minima with a per-row event-time watermark.

The watermark before a row is the largest event time of all earlier rows (in
arrival order, all keys) minus the allowed delay; a row joins a window unless
that watermark has reached the window's end. Spark's built-in watermark moves
only between micro-batches, so a micro-batch would accept rows that arrive
after a window closed within the same batch. Here each micro-batch is
processed with the batch operators, which compute the watermark row by row:

1. the batch's per-row watermark: the running maximum within the batch
   (``watermark_before``), raised to the maximum carried from earlier
   batches;
2. the row's windows minus those already closed for it, reduced to one
   minimum per key and window, and merged with the open windows carried from
   the previous batch;
3. windows whose end the new watermark has reached are final: they are
   written once and dropped from the state; the rest is the new state.

State (open windows and the maximum event time) is a versioned table, one
version per batch id, so a replayed batch starts again from the same state.
Open windows are bounded by keys times windows per watermark delay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heatline.operators.watermarks import watermark_before
from heatline.operators.windows import window_column
from heatline.streaming.runner import VersionedTable, drain, read_batches, write_batch

WINDOW_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("min_temperature", T.DoubleType()),
])
META_SCHEMA = T.StructType([T.StructField("max_ts", T.LongType())])
#: Bytes of files to put in a micro-batch. A task sorts its share of the micro-batch's rows
#: and keeps their windows, up to three for each row, so this bounds its memory.
BATCH_BYTES = 256 << 20


def _min_windows(df: DataFrame) -> DataFrame:
    return (df.groupBy("id", "window_start", "window_end")
            .agg(F.min("min_temperature").alias("min_temperature")))


def window_min_step(spark: SparkSession, out_dir: str, size: str | int, slide: str | int | None = None, delay: int = 1,
                    key: str = "id", order: str = "seq", seconds: str = "ts_sec",
                    value: str = "temperature", keep_late: bool = False) -> Callable[[DataFrame, int], None]:
    """A function that adds a micro-batch, given with its id, to the windowed minimum under ``out_dir``.

    Micro-batches must come in the order of ``order``. Closed windows go to
    ``<out_dir>/windows``. Call ``flush_open_windows`` once input has ended. With
    ``keep_late``, the minima of rows that came after their window had closed go to
    ``<out_dir>/late``, for ``window_corrections``."""
    state = VersionedTable(spark, f"{out_dir}/_state", WINDOW_SCHEMA)
    meta = VersionedTable(spark, f"{out_dir}/_meta", META_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(order, key, seconds, value).where(F.col(seconds).isNotNull())
        prev_meta = meta.before(batch_id)
        prev_max = prev_meta.first().max_ts if prev_meta is not None else None
        prev_state = state.before(batch_id)
        x = watermark_before(rows, delay=0, seconds=seconds, order=order, out="_wm")
        wm = F.greatest(F.col("_wm"), F.lit(prev_max).cast("bigint")) - F.lit(delay)
        w = window_column(F.timestamp_seconds(F.col(seconds)), size, slide)
        on_time = F.col("_wm").isNull() | (F.col("_wm") < F.unix_seconds("window_end"))
        pairs = x.select(key, value, wm.alias("_wm"), w.alias("w")).select(
            F.col(key).alias("id"), F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            F.col(value).alias("min_temperature"), "_wm")
        fresh = pairs.where(on_time).drop("_wm")
        if keep_late:
            write_batch(_min_windows(pairs.where(~on_time)), f"{out_dir}/late", batch_id)
        merged = _min_windows(fresh if prev_state is None
                              else fresh.unionByName(prev_state)).persist()
        batch_max = rows.agg(F.max(seconds)).first()[0]
        new_max = max(v for v in (prev_max, batch_max) if v is not None) \
            if (prev_max is not None or batch_max is not None) else None
        try:
            if new_max is None:
                closed, still_open = merged.limit(0), merged
            else:
                end_sec = F.unix_seconds("window_end")
                closed = merged.where(end_sec <= F.lit(new_max - delay))
                still_open = merged.where(end_sec > F.lit(new_max - delay))
            write_batch(closed, f"{out_dir}/windows", batch_id)
            state.write(still_open, batch_id)
            meta.write(spark.createDataFrame([(new_max,)], META_SCHEMA), batch_id)
        finally:
            merged.unpersist()

    return process


def window_min_stream(stream: DataFrame, out_dir: str, checkpoint: str, size: str | int, slide: str | int | None = None, **settings) -> StreamingQuery:
    """Run ``window_min_step`` over the micro-batches of ``stream``."""
    step = window_min_step(stream.sparkSession, out_dir, size, slide, **settings)
    return drain(stream.writeStream.foreachBatch(step), checkpoint)


def flush_open_windows(spark: SparkSession, out_dir: str) -> None:
    """At the end of input, emit the windows that are still open."""
    open_now = VersionedTable(spark, f"{out_dir}/_state", WINDOW_SCHEMA).latest()
    if open_now is not None:
        open_now.write.mode("overwrite").parquet(f"{out_dir}/open_at_end")


def emitted_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window emitted: closed ones, then those open at the end."""
    closed = read_batches(spark, f"{out_dir}/windows", WINDOW_SCHEMA)
    try:
        tail = spark.read.schema(WINDOW_SCHEMA).parquet(f"{out_dir}/open_at_end")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return closed
    return closed.unionByName(tail)



WINDOW_KEY = ["id", "window_start", "window_end"]


def window_corrections(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed windows whose minimum late rows change: ``id, window_start, window_end, published, corrected``.

    ``published`` is null where only late rows reached the window.
    """
    late = _min_windows(read_batches(spark, f"{out_dir}/late", WINDOW_SCHEMA)).withColumnRenamed("min_temperature", "late")
    published = read_batches(spark, f"{out_dir}/windows", WINDOW_SCHEMA).withColumnRenamed("min_temperature", "published")
    both = late.join(published, WINDOW_KEY, "left").withColumn("corrected", F.least("late", "published"))
    return both.where(~F.col("corrected").eqNullSafe(F.col("published"))).select(*WINDOW_KEY, "published", "corrected")


def corrected_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window emitted, with the minimum over all its rows, late ones included."""
    changes = window_corrections(spark, out_dir).drop("published")
    minimum = F.when(F.col("corrected").isNotNull(), F.col("corrected")).otherwise(F.col("min_temperature"))
    return emitted_windows(spark, out_dir).join(changes, WINDOW_KEY, "full").select(*WINDOW_KEY, minimum.alias("min_temperature"))
