"""Runs of neighbouring readings merged into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.operators.scan import Scan, keyed_scan


def episodes_below(df: DataFrame, threshold: float, key: str = "id", seconds: str = "ts_sec",
                   seq: str = "seq", value: str = "temperature") -> DataFrame:
    """One row per longest run of a key's readings that are all below ``threshold``.

    Readings are taken in event-time order, ties by ``seq``; copies count once,
    null and NaN values not at all. All readings of a run have the same number
    of readings at or above the threshold before them, so that running count
    names the run, and the runs are plain aggregates.
    """
    valued = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    valued = valued.withColumn("_ends", (F.col(value) >= threshold).cast("int"))
    placed = keyed_scan(valued, [key], [seconds, seq], Scan(count="_place", sums=[("_ends", "_run")], dedup=True))
    return (placed.where(F.col(value) < threshold).groupBy(key, "_run")
            .agg(F.min_by(seq, "_place").alias(f"first_{seq}"), F.min(seconds).alias("start_ts"),
                 F.max(seconds).alias("end_ts"), F.count(F.lit(1)).alias("readings"),
                 F.min(value).alias(f"min_{value}"))
            .drop("_run"))
