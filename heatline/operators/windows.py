"""Event-time windows over readings: tumbling, sliding and offset windows.

Windows are half-open and aligned to the epoch (shifted by ``offset``).
Minimum temperatures ignore nulls (null when all are null) and rank NaN above
every number, which is Spark's ``min``. The grouped minimum has a map-side
partial step, so hot sensors are reduced on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.operators.scan import Scan, keyed_scan


def _seconds(duration: str | int) -> int:
    """``"15 seconds"``, ``"-8 hours"``, ``"1 day"`` or a number of seconds."""
    if isinstance(duration, int):
        return duration
    n, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return int(n) * scale[unit.rstrip("s")]


def _interval(sec: int) -> str:
    return f"{sec} seconds"


def window_column(event_time: Column, size: str | int, slide: str | int | None = None,
                  offset: str | int = 0) -> Column:
    """Spark's ``window`` with the offset taken modulo the slide."""
    size_s = _seconds(size)
    slide_s = _seconds(slide) if slide is not None else size_s
    start = _seconds(offset) % slide_s
    return F.window(event_time, _interval(size_s), _interval(slide_s), _interval(start))


def window_min(df: DataFrame, size: str | int, slide: str | int | None = None,
               offset: str | int = 0, key: str = "id", seconds: str = "ts_sec",
               value: str = "temperature") -> DataFrame:
    """``(key, window_start, window_end, min_<value>)`` per key and window."""
    w = window_column(F.timestamp_seconds(F.col(seconds)), size, slide, offset)
    return (df.groupBy(key, w.alias("w"))
            .agg(F.min(value).alias(f"min_{value}"))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), f"min_{value}"))


def tumbling_min(df: DataFrame, size: str | int = "10 seconds", **kw) -> DataFrame:
    return window_min(df, size, None, **kw)


def sliding_min(df: DataFrame, size: str | int = "15 seconds",
                slide: str | int = "5 seconds", **kw) -> DataFrame:
    return window_min(df, size, slide, **kw)


def offset_window_min(df: DataFrame, size: str | int = "1 day", offset: str | int = "-8 hours",
                      **kw) -> DataFrame:
    """Day windows in a local zone: an offset of -8 h starts days at 16:00 UTC."""
    return window_min(df, size, None, offset, **kw)


def freezing_windows(df: DataFrame, size: str | int = "1 hour", threshold: float = 32.0,
                     key: str = "id", seconds: str = "ts_sec", value: str = "temperature",
                     seq: str = "seq") -> DataFrame:
    """Windows whose minimum is strictly below ``threshold``, with the number
    of distinct readings (``seq``) that carry a value.
    """
    w = window_column(F.timestamp_seconds(F.col(seconds)), size)
    valued = df.where(F.col(value).isNotNull()).dropDuplicates([seq, key])
    agg = (valued.groupBy(key, w.alias("w"))
           .agg(F.min(value).alias("min_temperature"), F.count(F.lit(1)).alias("readings")))
    return (agg.where((F.col("min_temperature") < F.lit(threshold)) & ~F.isnan("min_temperature"))
            .select(key, F.col("w.start").alias("window_start"), "min_temperature", "readings"))


def hourly_mean(df: DataFrame, key: str = "id", seconds: str = "ts_sec", value: str = "temperature",
                seq: str = "seq") -> DataFrame:
    """``(key, hour_start, held_seconds, mean_<value>)``: each hour's mean, weighted by how long every value held.

    A value holds until the key's next reading in event time, also into later
    hours. Only finite values count, and of several in one second the last to
    arrive. Hours without a reading of the key have no row. ``held_seconds`` is
    below 3600 only where the key's first reading lies within the hour.
    """
    finite = df.where(F.abs(value) < float("inf"))
    latest = finite.groupBy(key, seconds).agg(F.max_by(value, seq).alias("_value")).withColumn("_time", F.col(seconds))
    x = keyed_scan(latest, [key], [seconds], Scan(prevs=[("_value", "_held"), ("_time", "_since")]))
    start = F.floor(F.col(seconds) / 3600) * 3600
    # Before each reading, the previous value held; after the hour's last reading, that one does.
    before = F.when(F.col("_since").isNotNull(), F.col(seconds) - F.greatest("_since", start))
    sums = x.groupBy(key, start.alias("_start")).agg(
        F.coalesce(F.sum(before), F.lit(0)).alias("_seconds"), F.coalesce(F.sum(before * F.col("_held")), F.lit(0.0)).alias("_sum"),
        F.max(seconds).alias("_last"), F.max_by("_value", seconds).alias("_last_value"))
    rest = F.col("_start") + 3600 - F.col("_last")
    held = F.col("_seconds") + rest
    return sums.select(key, F.timestamp_seconds("_start").alias("hour_start"), held.alias("held_seconds"),
                       ((F.col("_sum") + rest * F.col("_last_value")) / held).alias(f"mean_{value}"))


def hour_start(seconds: Column) -> Column:
    """The epoch-aligned hour holding ``seconds``, as a timestamp."""
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)
