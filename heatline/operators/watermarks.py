"""Per-row event-time watermarks, computed in batch for auditing disorder.

The watermark before a row is the largest event time among rows earlier in
arrival order (all keys), minus an allowed delay. A running maximum over all
rows would run in one task; ``keyed_scan`` with no key cuts the arrival order
into range buckets, takes each bucket's maximum and carries the maxima of the
earlier buckets, a table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.operators.scan import BUCKET, Scan, keyed_scan


def watermark_before(df: DataFrame, delay: int = 1, seconds: str = "ts_sec",
                     order: str = "seq", out: str = "watermark_sec") -> DataFrame:
    """``out``: max(``seconds``) over rows with a smaller ``order``, minus
    ``delay``; null for the first row. Copies of one ``order`` value are
    dropped first (they are identical). Also adds ``_max_upto``, the maximum
    including the row itself.
    """
    scan = Scan(maxes=[(seconds, "_max_before", False), (seconds, "_max_upto", True)], dedup=True)
    out_df = keyed_scan(df, [], [order], scan)
    return (out_df.withColumn(out, F.col("_max_before") - F.lit(delay))
            .drop("_max_before"))


def overtaken(firsts: DataFrame, lead: int, seconds: str = "ts_sec", order: str = "seq") -> DataFrame:
    """``(seconds, overtaken_at)``: for each event time, the first ``order`` value of a row that is ``lead`` seconds ahead of it or more.

    A row that comes after that place is behind a watermark with a delay of
    ``lead`` seconds. ``firsts`` has the smallest ``order`` value of each event
    time, so only one row per event time is scanned, from the latest back.
    ``~`` turns the order of whole numbers round without an overflow.
    """
    given = firsts.select((-F.col(seconds)).alias("back"), F.lit(0).alias("asks"), F.bitwise_not(order).alias("first"))
    asked = firsts.select((-F.col(seconds) - lead).alias("back"), F.lit(1).alias("asks"), F.lit(None).cast("long").alias("first"))
    scanned = keyed_scan(given.unionByName(asked), [], ["back", "asks"], Scan(maxes=[("first", "upto", True)]))
    found = scanned.where("asks = 1 and upto is not null")
    return found.select((-F.col("back") - lead).alias(seconds), F.bitwise_not("upto").alias("overtaken_at"))


def watermark_audit(df: DataFrame, delay: int = 1, punctuated: bool = False,
                    seconds: str = "ts_sec", order: str = "seq", key: str = "id") -> DataFrame:
    """``(seq, id, event_time, watermark, behind)`` per distinct arrival.

    Bounded disorder: ``watermark`` is the watermark before the row
    (``delay`` 1 s; 0 s for ascending input; 60 s for a periodic assigner).
    Punctuated: every row offers its own time, so ``watermark`` includes the
    row, and ``behind`` compares with the watermark before it.
    """
    x = watermark_before(df, delay=0 if punctuated else delay, seconds=seconds, order=order)
    wm = F.col("_max_upto") if punctuated else F.col("watermark_sec")
    behind = F.coalesce(F.col(seconds) < F.col("watermark_sec"), F.lit(False))
    return x.select(order, key, F.timestamp_seconds(F.col(seconds)).alias("event_time"),
                    F.timestamp_seconds(wm).alias("watermark"), behind.alias("behind"))


def delay_profile(df: DataFrame, seconds: str = "ts_sec", order: str = "seq") -> DataFrame:
    """``(lag, readings, covered)``: how many distinct arrivals are ``lag`` seconds
    behind the largest event time before them, and the share that is no further behind.

    The running total goes over one row per lag, in buckets of an hour.
    """
    before = watermark_before(df, delay=0, seconds=seconds, order=order)
    lag = F.greatest(F.coalesce(F.col("watermark_sec") - F.col(seconds), F.lit(0)), F.lit(0)).cast("long")
    counts = before.groupBy(lag.alias("lag")).agg(F.count(F.lit(1)).alias("readings"))
    total = counts.agg(F.sum("readings")).scalar()
    hours = counts.withColumn(BUCKET, F.floor(F.col("lag") / 3600))
    upto = keyed_scan(hours, [], ["lag"], Scan(sums=[("readings", "upto")]))
    return upto.select("lag", "readings", (F.col("upto") / total).alias("covered"))


def late_rows(df: DataFrame, size: int = 10, delay: int = 1, seconds: str = "ts_sec",
              order: str = "seq", key: str = "id") -> DataFrame:
    """Rows a ``delay``-second watermark drops from ``size``-second tumbling
    windows: the watermark before the row is at or past its window's end.
    """
    x = watermark_before(df, delay=delay, seconds=seconds, order=order)
    end = (F.floor(F.col(seconds) / size) * size + size).cast("bigint")
    return (x.withColumn("window_end", end)
            .where(F.col("watermark_sec") >= F.col("window_end"))
            .select(order, key, seconds, "window_end", F.col("watermark_sec").alias("watermark")))
