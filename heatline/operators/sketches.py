"""Approximate distinct counts and heavy hitters with mergeable sketches.

All three run as ordinary Spark aggregates: each task builds a sketch of its
rows, sketches are merged after the shuffle, and no exact distinct set or
full count table is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: Column, rsd: float = 0.005) -> Column:
    """HyperLogLog++ estimate with relative standard deviation ``rsd``.

    At 0.005 the estimate is within 2% with far more than 95% probability.
    """
    return F.approx_count_distinct(c, rsd).cast("double")


def approx_top(df: DataFrame, col: str, k: int = 100, max_items_tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with estimated counts.

    Uses Spark's frequent-items sketch (``approx_top_k``). With ``m`` items
    tracked the count error is at most about ``3.5 N / m`` for ``N`` rows, so
    100,000 keeps it below ``0.0001 N``; fewer distinct values than that are
    counted exactly.
    """
    top = F.expr(f"approx_top_k(`{col}`, {k}, {max_items_tracked})")
    return (df.agg(top.alias("top"))
            .select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias(col), F.col("t.count").cast("bigint").alias("count")))


def distinct_per_window(df: DataFrame, key: str, event_time: Column, size: str,
                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``key`` values per tumbling window of ``size``."""
    return (df.groupBy(F.window(event_time, size).alias("w"))
            .agg(approx_distinct(F.col(key), rsd).alias("distinct"))
            .select(F.col("w.start").alias("window_start"), "distinct"))
