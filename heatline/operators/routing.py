"""Filters, tags, side outputs and merges of reading streams.

Every function takes and returns a DataFrame and works the same on a batch or
a streaming frame. Routing predicates are strict (``>``, ``<``) and a NaN or
null temperature takes the "otherwise" branch, so no row is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above(c: Column, threshold: float) -> Column:
    """``c > threshold`` that is false (never null) for NaN and null."""
    return F.coalesce((c > F.lit(threshold)) & ~F.isnan(c), F.lit(False))


def below(c: Column, threshold: float) -> Column:
    """``c < threshold``, false for NaN and null."""
    return F.coalesce((c < F.lit(threshold)) & ~F.isnan(c), F.lit(False))


def filter_prefix(df: DataFrame, prefix: str = "sensor_1", col: str = "id") -> DataFrame:
    """Rows whose ``col`` starts with ``prefix`` (case-sensitive)."""
    return df.where(F.col(col).startswith(prefix))


def split_tag(df: DataFrame, threshold: float = 30.0, col: str = "temperature",
              high: str = "high", low: str = "low", out: str = "tag") -> DataFrame:
    """Tag each row ``high`` when ``col > threshold`` (not NaN), else ``low``."""
    return df.withColumn(out, F.when(above(F.col(col), threshold), F.lit(high)).otherwise(F.lit(low)))


def select_tags(df: DataFrame, tags: Sequence[str], col: str = "tag") -> DataFrame:
    """Rows carrying any of ``tags``."""
    return df.where(F.col(col).isin(list(tags)))


def side_output(df: DataFrame, threshold: float = 32.0, col: str = "temperature",
                id_col: str = "id", prefix: str = "freezing alert for ") -> tuple[DataFrame, DataFrame]:
    """Split into ``(main, side)``: side rows are strictly below ``threshold``.

    Side rows carry ``message = prefix + id``; every row lands in exactly one
    of the two frames (NaN and null go to main).
    """
    is_side = below(F.col(col), threshold)
    main = df.where(~is_side)
    side = df.where(is_side).withColumn("message", F.concat(F.lit(prefix), F.col(id_col)))
    return main, side


def route_side_output(df: DataFrame, threshold: float = 32.0, col: str = "temperature",
                      id_col: str = "id", prefix: str = "freezing alert for ") -> DataFrame:
    """One frame with ``output`` in {main, side} and the side ``message``."""
    is_side = below(F.col(col), threshold)
    return df.select("*",
                     F.when(is_side, F.lit("side")).otherwise(F.lit("main")).alias("output"),
                     F.when(is_side, F.concat(F.lit(prefix), F.col(id_col))).alias("message"))


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def connect_comap(high: DataFrame, low: DataFrame, status_high: str = "warning",
                  status_low: str = "health", keep_low: Sequence[str] = ("id",)) -> DataFrame:
    """Map two inputs separately and merge them; not a join.

    High rows keep their columns and get ``status_high``; low rows keep only
    ``keep_low`` (other columns null) and get ``status_low``.
    """
    h = high.withColumn("status", F.lit(status_high))
    lo = low.select(*keep_low).withColumn("status", F.lit(status_low))
    return h.unionByName(lo, allowMissingColumns=True)


def labelled(df: DataFrame, label: str, col: str = "label") -> DataFrame:
    """Mark a branch before it shares an output with other branches."""
    return df.withColumn(col, F.lit(label))
