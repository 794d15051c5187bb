"""Typed readings: event time and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, seconds: str = "ts_sec", out: str = "event_time") -> DataFrame:
    """``out``: the epoch seconds as a timestamp (an instant, zone-free)."""
    return df.withColumn(out, F.timestamp_seconds(F.col(seconds)))


def dedup_readings(df: DataFrame, key: str | list[str] = "seq") -> DataFrame:
    """One row per ``key``: repeated deliveries are exact copies of one row.

    Copies agree in every column, so text columns can be keys too. What is left
    are numbers, which Spark aggregates by hash instead of sorting.

    A batch frame is aggregated with a map-side partial step; on a stream,
    Spark keeps the seen keys in its state store.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def table_gaps(table: DataFrame, readings: DataFrame, sensor: str = "sensor", temp: str = "temp",
               key: str = "id", order: str = "seq", value: str = "temperature") -> DataFrame:
    """Compare a table of current temperatures with the readings behind it.

    ``(sensor, table_rows, latest, max_gap)`` for every sensor of either side:
    its rows in ``table``, its latest finite temperature, and the largest
    difference between the two, which lies at the smallest or largest table
    value. NaN ranks above every number.
    """
    latest = (readings.where(F.abs(value) < float("inf"))
              .groupBy(F.col(key).alias("sensor")).agg(F.max_by(value, order).alias("latest")))
    rows = table.groupBy(F.col(sensor).alias("sensor")).agg(
        F.count(F.lit(1)).alias("table_rows"), F.min(temp).alias("low"), F.max(temp).alias("high"))
    gap = F.greatest(F.col("high") - F.col("latest"), F.col("latest") - F.col("low"))
    return rows.join(latest, "sensor", "full").select(
        "sensor", F.coalesce("table_rows", F.lit(0)).alias("table_rows"), "latest", gap.alias("max_gap"))


def latest_by(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Per ``key``, the row with the largest ``order`` (an associative max_by).

    Runs as a partial aggregate before the shuffle, so a hot key is reduced on
    every task first. With one ``order`` column, rows that tie on it must be
    copies; each column is then picked on its own, which needs no sorting.
    """
    if len(order) == 1:
        return df.groupBy(key).agg(*[F.max_by(c, order[0]).alias(c) for c in cols])
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(key).agg(best.alias("_best")).select(key, "_best.*")
