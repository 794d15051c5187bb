"""Running per-sensor aggregates over ``readings`` in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatline.operators import aggregates
from heatline.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings").select("seq", "id", "ts_sec", "temperature")


def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of temperature per sensor; ts_sec stays the first reading's."""
    out = aggregates.rolling_sum(_readings(spark, folder), key="id", order="seq",
                                 value="temperature", keep_first=["ts_sec"])
    return out.select("id", "step", "seq", "ts_sec", "sum_temperature")


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor left fold emitting every step: time +1, temperature + 10."""
    out = aggregates.rolling_reduce(_readings(spark, folder), key="id", order="seq")
    return out.select("id", "step", "seq", "ts_sec", "temperature")


ROLLING_SUM_SQL = """
SELECT id, row_number() OVER w AS step, seq,
       first_value(ts_sec) OVER w AS ts_sec,
       sum(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_temperature
FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq)
"""

ROLLING_REDUCE_SQL = """
SELECT id, step, seq, first_ts + step - 1 AS ts_sec,
       CASE WHEN step = 1 THEN temperature ELSE temperature + 10 END AS temperature
FROM (SELECT id, seq, temperature, row_number() OVER w AS step,
             first_value(ts_sec) OVER w AS first_ts
      FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq))
"""
