"""Reading-level queries: copies, latest values, anomalies, active sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.operators import anomalies, readings, sketches
from heatline.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings").select("seq", "id", "ts_sec", "temperature")


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per arrival sequence number."""
    return readings.dedup_readings(_readings(spark, folder), ["seq", "id"])


def latest_reading_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's latest valued reading by arrival order."""
    valued = _readings(spark, folder).where(F.col("temperature").isNotNull())
    return (readings.latest_by(valued, "id", ["seq"], ["seq", "ts_sec", "temperature"])
            .select("id", "seq", "ts_sec", "temperature"))


def sensor_zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than three standard deviations from their sensor's mean."""
    return anomalies.zscore_anomalies(_readings(spark, folder), k=3.0)


def temperatures_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, duplicated, outdated and retired sensors of the table temperatures."""
    return readings.table_gaps(read_table(spark, folder, "temperatures"), _readings(spark, folder))


def approx_active_sensors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct sensors reporting in each hour."""
    r = _readings(spark, folder)
    out = sketches.distinct_per_window(r, "id", F.timestamp_seconds("ts_sec"), "1 hour", rsd=0.01)
    return out.select(F.col("window_start").alias("hour_start"),
                      F.col("distinct").alias("active_sensors"))


DEDUP_READINGS_SQL = """
SELECT seq, id, ts_sec, temperature FROM readings
QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""

LATEST_READING_PER_SENSOR_SQL = """
SELECT id, seq, ts_sec, temperature FROM readings WHERE temperature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

SENSOR_ZSCORE_ANOMALIES_SQL = """
WITH r AS (SELECT seq, id, temperature FROM readings
           WHERE temperature IS NOT NULL AND NOT lower(CAST(temperature AS VARCHAR)) LIKE '%nan'
           QUALIFY row_number() OVER (PARTITION BY seq) = 1),
s AS (SELECT id, avg(temperature) AS mean, stddev_pop(temperature) AS std FROM r GROUP BY id)
SELECT seq, id, temperature, mean, std, (temperature - mean) / std AS z
FROM r JOIN s USING (id)
WHERE std > 0 AND abs(temperature - mean) > 3 * std
"""

TEMPERATURES_AUDIT_SQL = """
WITH l AS (SELECT id, temperature AS latest FROM readings
           WHERE temperature IS NOT NULL AND isfinite(temperature)
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT coalesce(sensor, id) AS sensor, count(sensor) AS table_rows, latest, max(abs(temp - latest)) AS max_gap
FROM temperatures FULL JOIN l ON sensor = id
GROUP BY coalesce(sensor, id), latest
"""
