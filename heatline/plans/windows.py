"""Event-time window and watermark queries over ``readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatline.operators import watermarks, windows
from heatline.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings").select("seq", "id", "ts_sec", "temperature")


def tumbling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum temperature per sensor and 10 s tumbling window."""
    return windows.tumbling_min(_readings(spark, folder), "10 seconds")


def sliding_min(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum temperature per sensor and 15 s window sliding every 5 s."""
    return windows.sliding_min(_readings(spark, folder), "15 seconds", "5 seconds")


def offset_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum temperature per sensor and local (UTC+8) day."""
    return windows.offset_window_min(_readings(spark, folder), "1 day", "-8 hours")


def hourly_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's mean per hour, weighted by how long each temperature held."""
    return windows.hourly_mean(_readings(spark, folder))


HOURLY_MEAN_TEMPERATURE_SQL = """
WITH r AS (SELECT id, ts_sec, temperature FROM readings WHERE isfinite(temperature)
           QUALIFY row_number() OVER (PARTITION BY id, ts_sec ORDER BY seq DESC) = 1),
spans AS (SELECT *, lead(ts_sec) OVER (PARTITION BY id ORDER BY ts_sec) AS until FROM r),
hours AS (SELECT DISTINCT id, ts_sec // 3600 * 3600 AS h FROM r),
parts AS (SELECT id, h, temperature, least(coalesce(until, h + 3600), h + 3600) - greatest(ts_sec, h) AS held
          FROM hours JOIN spans USING (id) WHERE ts_sec < h + 3600 AND (until IS NULL OR until > h))
SELECT id, to_timestamp(h) AS hour_start, sum(held)::BIGINT AS held_seconds,
       sum(held * temperature) / sum(held) AS mean_temperature
FROM parts GROUP BY id, h
"""


def hourly_freezing_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor hours whose minimum fell below 32 degrees."""
    return windows.freezing_windows(_readings(spark, folder), "1 hour", 32.0)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings a 1 s watermark drops from 10 s tumbling windows."""
    return watermarks.late_rows(_readings(spark, folder), size=10, delay=1)


def watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark with 1 s allowed disorder before every reading."""
    return watermarks.watermark_audit(_readings(spark, folder), delay=1)


def watermark_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark of input assumed ordered; flags readings that went backwards."""
    return watermarks.watermark_audit(_readings(spark, folder), delay=0)


def watermark_periodic(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark trailing the largest event time by 60 s."""
    return watermarks.watermark_audit(_readings(spark, folder), delay=60)


def watermark_punctuated(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading offers its own event time as the watermark."""
    return watermarks.watermark_audit(_readings(spark, folder), punctuated=True)


def watermark_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The share of readings that each watermark delay keeps on time, to choose one."""
    return watermarks.delay_profile(read_table(spark, folder, "readings").select("seq", "ts_sec"))


def _window_min_sql(size: int, slide: int, offset: int = 0) -> str:
    # Each row lies in size/slide windows; k picks one of them.
    n = size // slide
    return f"""
WITH w AS (
  SELECT id, temperature,
         ((ts_sec - {offset}) // {slide}) * {slide} + {offset} - k * {slide} AS start
  FROM readings, range({n}) t(k))
SELECT id, to_timestamp(start) AS window_start, to_timestamp(start + {size}) AS window_end,
       min(temperature) AS min_temperature
FROM w GROUP BY id, start
"""


TUMBLING_MIN_SQL = _window_min_sql(10, 10)
SLIDING_MIN_SQL = _window_min_sql(15, 5)
OFFSET_WINDOW_MIN_SQL = _window_min_sql(86400, 86400, 57600)

HOURLY_FREEZING_WINDOWS_SQL = """
WITH r AS (SELECT * FROM readings WHERE temperature IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT id, to_timestamp((ts_sec // 3600) * 3600) AS window_start,
       min(temperature) AS min_temperature, count(*) AS readings
FROM r GROUP BY id, ts_sec // 3600
HAVING min(temperature) < 32.0
"""

_WATERMARK_BASE = """
WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
m AS (SELECT seq, id, ts_sec,
             max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
             max(ts_sec) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS upto
      FROM r)
"""


def _watermark_sql(delay: int, punctuated: bool = False) -> str:
    wm = "upto" if punctuated else f"before - {delay}"
    return _WATERMARK_BASE + f"""
SELECT seq, id, to_timestamp(ts_sec) AS event_time, to_timestamp({wm}) AS watermark,
       coalesce(ts_sec < before - {delay}, false) AS behind
FROM m
"""


WATERMARK_AUDIT_SQL = _watermark_sql(1)
WATERMARK_ASCENDING_SQL = _watermark_sql(0)
WATERMARK_PERIODIC_SQL = _watermark_sql(60)
WATERMARK_PUNCTUATED_SQL = _watermark_sql(0, punctuated=True)

LATE_ROWS_SQL = _WATERMARK_BASE + """
SELECT seq, id, ts_sec, (ts_sec // 10) * 10 + 10 AS window_end, before - 1 AS watermark
FROM m WHERE before - 1 >= (ts_sec // 10) * 10 + 10
"""

WATERMARK_DELAY_PROFILE_SQL = _WATERMARK_BASE + """,
l AS (SELECT greatest(coalesce(before - ts_sec, 0), 0) AS lag FROM m)
SELECT lag, count(*) AS readings, sum(count(*)) OVER (ORDER BY lag) / sum(count(*)) OVER () AS covered
FROM l GROUP BY lag
"""
