"""Alert queries over ``readings``: jumps and sustained rises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatline.operators import alerts
from heatline.operators.episodes import episodes_below
from heatline.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings").select("seq", "id", "ts_sec", "temperature")


def jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive readings of a sensor more than 10 degrees apart."""
    return alerts.jump_alert(_readings(spark, folder), threshold=10.0)


def jump_alert_zero_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alert where each sensor's first reading is compared with 0.0."""
    return alerts.jump_alert(_readings(spark, folder), threshold=10.0, initial=0.0)


def jump_alerts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts per sensor and hour, to rank unstable sensors."""
    return alerts.jump_alerts_per_hour(_readings(spark, folder), threshold=10.0)


def sustained_rise(spark: SparkSession, folder: str) -> DataFrame:
    """Rises that no fall cancelled within 10 s of the sensor's event clock."""
    return alerts.sustained_rise(_readings(spark, folder), delay=10, initial=0.0)


def freezing_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's runs of readings below 32 degrees, one row per cold spell."""
    return (episodes_below(_readings(spark, folder), 32.0)
            .select("first_seq", "id", "start_ts", "end_ts", "readings", "min_temperature"))


# One row per seq (copies are identical). Deduplicated with QUALIFY rather
# than DISTINCT, which does not keep NaN intact in DuckDB.
_DISTINCT_VALUED = """
  SELECT seq, id, ts_sec, temperature FROM readings WHERE temperature IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""

JUMP_ALERT_SQL = f"""
WITH r AS ({_DISTINCT_VALUED}),
p AS (SELECT seq, id, temperature AS current,
             lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous FROM r)
SELECT seq, id, previous, current FROM p
WHERE previous IS NOT NULL AND NOT isnan(abs(current - previous))
  AND abs(current - previous) > 10.0
"""

JUMP_ALERT_ZERO_SEED_SQL = f"""
WITH r AS ({_DISTINCT_VALUED}),
p AS (SELECT seq, id, temperature AS current,
             coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 0.0) AS previous FROM r)
SELECT seq, id, previous, current FROM p
WHERE NOT isnan(abs(current - previous)) AND abs(current - previous) > 10.0
"""

JUMP_ALERTS_PER_HOUR_SQL = f"""
WITH r AS ({_DISTINCT_VALUED}),
p AS (SELECT id, ts_sec, temperature AS current,
             lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous FROM r)
SELECT id, to_timestamp((ts_sec // 3600) * 3600) AS hour_start, count(*) AS alerts
FROM p
WHERE previous IS NOT NULL AND NOT isnan(abs(current - previous))
  AND abs(current - previous) > 10.0
GROUP BY ALL
"""

# The timer rules stepped row by row with a recursive query. Comparisons
# involving NaN are false; DuckDB ranks NaN above numbers, hence the guards,
# with the NaN flags taken before the window step.
SUSTAINED_RISE_SQL = f"""
WITH RECURSIVE r AS ({_DISTINCT_VALUED}),
o AS (
  SELECT id, temperature AS t, t_nan,
         coalesce(lag(temperature) OVER w, 0.0) AS prev,
         coalesce(lag(t_nan) OVER w, false) AS prev_nan,
         max(ts_sec) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clock,
         row_number() OVER w AS n,
         count(*) OVER (PARTITION BY id) AS last_n
  FROM (SELECT *, lower(CAST(temperature AS VARCHAR)) LIKE '%nan' AS t_nan FROM r)
  WINDOW w AS (PARTITION BY id ORDER BY seq)),
f AS (
  SELECT *, (t > prev AND NOT t_nan AND NOT prev_nan) AS rise,
            ((t < prev AND NOT t_nan AND NOT prev_nan) OR prev = 0.0) AS cancel
  FROM o),
s(id, n, due, fired_due) AS (
  SELECT id, n, CASE WHEN rise THEN clock + 10 END, NULL::BIGINT FROM f WHERE n = 1
  UNION ALL
  SELECT f.id, f.n,
         CASE WHEN f.rise AND (s.due IS NULL OR s.due <= f.clock) THEN f.clock + 10
              WHEN f.cancel THEN NULL
              WHEN s.due <= f.clock THEN NULL
              ELSE s.due END,
         CASE WHEN s.due <= f.clock THEN s.due END
  FROM s JOIN f ON f.id = s.id AND f.n = s.n + 1)
SELECT id, fired_due - 10 AS armed_at, fired_due AS fired_at FROM s WHERE fired_due IS NOT NULL
UNION ALL
SELECT s.id, s.due - 10, s.due FROM s JOIN f ON f.id = s.id AND f.n = s.n
WHERE s.n = f.last_n AND s.due IS NOT NULL
"""

FREEZING_EPISODES_SQL = f"""
WITH r AS ({_DISTINCT_VALUED}),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_sec, seq) AS place
      FROM r WHERE NOT lower(CAST(temperature AS VARCHAR)) LIKE '%nan'),
c AS (SELECT *, place - row_number() OVER (PARTITION BY id ORDER BY place) AS run
      FROM n WHERE temperature < 32.0)
SELECT arg_min(seq, place) AS first_seq, id, min(ts_sec) AS start_ts, max(ts_sec) AS end_ts,
       count(*) AS readings, min(temperature) AS min_temperature
FROM c GROUP BY id, run
"""
