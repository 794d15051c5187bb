"""Streaming queries over the readings table read as a stream.

Each takes an optional ``run`` folder. A call with the folder of an earlier one
resumes after the input that was already used; without it, a new folder is made.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from heatline.operators import routing
from heatline.operators.alerts import RISE_SCHEMA
from heatline.operators.udf import KeyedFunction
from heatline.session import new_run_dir
from heatline.sources.tables import READINGS_SCHEMA, stream_table
from heatline.streaming import keyed, windows as stream_windows
from heatline.streaming.ordered import drain_in_order
from heatline.streaming.process import KeyedFunctionSteps
from heatline.streaming.runner import drain, read_batches, write_batch


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "readings").select("seq", "id", "ts_sec", "temperature")


def _window_min(spark: SparkSession, folder: str, run: str | None, job: str, size: str, slide: str | None) -> DataFrame:
    run = run or new_run_dir(spark, job)
    drain_in_order(spark, folder, "readings", "seq", stream_windows.window_min_step(spark, run, size, slide), run, stream_windows.BATCH_BYTES)
    stream_windows.flush_open_windows(spark, run)
    return stream_windows.emitted_windows(spark, run)


def stream_tumbling_min(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming 10 s tumbling minima with a 1 s watermark."""
    return _window_min(spark, folder, run, "stream_tumbling_min", "10 seconds", None)


def stream_sliding_min(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming 15 s / 5 s sliding minima with a 1 s watermark."""
    return _window_min(spark, folder, run, "stream_sliding_min", "15 seconds", "5 seconds")


def window_corrections_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Sliding minima published before late readings came, with the values that these make right.

    ``heatline.streaming.windows.corrected_windows`` gives the minima of the
    ``run`` folder with these corrections made.
    """
    run = run or new_run_dir(spark, "window_corrections")
    step = stream_windows.window_min_step(spark, run, "15 seconds", "5 seconds", keep_late=True)
    drain_in_order(spark, folder, "readings", "seq", step, run, stream_windows.BATCH_BYTES)
    stream_windows.flush_open_windows(spark, run)
    return stream_windows.window_corrections(spark, run)


WINDOW_CORRECTIONS_JOB_SQL = """
WITH m AS (
  SELECT id, ts_sec, temperature,
         max(ts_sec) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM readings),
w AS (SELECT id, temperature, (ts_sec // 5) * 5 - k * 5 AS start, coalesce(wm >= (ts_sec // 5) * 5 - k * 5 + 15, false) AS late
      FROM m, range(3) t(k)),
g AS (SELECT id, start, min(temperature) FILTER (WHERE NOT late) AS published, min(temperature) AS corrected FROM w GROUP BY id, start)
SELECT id, to_timestamp(start) AS window_start, to_timestamp(start + 15) AS window_end, published, corrected
FROM g WHERE published IS DISTINCT FROM corrected
"""


class JumpDigest(KeyedFunction):
    """One row per sensor and hour of jump alerts: ``first_seq, id, opened_at, alerts, max_jump``."""

    def __init__(self, span: int = 3600):
        self.span = span

    def process(self, state, row, ctx):
        if not state:
            state.update(first_seq=row["seq"], id=row["id"], opened_at=ctx.clock, alerts=0, max_jump=0.0)
            ctx.register(ctx.clock + self.span)
        state["alerts"] += 1
        state["max_jump"] = max(state["max_jump"], row["jump"])
        return ()

    def on_timer(self, state, due, ctx):
        digest = tuple(state.values())
        state.clear()
        return [digest]


DIGEST = T.StructType([
    T.StructField("first_seq", T.LongType()), T.StructField("id", T.StringType()), T.StructField("opened_at", T.LongType()),
    T.StructField("alerts", T.LongType()), T.StructField("max_jump", T.DoubleType()),
])


def alert_digest_job(spark: SparkSession, folder: str, run: str | None = None, make: Callable[[], KeyedFunction] = JumpDigest,
                     schema: T.StructType = DIGEST) -> DataFrame:
    """Jump alerts handed to a function with state and timers; by default it sends one digest an hour and sensor.

    ``make`` gives any other ``KeyedFunction`` over rows ``seq, id, clock, jump``,
    whose output has ``schema``. Timers follow the largest event time of all
    sensors, so they also fire for sensors that are silent.
    """
    run = run or new_run_dir(spark, "alert_digest")
    jumps = keyed.ClockedJumps(spark, f"{run}/jumps")
    function = KeyedFunctionSteps(spark, f"{run}/function", make, "id", "seq", "clock", schema)

    def use(batch: DataFrame, batch_id: int) -> None:
        rows, now = jumps.apply(batch, batch_id)
        write_batch(function.apply(rows, batch_id, now), f"{run}/digests", batch_id)

    drain_in_order(spark, folder, "readings", "seq", use, run)
    return read_batches(spark, f"{run}/digests", schema)


JUMP = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("previous", T.DoubleType()), T.StructField("current", T.DoubleType()),
])


def stream_jump_alert(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming jump alerts; each sensor's last reading is carried between micro-batches."""
    run = run or new_run_dir(spark, "stream_jump_alert")
    alerts = keyed.JumpAlerts(spark, f"{run}/state")
    drain_in_order(spark, folder, "readings", "seq", lambda batch, n: write_batch(alerts.apply(batch, n), f"{run}/alerts", n), run)
    return keyed.current_results(spark, f"{run}/alerts", JUMP, f"{run}/state")


STEPS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("step", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ts_sec", T.LongType()), T.StructField("temperature", T.DoubleType()),
])


def stream_rolling_reduce(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming rolling reduce; each sensor's steps are carried between micro-batches."""
    run = run or new_run_dir(spark, "stream_rolling_reduce")
    reduce = keyed.RollingReduce(spark, f"{run}/state")
    drain_in_order(spark, folder, "readings", "seq", lambda batch, n: write_batch(reduce.apply(batch, n), f"{run}/steps", n), run)
    return keyed.current_results(spark, f"{run}/steps", STEPS, f"{run}/state")


SILENT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("last_seen", T.LongType()), T.StructField("alert_at", T.LongType()),
])


def silent_sensor_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Sensors that sent no newer reading for an hour of event time, reported while they are silent."""
    run = run or new_run_dir(spark, "silent_sensor")
    silent = keyed.SilentSensors(spark, f"{run}/state")
    drain_in_order(spark, folder, "readings", "seq", lambda batch, n: write_batch(silent.apply(batch, n), f"{run}/alerts", n), run)
    return read_batches(spark, f"{run}/alerts", SILENT)


SILENT_SENSOR_JOB_SQL = """
WITH r AS (SELECT seq, id, ts_sec FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
m AS (SELECT id, ts_sec,
             max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark,
             max(ts_sec) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_seen
      FROM r)
SELECT id, last_seen, last_seen + 3600 AS alert_at FROM m WHERE ts_sec > last_seen AND watermark >= last_seen + 3600
UNION ALL
SELECT id, max(ts_sec), max(ts_sec) + 3600 FROM r GROUP BY id
HAVING max(ts_sec) + 3600 <= (SELECT max(ts_sec) - 1 FROM r)
"""


ROUTED = T.StructType(READINGS_SCHEMA.fields + [T.StructField("tag", T.StringType())])


def stream_high_low_routing(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Each streamed reading tagged high or low; the branches go to separate
    outputs from one read of each micro-batch."""
    run = run or new_run_dir(spark, "stream_high_low_routing")
    tagged = routing.split_tag(_readings(spark, folder), 30.0)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(routing.select_tags(batch, ["high"]), f"{run}/high", batch_id)
            write_batch(routing.select_tags(batch, ["low"]), f"{run}/low", batch_id)
        finally:
            batch.unpersist()

    drain(tagged.writeStream.foreachBatch(write), f"{run}/checkpoint")
    return read_batches(spark, f"{run}/high", ROUTED).unionByName(read_batches(spark, f"{run}/low", ROUTED))


def stream_dedup_readings(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Repeated deliveries dropped on the readings stream; the seq values seen are carried as ranges."""
    run = run or new_run_dir(spark, "stream_dedup")
    seen = keyed.SeenNumbers(spark, f"{run}/state")
    fresh = _readings(spark, folder).writeStream.foreachBatch(lambda batch, n: write_batch(seen.apply(batch, n), f"{run}/readings", n))
    drain(fresh, f"{run}/checkpoint")
    return read_batches(spark, f"{run}/readings", READINGS_SCHEMA)


def _stream_window_sql(size: int, slide: int, src: str = "readings", order: str = "seq") -> str:
    n = size // slide
    return f"""
WITH m AS (
  SELECT id, ts_sec, temperature,
         max(ts_sec) OVER (ORDER BY {order} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM {src}),
w AS (SELECT id, temperature, wm, (ts_sec // {slide}) * {slide} - k * {slide} AS start
      FROM m, range({n}) t(k))
SELECT id, to_timestamp(start) AS window_start, to_timestamp(start + {size}) AS window_end,
       min(temperature) AS min_temperature
FROM w WHERE wm IS NULL OR wm < start + {size}
GROUP BY id, start
"""


STREAM_TUMBLING_MIN_SQL = _stream_window_sql(10, 10)
STREAM_SLIDING_MIN_SQL = _stream_window_sql(15, 5)

STREAM_HIGH_LOW_ROUTING_SQL = """
SELECT seq, id, ts_sec, temperature,
       CASE WHEN temperature > 30.0 AND NOT lower(CAST(temperature AS VARCHAR)) LIKE '%nan'
            THEN 'high' ELSE 'low' END AS tag
FROM readings
"""


def stream_sustained_rise_event(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Sustained-rise alerts with each sensor's readings in the order of event time.

    Readings wait up to a minute of event time for earlier ones; those that come
    later still are in ``<run>/state/late``. Readings and deadlines that the
    watermark has not reached when input stops wait for the next call.
    """
    run = run or new_run_dir(spark, "stream_sustained_rise")
    rises = keyed.EventTimeRises(spark, f"{run}/state")
    drain_in_order(spark, folder, "readings", "seq", lambda batch, n: write_batch(rises.apply(batch, n), f"{run}/alerts", n), run)
    return read_batches(spark, f"{run}/alerts", RISE_SCHEMA)
