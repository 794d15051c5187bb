"""Alerts over each sensor's readings in arrival order.

Jump alerts compare a reading with the sensor's previous one. The sustained
rise alert runs the reference timer rules: a rise arms a timer, a fall cancels
it, and a timer fires when the sensor's clock reaches its deadline.

Batch forms take the order from ``seq``. ``keyed_scan`` finds previous readings
and sensor clocks, and rises are replayed over ranges of sorted readings, so
no sensor's history is gathered into one task unless it never falls.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.operators.scan import Scan, keyed_scan
from heatline.operators.windows import hour_start
from heatline.session import ship_package


def readings_in_order(df: DataFrame, value: str = "temperature") -> DataFrame:
    """Rows with a value; copies of one ``seq`` are removed by the scan."""
    return df.where(F.col(value).isNotNull())


def jump_alert(df: DataFrame, threshold: float = 10.0, initial: float | None = None,
               key: str = "id", order: str = "seq", value: str = "temperature") -> DataFrame:
    """``(seq, id, previous, current)`` where ``|current - previous| > threshold``.

    ``initial=None``: a key's first reading only becomes ``previous``.
    ``initial=0.0``: the first reading is compared with that value.
    A difference involving NaN never alerts; a NaN still becomes previous.
    """
    x = keyed_scan(readings_in_order(df, value), [key], [order],
                   Scan(prevs=[(value, "previous")], dedup=True))
    if initial is not None:
        x = x.withColumn("previous", F.coalesce(F.col("previous"), F.lit(float(initial))))
    diff = F.abs(F.col(value) - F.col("previous"))
    alert = F.col("previous").isNotNull() & ~F.isnan(diff) & (diff > F.lit(threshold))
    return x.where(alert).select(order, key, "previous", F.col(value).alias("current"))


def jump_alerts_per_hour(df: DataFrame, threshold: float = 10.0, key: str = "id",
                         order: str = "seq", seconds: str = "ts_sec",
                         value: str = "temperature") -> DataFrame:
    """Number of jump alerts per sensor and epoch-aligned hour of event time."""
    scanned = keyed_scan(readings_in_order(df, value), [key], [order],
                         Scan(prevs=[(value, "previous")], dedup=True))
    diff = F.abs(F.col(value) - F.col("previous"))
    alerts = scanned.where(F.col("previous").isNotNull() & ~F.isnan(diff) & (diff > F.lit(threshold)))
    return (alerts.groupBy(key, hour_start(F.col(seconds)).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("alerts")))


RISE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("armed_at", T.LongType()),
    T.StructField("fired_at", T.LongType()),
])
#: Marks in the column ``due`` of ``rise_timers``: no pending deadline, and a row that is a reading.
NO_DEADLINE, READING = 2**63 - 1, -2**63


def sustained_rise(df: DataFrame, delay: int = 10, initial: float | None = 0.0,
                   key: str = "id", order: str = "seq", seconds: str = "ts_sec",
                   value: str = "temperature") -> DataFrame:
    """``(id, armed_at, fired_at)`` for each rise that no fall cancelled within
    ``delay`` seconds of the sensor's event clock.

    Per sensor, ``previous`` starts at ``initial`` (0.0 by default, where a
    previous value of exactly 0.0 also cancels, as in the reference); with
    ``initial=None`` the first reading only sets ``previous``. The clock is the
    largest event time seen so far. A pending timer due at or before the clock
    fires before the row is applied; timers pending at the end fire.
    """
    clocked = keyed_scan(readings_in_order(df, value), [key], [order], Scan(maxes=[(seconds, "clock", True)], dedup=True))
    timers = rise_timers(clocked, delay, initial, key, [order], "clock", value)
    pending = F.when(F.col("due") != NO_DEADLINE, F.array("due"))
    return fired_rises(timers.withColumn("fired", F.coalesce("fired", pending)), delay, key)


def fired_rises(timers: DataFrame, delay: int, key: str = "id") -> DataFrame:
    """``(id, armed_at, fired_at)`` for each deadline in the lists ``fired`` of ``rise_timers``."""
    return timers.select(key, F.explode("fired").alias("fired_at")).select(key, (F.col("fired_at") - delay).alias("armed_at"), "fired_at")


def rise_timers(df: DataFrame, delay: int, initial: float | None, key: str, order: list[str], seconds: str, value: str,
                start: DataFrame | None = None) -> DataFrame:
    """The timers of ``sustained_rise``: ``(key, value, due, fired)``.

    Rows with a list ``fired`` hold deadlines that a reading has reached. Each
    sensor has one row without it, with its last reading and its pending deadline
    ``due``, or ``NO_DEADLINE``. ``start`` has such rows of sensors that were seen
    before. ``seconds`` is the sensor's clock, which must not fall along ``order``.

    All readings are sorted once, by sensor and ``order``, and each task replays one
    range of them. A sensor can go on from one range to the next. A fall
    (``temperature < previous``) always leaves no timer, so the state is known
    from there on; only the readings up to the first fall in a range wait for
    the state in which the range before it ended. They are replayed in a second step.
    """
    fields = [T.StructField(c, T.LongType()) for c in dict.fromkeys([*order, seconds])]
    schema = T.StructType([T.StructField(key, T.StringType()), *fields, T.StructField(value, T.DoubleType()),
                           T.StructField("due", T.LongType()), T.StructField("fired", T.ArrayType(T.LongType()))])
    longs = [f.name for f in fields]
    rows = readings_in_order(df, value).where(F.col(key).isNotNull()).select(
        key, *[F.coalesce(c, F.lit(READING)).alias(c) for c in longs], F.col(value).cast("double").alias(value), F.lit(READING).alias("due"))
    if start is not None:
        # What is known of a sensor comes before its readings.
        rows = rows.unionByName(start.select(key, *[F.lit(READING).alias(c) for c in longs], value, "due"))
    clock_at, zero_resets = longs.index(seconds), initial is not None

    def replay(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        """Apply sorted rows. Unless ``whole``, the first sensor may have earlier rows in another range."""
        types = [pa.string(), *[pa.int64()] * len(longs), pa.float64(), pa.int64(), pa.list_(pa.int64())]
        sensor, at, previous, due, known, fired, out = None, None, initial if whole else None, NO_DEADLINE, whole, [], []

        def put_state() -> None:
            if sensor is not None and known:
                out.append((sensor, *at, previous, due, None))

        def put_fired() -> None:
            if fired:
                out.append((sensor, *at, previous, due, fired))

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], schema.names)

        for batch in batches:
            keys, reached = batch.column(key).to_pylist(), batch.column("fired").to_pylist() if whole else repeat(None)
            places = zip(*(batch.column(c).to_numpy().tolist() for c in longs))
            for name, now, temp, given, done in zip(keys, places, *(batch.column(c).to_numpy().tolist() for c in (value, "due")), reached):
                if done is not None:  # found in the first step
                    out.append((name, *now, temp, given, done))
                    continue
                if name != sensor:
                    if sensor is not None:
                        put_fired()
                        put_state()
                        previous, due, known, fired = initial, NO_DEADLINE, True, []
                    sensor, at = name, None
                if given != READING:
                    at, previous, due, known = now, temp, given, True
                    continue
                if now == at:  # a copy
                    continue
                at = now
                if not known:
                    out.append((name, *now, temp, READING, None))
                    known = previous is not None and temp < previous
                elif previous is not None:
                    clock = now[clock_at]
                    if due <= clock:
                        fired.append(due)
                        due = NO_DEADLINE
                    if temp > previous and due == NO_DEADLINE:
                        due = clock + delay
                    elif temp < previous or (zero_resets and previous == 0.0):
                        due = NO_DEADLINE
                previous = temp
            put_fired()
            fired = []
            if out:
                yield written()
                out = []
        put_state()
        if out:
            yield written()

    ship_package(df.sparkSession)
    ranges = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).mapInArrow(lambda b: replay(b, False), schema)
    # Lists of deadlines are final, and are spread over the tasks. At one place, a reading comes before the state that it led to.
    spread = F.when(F.col("fired").isNotNull(), F.col(order[-1]))
    joined = ranges.repartition(key, spread).sortWithinPartitions(key, *order, "due").mapInArrow(lambda b: replay(b, True), schema)
    return joined.select(key, value, "due", "fired")
