"""User functions with per-key state and timers, on a stream.

``keyed_process_stream`` runs the same ``KeyedFunction`` as the batch form, with
its state in Spark's state store and its timers as Spark's event-time timers.
``KeyedFunctionSteps`` runs it over ordered micro-batches, with timers on a clock
that the caller gives, and reads each key's rows one Arrow batch at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from heatline.operators.udf import KeyedFunction, TimerContext, run_keyed
from heatline.session import ship_package
from heatline.streaming.runner import VersionedTable, write_batch


class StreamTimers:
    """What a function sees as its context: the key's clock and Spark's timers, in seconds."""

    def __init__(self, handle: StatefulProcessorHandle, clock: int | None):
        self.handle = handle
        self.clock = clock
        self.pending = {ms // 1000 for ms in handle.listTimers()}

    def register(self, due: int) -> None:
        self.pending.add(due)
        self.handle.registerTimer(due * 1000)

    def delete(self, due: int) -> None:
        self.pending.discard(due)
        self.handle.deleteTimer(due * 1000)


class FunctionProcessor(StatefulProcessor):
    """Drives a ``KeyedFunction``; its state dict is pickled between calls."""

    def __init__(self, make: Callable[[], KeyedFunction], order: str, seconds: str, names: list[str]):
        self.make, self.order, self.seconds, self.names = make, order, seconds, names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.function = self.make()
        self.saved = handle.getValueState("saved", "state binary, clock long")

    def _load(self) -> tuple[dict, StreamTimers]:
        state, clock = self.saved.get() if self.saved.exists() else (None, None)
        return pickle.loads(state) if state else {}, StreamTimers(self.handle, clock)

    def _finish(self, state: dict, timers: StreamTimers, rows: list[tuple]) -> Iterator[pd.DataFrame]:
        self.saved.update((pickle.dumps(state), timers.clock))
        if rows:
            yield pd.DataFrame(rows, columns=self.names)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state, timers = self._load()
        out: list[tuple] = []
        for row in pd.concat(list(rows)).sort_values(self.order, kind="stable").to_dict("records"):
            timers.clock = row[self.seconds] if timers.clock is None else max(timers.clock, row[self.seconds])
            for due in sorted(t for t in timers.pending if t <= timers.clock):
                timers.delete(due)
                out.extend(self.function.on_timer(state, due, timers))
            out.extend(self.function.process(state, row, timers))
        yield from self._finish(state, timers, out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        state, timers = self._load()
        due = expiredTimerInfo.getExpiryTimeInMs() // 1000
        yield from self._finish(state, timers, list(self.function.on_timer(state, due, timers)))

    def close(self) -> None:
        pass


def keyed_process_stream(stream: DataFrame, make: Callable[[], KeyedFunction], key: str, order: str, seconds: str,
                         schema: T.StructType, delay: str = "1 second") -> DataFrame:
    """Run a ``KeyedFunction`` over each key of a stream, in ``order`` within a micro-batch.

    As in batch, a timer fires before the key's first row that moves its clock
    to or past it. If no such row comes, it fires once the watermark, which
    trails the largest event time of all keys by ``delay``, has reached it. Late
    rows still reach the function. A key's rows of one micro-batch are held in
    memory, so give the source a rate limit.
    """
    ship_package(stream.sparkSession)
    columns = stream.columns
    # Without the event time among its columns, the operator has no reason to drop late rows.
    timed = stream.withColumn("_event_time", F.timestamp_seconds(seconds)).withWatermark("_event_time", delay).select(columns)
    processor = FunctionProcessor(make, order, seconds, schema.fieldNames())
    return timed.groupBy(key).transformWithStateInPandas(processor, outputStructType=schema, outputMode="Append", timeMode="EventTime")


SAVED = T.StructType([T.StructField("key", T.StringType()), T.StructField("saved", T.BinaryType())])


class KeyedFunctionSteps:
    """A ``KeyedFunction`` over micro-batches that ascend in ``order``.

    Timers follow the column ``clock``, and at the end of each micro-batch the time
    ``now``, so they also fire for keys without rows. The state and timers of keys
    that have any are carried under ``root``. Keys are strings.
    """

    def __init__(self, spark: SparkSession, root: str, make: Callable[[], KeyedFunction], key: str, order: str, clock: str, schema: T.StructType):
        self.spark, self.root, self.make = spark, root, make
        self.key, self.order, self.clock, self.schema = key, order, clock, schema
        self.states = VersionedTable(spark, f"{root}/states", SAVED)

    def apply(self, rows: DataFrame, batch_id: int, now: int | None) -> DataFrame:
        """The function's output for ``rows`` and for timers due by ``now``."""
        make, key, clock, names = self.make, self.key, self.clock, self.schema.names
        result = T.StructType([T.StructField("output", self.schema), *SAVED.fields])
        arrow = self.spark.createDataFrame([], result).toArrow().schema

        def close(function, name, state, timers) -> list[dict]:
            out = []
            for due in timers.due_by(now) if now is not None else []:
                timers.delete(due)
                timers.clock = now
                out.extend(function.on_timer(state, due, timers))
            found = [{"output": dict(zip(names, row))} for row in out]
            if state or timers.timers:
                found.append({"key": name, "saved": pickle.dumps((state, timers.timers, timers.clock))})
            return found

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            function, started, name, state, timers = make(), False, None, {}, TimerContext()
            for batch in batches:
                found = []
                for row in batch.to_pylist():
                    saved = row.pop("_saved")
                    if not started or row[key] != name:
                        found += close(function, name, state, timers) if started else []
                        started, name, state, timers = True, row[key], {}, TimerContext()
                    if saved is not None:
                        state, timers.timers, timers.clock = pickle.loads(saved)
                    else:
                        found += [{"output": dict(zip(names, r))} for r in run_keyed(function, name, [row], state, timers, clock, at_end=False)]
                if found:
                    yield pa.RecordBatch.from_pylist(found, arrow)
            if started and (found := close(function, name, state, timers)):
                yield pa.RecordBatch.from_pylist(found, arrow)

        ship_package(self.spark)
        before = self.states.before(batch_id)
        rows = rows.withColumn("_saved", F.lit(None).cast("binary"))
        if before is not None:
            rows = rows.unionByName(before.select(F.col("key").alias(key), F.col("saved").alias("_saved")), allowMissingColumns=True)
        # A key's saved state comes before its rows.
        ordered = rows.repartition(key).sortWithinPartitions(key, F.col("_saved").isNull(), self.order)
        write_batch(ordered.mapInArrow(run, result), f"{self.root}/steps", batch_id)
        done = self.spark.read.schema(result).parquet(f"{self.root}/steps/batch={batch_id}")
        self.states.write(done.where("saved is not null").select("key", "saved"), batch_id)
        return done.where("saved is null").select("output.*")
