"""Per-sensor stream operators.

They work on micro-batches with the batch operators, so a busy sensor's rows are
spread over tasks, and carry one row per sensor from batch to batch in a
versioned table.

Jump alerts and rolling reduces follow the order of the readings, but files can
arrive late. So they keep the readings that they used. If a micro-batch brings
earlier ones, the results that these change are found anew, and ``replaced`` says
which rows of former micro-batches they stand for. ``current_results`` leaves
those out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.operators.alerts import NO_DEADLINE, fired_rises, jump_alert, rise_timers
from heatline.operators.scan import Scan, keyed_scan
from heatline.operators.watermarks import overtaken, watermark_before
from heatline.streaming.runner import VersionedTable, read_batches, write_batch

REPLACED = T.StructType([T.StructField("id", T.StringType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
BATCH = T.StructField("batch", T.LongType())
END_OF_ORDER = 2**63 - 1
#: A table of two whole numbers with up to so many rows is sent to every task.
BROADCAST_ROWS = 1_000_000


def current_results(spark: SparkSession, table: str, schema: T.StructType, root: str, order: str = "seq") -> DataFrame:
    """The result rows that ``write_batch`` stored in ``table``, without those that later micro-batches replaced.

    ``root`` is the folder of the operator that made them.
    """
    replaced = read_batches(spark, f"{root}/replaced", T.StructType([*REPLACED.fields, BATCH]))
    if replaced.isEmpty():
        return read_batches(spark, table, schema)
    later = replaced.groupBy("id").agg(F.collect_list(F.struct("batch", "first", "last")).alias("later"))
    rows = read_batches(spark, table, T.StructType([*schema.fields, BATCH])).join(later, "id", "left")
    gone = F.exists("later", lambda r: (r["batch"] > F.col("batch")) & F.col(order).between(r["first"], r["last"]))
    return rows.where(~F.coalesce(gone, F.lit(False))).select(*schema.names)


class _UsedReadings:
    """The readings of each micro-batch, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, f"{root}/used", schema

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the readings; returns them as written."""
        write_batch(rows, self.path, batch_id)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch_id}")

    def before(self, batch_id: int) -> DataFrame:
        rows = read_batches(self.spark, self.path, T.StructType([*self.schema.fields, BATCH]))
        return rows.where(F.col("batch") < batch_id).drop("batch")


class JumpAlerts:
    """Jump alerts over micro-batches, whatever their order.

    The last reading of each sensor is carried under ``root``. An earlier reading
    that comes later can change two alerts, its own and that of the next reading.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: float = 10.0, order: str = "seq"):
        schema = T.StructType([T.StructField("id", T.StringType()), T.StructField(order, T.LongType()), T.StructField("temperature", T.DoubleType())])
        self.root, self.threshold, self.order = root, threshold, order
        self.used = _UsedReadings(spark, root, schema)
        self.last = VersionedTable(spark, f"{root}/last", schema)

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The alerts that ``batch`` adds or changes: ``<order>, id, previous, current``."""
        order = F.col(self.order)
        rows = self.used.add(batch.where("temperature is not null").select("id", self.order, "temperature"), batch_id)
        last = self.last.before(batch_id)
        known = rows if last is None else rows.unionByName(last)
        reading = F.struct(self.order, "temperature")
        self.last.write(known.groupBy("id").agg(F.max(reading).alias("r")).select("id", "r.*"), batch_id)
        if last is None:
            return jump_alert(rows, self.threshold, order=self.order)

        seen = last.select("id", order.alias("_seen"))
        late = rows.join(seen, "id").where(order <= F.col("_seen")).groupBy("id").agg(F.min(self.order).alias("low"), F.max(self.order).alias("high"))
        if late.isEmpty():
            return jump_alert(known, self.threshold, order=self.order).join(seen, "id", "left").where(F.col("_seen").isNull() | (order > F.col("_seen"))).drop("_seen")
        around = self.used.before(batch_id).join(late, "id")
        sides = around.groupBy("id", "low", "high").agg(F.max(F.when(order < F.col("low"), reading)).alias("before"), F.min(F.when(order > F.col("high"), reading)).alias("after"))
        write_batch(sides.select("id", F.col("low").alias("first"), F.coalesce(f"after.{self.order}", "high").alias("last")), f"{self.root}/replaced", batch_id)
        known = known.unionByName(around.where(order.between(F.col("low"), F.col("high"))).select("id", self.order, "temperature"))
        for side in ("before", "after"):
            known = known.unionByName(sides.where(F.col(side).isNotNull()).select("id", f"{side}.*"))
        changed = self.used.spark.read.schema(REPLACED).parquet(f"{self.root}/replaced/batch={batch_id}")
        found = jump_alert(known, self.threshold, order=self.order).join(seen, "id", "left").join(changed, "id", "left")
        fresh = F.col("_seen").isNull() | (order > F.col("_seen")) | F.coalesce(order.between(F.col("first"), F.col("last")), F.lit(False))
        return found.where(fresh).select(self.order, "id", "previous", "current")


class ClockedJumps:
    """Jump alerts with the time at which they arose, for micro-batches that ascend in ``order``.

    That time is the largest event time of all sensors so far. It and each sensor's
    last reading are carried under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: float = 10.0, order: str = "seq"):
        self.root, self.threshold, self.order, self.spark = root, threshold, order, spark
        self.timed = T.StructType([T.StructField("id", T.StringType()), T.StructField(order, T.LongType()),
                                   T.StructField("temperature", T.DoubleType()), T.StructField("clock", T.LongType())])
        self.last = VersionedTable(spark, f"{root}/last", self.timed)
        self.clock = VersionedTable(spark, f"{root}/clock", T.StructType([T.StructField("ts_sec", T.LongType())]))

    def apply(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int | None]:
        """The alerts ``<order>, id, clock, jump`` of ``batch``, and the time after its last row."""
        clock, last = self.clock.before(batch_id), self.last.before(batch_id)
        start = F.lit(None if clock is None else clock.first().ts_sec).cast("long")
        rows = watermark_before(batch.select("id", self.order, "ts_sec", "temperature"), delay=0, order=self.order)
        timed = rows.where("temperature is not null").select("id", self.order, "temperature", F.greatest("_max_upto", start).alias("clock"))
        # Carried readings have no time, as they raise no alert again.
        known = timed if last is None else timed.unionByName(last.withColumn("clock", F.lit(None).cast("long")))
        self.clock.write(batch.agg(F.greatest(F.max("ts_sec"), start).alias("ts_sec")), batch_id)
        self.last.write(known.groupBy("id").agg(F.max(F.struct(self.order, "temperature", "clock")).alias("r")).select("id", "r.*"), batch_id)
        jump = F.abs(F.col("temperature") - F.col("previous"))
        scanned = keyed_scan(known, ["id"], [self.order], Scan(prevs=[("temperature", "previous")])).withColumn("jump", jump)
        alerts = scanned.where(F.col("clock").isNotNull() & (F.col("jump") > self.threshold) & ~F.isnan("jump"))
        return alerts.select(self.order, "id", "clock", "jump"), self.clock.before(batch_id + 1).first().ts_sec


class RollingReduce:
    """The rolling reduce over micro-batches, whatever their order: step n carries
    the first time plus n - 1 and the n-th value plus ``add``. Every row counts,
    copies included. The steps and the first and last reading of each sensor are
    carried under ``root``. An earlier reading that comes later shifts all later steps.
    """

    def __init__(self, spark: SparkSession, root: str, add: float = 10.0, order: str = "seq"):
        long = T.LongType()
        self.root, self.add, self.order = root, add, order
        self.used = _UsedReadings(spark, root, T.StructType([
            T.StructField("id", T.StringType()), T.StructField(order, long), T.StructField("ts_sec", long), T.StructField("temperature", T.DoubleType())]))
        self.done = VersionedTable(spark, f"{root}/done", T.StructType([
            T.StructField("id", T.StringType()), *[T.StructField(c, long) for c in ("steps", "first_order", "first_ts", "last_order")]]))

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The steps that ``batch`` adds or changes: ``id, step, <order>, ts_sec, temperature``."""
        order = F.col(self.order)
        rows = self.used.add(batch.select("id", self.order, "ts_sec", "temperature"), batch_id)
        done = self.done.before(batch_id)
        if done is None:
            done = rows.sparkSession.createDataFrame([], self.done.schema)
        own = rows.groupBy("id").agg(F.count(F.lit(1)).alias("own"), F.min(F.struct(order.alias("first_order"), F.col("ts_sec").alias("first_ts"))).alias("own_first"),
                                     F.max(self.order).alias("own_last"))
        former = F.when(F.col("steps").isNotNull(), F.struct("first_order", "first_ts"))
        self.done.write(own.join(done, "id", "full").select(
            "id", (F.coalesce("steps", F.lit(0)) + F.coalesce("own", F.lit(0))).alias("steps"), F.least(former, "own_first").alias("first"),
            F.greatest("last_order", "own_last").alias("last_order")).select("id", "steps", "first.*", "last_order"), batch_id)

        steps = done.select("id", "steps")
        late = rows.join(done, "id").where(order <= F.col("last_order")).groupBy("id").agg(F.min(self.order).alias("low"))
        if not late.isEmpty():
            write_batch(late.select("id", F.col("low").alias("first"), F.lit(END_OF_ORDER).alias("last")), f"{self.root}/replaced", batch_id)
            again = self.used.before(batch_id).join(late, "id").where(order >= F.col("low")).drop("low")
            steps = steps.join(again.groupBy("id").agg(F.count(F.lit(1)).alias("again")), "id", "left").select(
                "id", (F.col("steps") - F.coalesce("again", F.lit(0))).alias("steps"))
            rows = rows.unionByName(again)
        first = self.done.before(batch_id + 1).select("id", "first_ts")
        scanned = keyed_scan(rows, ["id"], [self.order], Scan(count="own")).join(first, "id").join(steps, "id", "left")
        step = F.coalesce("steps", F.lit(0)) + F.col("own")
        temperature = F.when(step == 1, F.col("temperature")).otherwise(F.col("temperature") + self.add)
        return scanned.select("id", step.alias("step"), self.order, (F.col("first_ts") + step - 1).alias("ts_sec"), temperature.alias("temperature"))


class SeenNumbers:
    """Drops rows whose number was seen before, over micro-batches in any order.

    The numbers seen are carried under ``root`` as ranges without gaps, so what is
    kept grows with the gaps between them, not with the rows. Rows without a
    number stay.
    """

    def __init__(self, spark: SparkSession, root: str, order: str = "seq"):
        self.order = order
        self.ranges = VersionedTable(spark, root, T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]))

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``batch`` with new numbers, each once."""
        number = F.col(self.order)
        numbered = batch.where(number.isNotNull())
        rows = numbered.dropDuplicates([self.order])
        seen = self.ranges.before(batch_id)
        both = numbered.select(number.alias("first"), number.alias("last")).distinct()
        if seen is not None:
            both = both.unionByName(seen)
            # A row is new if no range that starts at or before it reaches it.
            starts = seen.select(F.col("first").alias(self.order), F.col("last").alias("_reach"), F.lit(0).alias("_row"))
            marked = starts.unionByName(rows.withColumns({"_reach": F.lit(None).cast("long"), "_row": F.lit(1)}), allowMissingColumns=True)
            reached = keyed_scan(marked, [], [self.order, "_row"], Scan(maxes=[("_reach", "_upto", True)]))
            rows = reached.where((F.col("_row") == 1) & (F.col("_upto").isNull() | (F.col("_upto") < number))).select(batch.columns)
        # Ranges that touch or overlap become one, named by the start of its first.
        apart = keyed_scan(both, [], ["first", "last"], Scan(maxes=[("last", "upto", False)]), keep_bucket=True)
        start = F.when(F.col("upto").isNull() | (F.col("first") > F.col("upto") + 1), F.col("first"))
        joined = keyed_scan(apart.withColumn("start", start), [], ["first", "last"], Scan(maxes=[("start", "whole", True)]))
        self.ranges.write(joined.groupBy(F.col("whole").alias("first")).agg(F.max("last").alias("last")), batch_id)
        return rows.unionByName(batch.where(number.isNull()))


class SilentSensors:
    """Alerts for sensors without a newer reading for ``silence`` seconds of event time.

    The watermark trails the largest event time of all sensors by ``delay``
    seconds. A sensor is silent once the watermark is ``silence`` seconds past
    its latest event time, and is reported once for each such time, in the
    micro-batch in which that happens. Each sensor's latest event time, and
    whether it was reported, are carried under ``root``; copies and older
    readings change neither. Readings without a value are signs of life too.
    """

    def __init__(self, spark: SparkSession, root: str, silence: int = 3600, delay: int = 1, order: str = "seq"):
        self.wait = silence + delay
        self.silence = silence
        self.order = order
        self.sensors = VersionedTable(spark, root, T.StructType([
            T.StructField("id", T.StringType()), T.StructField("last_seen", T.LongType()),
            T.StructField("reported", T.BooleanType())]))

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The alerts that fall due in ``batch``: ``id, last_seen, alert_at``."""
        rows = batch.select("id", self.order, "ts_sec")
        known = self.sensors.before(batch_id)
        if known is None:
            known = rows.sparkSession.createDataFrame([], self.sensors.schema)
        start = known.agg(F.max("last_seen")).first()[0]
        now = F.greatest("now", F.lit(start).cast("long"))

        # A sensor that speaks again was silent if the clock had run past its time just before.
        timed = keyed_scan(rows, [], [self.order], Scan(maxes=[("ts_sec", "now", False)]))
        seen = keyed_scan(timed, ["id"], [self.order], Scan(maxes=[("ts_sec", "own", False)]))
        seen = seen.join(known, "id", "left").withColumn("latest", F.greatest("own", "last_seen"))
        told = F.coalesce(F.col("reported") & (F.col("latest") == F.col("last_seen")), F.lit(False))
        back = seen.where((F.col("ts_sec") > F.col("latest")) & (now >= F.col("latest") + self.wait) & ~told)

        # The others are silent if the clock has run past their time at the end.
        own = rows.groupBy("id").agg(F.max("ts_sec").alias("own"))
        end = rows.agg(F.greatest(F.max("ts_sec"), F.lit(start).cast("long"))).first()[0]
        both = known.join(own, "id", "full").withColumn("latest", F.greatest("own", "last_seen"))
        silent = F.col("latest") + self.wait <= F.lit(end).cast("long")
        both = both.select("id", "latest", silent.alias("silent"), told.alias("told"))
        self.sensors.write(both.select("id", F.col("latest").alias("last_seen"), F.col("silent").alias("reported")), batch_id)
        alerts = back.select("id", "latest").unionByName(both.where("silent and not told").select("id", "latest"))
        return alerts.select("id", F.col("latest").alias("last_seen"), (F.col("latest") + self.silence).alias("alert_at"))


class RiseTimers:
    """Sustained rises over micro-batches whose rows go on where those before ended.

    Each sensor's previous reading and pending deadline are carried under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, delay: int = 10):
        self.spark, self.root, self.delay = spark, root, delay
        self.timers = VersionedTable(spark, f"{root}/timers", T.StructType([
            T.StructField("id", T.StringType()), T.StructField("previous", T.DoubleType()), T.StructField("due", T.LongType()),
            T.StructField("reached", T.BooleanType())]))

    def apply(self, rows: DataFrame, order: list[str], now: int | None, batch_id: int) -> DataFrame:
        """The alerts up to time ``now``, that of the last row of any sensor: ``id, armed_at, fired_at``."""
        timers = self.timers.before(batch_id)
        if timers is not None:
            due = F.when(F.col("reached"), NO_DEADLINE).otherwise(F.coalesce("due", F.lit(NO_DEADLINE)))
            timers = timers.select("id", F.col("previous").alias("temperature"), due.alias("due"))
        found = rise_timers(rows, self.delay, 0.0, "id", order, "ts_sec", "temperature", timers)
        write_batch(found, f"{self.root}/rises", batch_id)
        rises = self.spark.read.schema(found.schema).parquet(f"{self.root}/rises/batch={batch_id}")
        due = F.when(F.col("due") != NO_DEADLINE, F.col("due"))
        reached = F.coalesce(due <= F.lit(now).cast("long"), F.lit(False))
        self.timers.write(rises.where("fired is null").select("id", F.col("temperature").alias("previous"), due.alias("due"), reached.alias("reached")), batch_id)
        # These deadlines passed without a later reading of their sensor.
        silent = self.timers.before(batch_id + 1).where("reached").select("id", (F.col("due") - self.delay).alias("armed_at"), F.col("due").alias("fired_at"))
        return fired_rises(rises, self.delay).unionByName(silent)


class EventTimeRises:
    """Sustained rises in the order of event time.

    The watermark trails the largest event time of all sensors by ``lateness``
    seconds. Readings wait under ``root`` until it has reached them, and are then
    applied in the order of their event times. Readings that arrive behind it come
    too late for that; they go to ``<root>/late``. Micro-batches must come in the order of
    ``order``, but where they are cut doesn't matter.
    """

    def __init__(self, spark: SparkSession, root: str, delay: int = 10, lateness: int = 60, order: str = "seq"):
        self.root, self.lateness, self.order = root, lateness, order
        self.timers = RiseTimers(spark, root, delay)
        self.waiting = VersionedTable(spark, f"{root}/waiting", T.StructType([
            T.StructField("id", T.StringType()), T.StructField(order, T.LongType()), T.StructField("ts_sec", T.LongType()), T.StructField("temperature", T.DoubleType())]))
        self.clock = VersionedTable(spark, f"{root}/clock", T.StructType([T.StructField("ts_sec", T.LongType())]))

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The alerts that the watermark has reached: ``id, armed_at, fired_at``."""
        clock = self.clock.before(batch_id)
        start = F.lit(None if clock is None else clock.first().ts_sec).cast("long")
        firsts = self._stored(batch.groupBy("ts_sec").agg(F.min(self.order).alias(self.order)), "firsts", batch_id)
        passed = self._stored(overtaken(firsts, self.lateness, order=self.order), "overtaken", batch_id)
        self.clock.write(firsts.agg(F.greatest(F.max("ts_sec"), start).alias("ts_sec")), batch_id)
        now = self.clock.before(batch_id + 1).first().ts_sec
        watermark = None if now is None else now - self.lateness

        # One small row per second of event time: most often few enough to send to every task.
        passed = F.broadcast(passed) if passed.count() <= BROADCAST_ROWS else passed
        rows = batch.select("id", self.order, "ts_sec", "temperature").join(passed, "ts_sec", "left")
        late = F.coalesce(F.col(self.order) > F.col("overtaken_at"), F.lit(False)) | F.coalesce(F.col("ts_sec") <= start - self.lateness, F.lit(False))
        write_batch(rows.where(late).select(*self.waiting.schema.names).dropDuplicates([self.order]), f"{self.root}/late", batch_id)
        rows, before = rows.where(~late).select(*self.waiting.schema.names), self.waiting.before(batch_id)
        rows = rows if before is None else rows.unionByName(before)
        reached = F.coalesce(F.col("ts_sec") <= F.lit(watermark).cast("long"), F.lit(False))
        self.waiting.write(rows.where(~reached), batch_id)
        return self.timers.apply(rows.where(reached), ["ts_sec", self.order], watermark, batch_id)

    def _stored(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        write_batch(rows, f"{self.root}/{name}", batch_id)
        return self.timers.spark.read.schema(rows.schema).parquet(f"{self.root}/{name}/batch={batch_id}")
