"""End-to-end streaming jobs over the landing lines and the queue records.

Each query runs its job on the table read as a stream (``availableNow``: all
present input, then stop) and returns what the job wrote. All of it lies in the
``run`` folder: a call with the folder of an earlier one resumes after the input
that was already used, and without it a new folder is made.

Jobs that feed another system write their records to the run folder and, if
``deliver`` is given, hand each micro-batch's records to it. A micro-batch that
is repeated after a failure is delivered again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.operators import aggregates, ingest, routing
from heatline.operators.alerts import RISE_SCHEMA
from heatline.operators.scan import Scan, keyed_scan
from heatline.session import new_run_dir
from heatline.sinks import jdbc, kafka, kv, search
from heatline.sources.tables import read_table, stream_table
from heatline.streaming import ingest as stream_ingest
from heatline.streaming import keyed, windows as stream_windows
from heatline.streaming.ordered import BATCH_BYTES, drain_in_order
from heatline.streaming.runner import VersionedTable, drain, read_batches, write_batch

LINE_READING = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts_sec", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "sensor_lines")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "sensor_feed")


def landing_ingest_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Landing lines to typed readings; bad lines to quarantine."""
    run = run or new_run_dir(spark, "landing_ingest")
    stream_ingest.ingest_lines(_lines(spark, folder), run, f"{run}/checkpoint")
    return read_batches(spark, f"{run}/readings", LINE_READING)


FEED_READING = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts_sec", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])


def feed_ingest_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Queue records of the readings topic to typed readings, once each."""
    run = run or new_run_dir(spark, "feed_ingest")
    stream_ingest.ingest_feed(_feed(spark, folder), run, f"{run}/checkpoint")
    return read_batches(spark, f"{run}/readings", FEED_READING)


def source_ingest_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Raw lines and raw records in one table partitioned by source label."""
    run = run or new_run_dir(spark, "source_ingest")
    stream_ingest.write_raw_sources(_lines(spark, folder), _feed(spark, folder),
                                    f"{run}/raw", f"{run}/checkpoint")
    return spark.read.schema("label string, partition_id int, origin long, value string").parquet(f"{run}/raw")


HISTORY = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("ts_sec", T.LongType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("file_deliveries", T.LongType()), T.StructField("queue_deliveries", T.LongType()),
])


def readings_history_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """All measurements that files and the queue delivered, each once, as table ``<run>/history``.

    Each micro-batch adds its own counts, and the table is summed up from
    these. So a later call reads only new lines and records, and without any
    the table stays the same. What is no reading goes to quarantine with its origin.
    """
    run = run or new_run_dir(spark, "readings_history")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.with_parsed(batch, "text").persist()
        try:
            write_batch(ingest.measurements(parsed), f"{run}/measurements", batch_id)
            write_batch(ingest.bad_lines(parsed, ["channel", "place", "position", "raw"]), f"{run}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    drain(ingest.deliveries(_lines(spark, folder), _feed(spark, folder)).writeStream.foreachBatch(write), f"{run}/checkpoint")
    counts = [F.sum(c).alias(c) for c in ("file_deliveries", "queue_deliveries")]
    merged = read_batches(spark, f"{run}/measurements", HISTORY).groupBy("id", "ts_sec", "temperature").agg(*counts)
    return VersionedTable(spark, f"{run}/history", HISTORY).replace(merged)


Deliver = Callable[[DataFrame], None]


def _parsed_lines_job(spark: SparkSession, folder: str, run: str, use: Callable[[DataFrame, int], None],
                      in_order: bool = False, trigger_interval: str | None = None, max_bytes: int = BATCH_BYTES) -> None:
    """Call ``use(good_readings, batch_id)`` per micro-batch, quarantining bad lines.

    With ``in_order``, micro-batches of up to about ``max_bytes`` ascend in ``line_id``; otherwise they take files
    as they came, which is the only way with a ``trigger_interval``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.with_parsed(batch).persist()
        try:
            use(ingest.good_readings(parsed, ["line_id"]), batch_id)
            write_batch(ingest.bad_lines(parsed, ["line_id", "file", "line_no", "value"]),
                        f"{run}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    if in_order and not trigger_interval:
        drain_in_order(spark, folder, "sensor_lines", "line_id", write, run, max_bytes)
    else:
        drain(_lines(spark, folder).writeStream.foreachBatch(write), f"{run}/checkpoint", trigger_interval)


FREEZING = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("output", T.StringType()),
    T.StructField("id", T.StringType()), T.StructField("ts_sec", T.LongType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("message", T.StringType()),
])


def freezing_alert_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Readings to ``<run>/main``, or below 32 degrees as freezing alerts to ``<run>/side``."""
    run = run or new_run_dir(spark, "freezing_alert")

    def use(good: DataFrame, batch_id: int) -> None:
        routed = routing.route_side_output(good, 32.0).select(*FREEZING.fieldNames())
        for output in ("main", "side"):
            write_batch(routed.where(F.col("output") == output), f"{run}/{output}", batch_id)

    _parsed_lines_job(spark, folder, run, use)
    return read_batches(spark, f"{run}/main", FREEZING).unionByName(read_batches(spark, f"{run}/side", FREEZING))


SEARCH_DOC = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.StringType()), T.StructField("ts", T.StringType()),
])


def search_index_job(spark: SparkSession, folder: str, run: str | None = None, deliver: Deliver | None = None) -> DataFrame:
    """One search document per reading, keyed by line id; deliver with ``search.deliver_bulk``."""
    run = run or new_run_dir(spark, "search_index")

    def use(good: DataFrame, batch_id: int) -> None:
        documents = search.search_documents(good, "line_id")
        write_batch(documents, f"{run}/out", batch_id)
        if deliver:
            deliver(documents)

    _parsed_lines_job(spark, folder, run, use)
    return read_batches(spark, f"{run}/out", SEARCH_DOC)


RELAY = T.StructType([
    T.StructField("partition_id", T.IntegerType()), T.StructField("record_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])


def kafka_relay_job(spark: SparkSession, folder: str, run: str | None = None, deliver: Deliver | None = None) -> DataFrame:
    """Queue records re-published as ``SensorReading(...)`` text; deliver with ``kafka.publish``."""
    run = run or new_run_dir(spark, "kafka_relay")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_feed(batch).persist()
        try:
            good = ingest.good_readings(parsed, ["partition_id", "record_offset"])
            records = kafka.relay_records(good)
            write_batch(records, f"{run}/out", batch_id)
            if deliver:
                deliver(records)
            write_batch(ingest.bad_lines(parsed, stream_ingest.FEED_RAW), f"{run}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    drain(_feed(spark, folder).writeStream.foreachBatch(write), f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out", RELAY)


#: What decides which of a sensor's readings is the latest: the first column, then the others.
ORDER = ["o1", "o2", "o3"]
LATEST = T.StructType([
    T.StructField("id", T.StringType()), *[T.StructField(o, T.LongType()) for o in ORDER],
    T.StructField("temperature", T.DoubleType()),
])
TARGET = T.StructType([
    T.StructField("sensor", T.StringType()), T.StructField("temp", T.DoubleType()),
    *[T.StructField(o, T.LongType()) for o in ORDER],
])


def redis_latest_job(spark: SparkSession, folder: str, run: str | None = None, deliver: Deliver | None = None) -> DataFrame:
    """Each sensor's latest temperature as a field of hash sensor_temperature; deliver with ``kv.deliver_hash``."""
    run = run or new_run_dir(spark, "redis_latest")
    state = VersionedTable(spark, f"{run}/latest", LATEST)

    def entries(latest: DataFrame) -> DataFrame:
        return kv.hash_entries(latest, ORDER, "sensor_temperature")

    def use(good: DataFrame, batch_id: int) -> None:
        rows = good.select("id", F.col("line_id").alias("o1"), F.lit(0).cast("long").alias("o2"),
                           F.lit(0).cast("long").alias("o3"), "temperature")
        before = state.before(batch_id)
        latest = jdbc.latest_values(rows if before is None else rows.unionByName(before), ORDER)
        state.write(latest.select(*LATEST.fieldNames()), batch_id)
        if deliver:
            deliver(entries(latest.join(rows.select("id").distinct(), "id", "left_semi")))

    _parsed_lines_job(spark, folder, run, use)
    latest = state.latest()
    return entries(latest if latest is not None else spark.createDataFrame([], LATEST))


def _upsert_job(spark: SparkSession, stream: DataFrame, target: DataFrame, run: str,
                parse: Callable[[DataFrame], DataFrame], order: list[Column], raw: list[str], deliver: Deliver | None) -> DataFrame:
    """Upsert each micro-batch's latest reading per sensor into ``<run>/temperatures``.

    The table starts as ``target`` and gets one new version per micro-batch.
    Its rows remember the order of the reading that set them, so older and
    repeated readings change nothing. Records that don't parse or that the
    table can't hold go to quarantine with the reason. ``deliver`` gets the
    readings that took effect.
    """
    table = VersionedTable(spark, f"{run}/temperatures", TARGET)
    start = target.select("sensor", "temp", *[F.lit(None).cast("long").alias(o) for o in ORDER])

    def write(batch: DataFrame, batch_id: int) -> None:
        reason = F.when(F.col("_parsed").isNull(), "not a reading").when(
            ~jdbc.fits_table(F.col("_parsed.id"), F.col("_parsed.temperature")), "not storable")
        parsed = parse(batch).withColumn("reason", reason).persist()
        try:
            good = parsed.where("reason is null").select(
                "_parsed.id", *[c.cast("long").alias(o) for c, o in zip(order, ORDER)], "_parsed.temperature")
            before = table.before(batch_id)
            latest = jdbc.latest_values(good, ORDER)
            table.write(jdbc.upsert(start if before is None else before, latest, ORDER), batch_id)
            if deliver:
                stored = table.before(batch_id + 1).select(F.col("sensor").alias("id"), *ORDER)
                deliver(latest.join(stored, ["id", *ORDER], "left_semi").select("id", "temperature"))
            write_batch(parsed.where("reason is not null").select(*raw, "reason"), f"{run}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    drain(stream.writeStream.foreachBatch(write), f"{run}/checkpoint")
    latest = table.latest()
    return (start if latest is None else latest).select("sensor", "temp")


def jdbc_upsert_job(spark: SparkSession, folder: str, run: str | None = None, deliver: Deliver | None = None) -> DataFrame:
    """The temperatures table after upserting each sensor's latest line; deliver with ``jdbc.jdbc_upsert``."""
    order = [F.col("line_id"), F.lit(0), F.lit(0)]
    return _upsert_job(spark, _lines(spark, folder), read_table(spark, folder, "temperatures"), run or new_run_dir(spark, "jdbc_upsert"),
                       ingest.with_parsed, order, ["line_id", "file", "line_no", "value"], deliver)


def feed_upsert_temperatures(spark: SparkSession, folder: str, run: str | None = None, deliver: Deliver | None = None) -> DataFrame:
    """The temperatures table tracking the queue's latest reading per sensor; deliver with ``jdbc.jdbc_upsert``."""
    order = [F.unix_micros("record_time"), F.col("partition_id"), F.col("record_offset")]
    return _upsert_job(spark, _feed(spark, folder), read_table(spark, folder, "temperatures"), run or new_run_dir(spark, "feed_upsert"),
                       ingest.parse_feed, order, stream_ingest.FEED_RAW, deliver)


TRANSFORM = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("line_id", T.LongType()),
    T.StructField("id", T.StringType()), T.StructField("ts_sec", T.LongType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("status", T.StringType()),
])


def transform_branches(good: DataFrame) -> DataFrame:
    """The stateless branches of the transform job, each under its label."""
    tagged = routing.split_tag(good, 30.0)
    high = routing.select_tags(tagged, ["high"]).drop("tag")
    low = routing.select_tags(tagged, ["low"]).drop("tag")
    both = routing.select_tags(tagged, ["high", "low"]).drop("tag")
    comap = routing.connect_comap(high, low, keep_low=["line_id", "id"])
    picked = routing.filter_prefix(good, "sensor_1")
    return routing.union_all(
        routing.labelled(high, "high"), routing.labelled(low, "low"), routing.labelled(both, "all"),
        routing.labelled(comap, "comap"), routing.labelled(good, "union"),
        routing.labelled(picked, "custom function"), routing.labelled(picked, "custom function"),
    ).select(*TRANSFORM.fieldNames())


def transform_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Parsed lines through reduce, split, co-map, union and prefix branches,
    all written to one table partitioned by label."""
    run = run or new_run_dir(spark, "transform")
    reduce = keyed.RollingReduce(spark, f"{run}/state", order="line_id")

    def use(good: DataFrame, batch_id: int) -> None:
        reduced = routing.labelled(reduce.apply(good, batch_id).drop("step"), "reduce")
        branches = routing.union_all(transform_branches(good), reduced)
        branches.write.mode("overwrite").partitionBy("label").parquet(f"{run}/out/batch={batch_id}")

    _parsed_lines_job(spark, folder, run, use, in_order=True)
    others = read_batches(spark, f"{run}/out", TRANSFORM).where("label != 'reduce'")
    return others.unionByName(keyed.current_results(spark, f"{run}/out", TRANSFORM, f"{run}/state", "line_id").where("label = 'reduce'"))


JUMP_LINE = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("previous", T.DoubleType()), T.StructField("current", T.DoubleType()),
])


def jump_alert_job(spark: SparkSession, folder: str, run: str | None = None, trigger_interval: str | None = None) -> DataFrame:
    """Jump alerts over parsed lines in line order.

    The carried state is committed with every micro-batch. With
    ``trigger_interval="60 seconds"`` the job keeps running and does so once a minute.
    """
    run = run or new_run_dir(spark, "jump_alert")
    alerts = keyed.JumpAlerts(spark, f"{run}/state", order="line_id")
    _parsed_lines_job(spark, folder, run, lambda good, n: write_batch(alerts.apply(good, n), f"{run}/alerts", n), True, trigger_interval)
    return keyed.current_results(spark, f"{run}/alerts", JUMP_LINE, f"{run}/state", "line_id")


def sustained_rise_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Alerts when a sensor's temperature rose and didn't fall for 10 s of processing time.

    The time at which a line is processed is taken as the largest event time of
    all lines up to it, so that a replay of the same lines gives the same
    alerts. Deadlines that this time hasn't reached stay pending.
    """
    run = run or new_run_dir(spark, "sustained_rise")
    clock = VersionedTable(spark, f"{run}/clock", T.StructType([T.StructField("ts_sec", T.LongType())]))
    timers = keyed.RiseTimers(spark, f"{run}/state")

    def use(good: DataFrame, batch_id: int) -> None:
        before = clock.before(batch_id)
        start = F.lit(before.first().ts_sec if before is not None else None).cast("long")
        timed = keyed_scan(good, [], ["line_id"], Scan(maxes=[("ts_sec", "now", True)]))
        write_batch(timed.select("line_id", "id", F.greatest("now", start).alias("ts_sec"), "temperature"), f"{run}/timed", batch_id)
        clock.write(good.agg(F.greatest(F.max("ts_sec"), start).alias("ts_sec")), batch_id)
        timed = spark.read.schema(LINE_READING).parquet(f"{run}/timed/batch={batch_id}")
        now = clock.before(batch_id + 1).first().ts_sec
        write_batch(timers.apply(timed, ["line_id"], now, batch_id), f"{run}/alerts", batch_id)

    _parsed_lines_job(spark, folder, run, use, in_order=True)
    return read_batches(spark, f"{run}/alerts", RISE_SCHEMA)


def window_min_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Parsed lines, 1 s watermark, minimum per 15 s window sliding every 5 s."""
    run = run or new_run_dir(spark, "window_min")
    step = stream_windows.window_min_step(spark, run, "15 seconds", "5 seconds", order="line_id")
    _parsed_lines_job(spark, folder, run, step, in_order=True, max_bytes=stream_windows.BATCH_BYTES)
    stream_windows.flush_open_windows(spark, run)
    return stream_windows.emitted_windows(spark, run)


WORDS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def word_count_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Word totals over all text lines, written as a table."""
    run = run or new_run_dir(spark, "word_count")
    lines = read_table(spark, folder, "text_lines").select("line_id", "value")
    totals = aggregates.word_count(aggregates.tokenize(lines, "value"), "token")
    totals.write.mode("overwrite").parquet(f"{run}/totals")
    return spark.read.parquet(f"{run}/totals")


def stream_word_count_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Running word totals over streamed lines, emitted as ``word,count`` text
    per micro-batch; the final total of a word is its last emitted count."""
    run = run or new_run_dir(spark, "stream_word_count")
    lines = stream_table(spark, folder, "text_lines").select("line_id", "value")
    counts = aggregates.word_count(aggregates.tokenize(lines, "value"), "token")

    def write(batch: DataFrame, batch_id: int) -> None:
        text = batch.select(F.concat_ws(",", "word", F.col("count").cast("string")).alias("value"))
        write_batch(text, f"{run}/updates", batch_id, fmt="text")

    drain(counts.writeStream.outputMode("update").foreachBatch(write), f"{run}/checkpoint")
    return final_word_totals(spark, f"{run}/updates")


def final_word_totals(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The last emitted ``word,count`` line per word (counts only grow)."""
    try:
        lines = spark.read.option("lineSep", "\n").text(updates_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], WORDS)
        raise
    m = F.regexp_extract("value", r"^([\s\S]*),([0-9]+)$", 1)
    c = F.regexp_extract("value", r"^([\s\S]*),([0-9]+)$", 2).cast("long")
    return lines.groupBy(m.alias("word")).agg(F.max(c).alias("count"))


def _good_lines_sql() -> str:
    from heatline.plans.ingest import parsed_sql
    return f"""(SELECT line_id, f_id AS id, p_ts AS ts_sec, p_t AS temperature,
        lower(CAST(p_t AS VARCHAR)) LIKE '%nan' AS t_nan
 FROM {parsed_sql("sensor_lines")} p WHERE good)"""


def _good_feed_sql() -> str:
    from heatline.plans.ingest import parsed_sql
    src = "(SELECT *, try(decode(value)) AS text FROM sensor_feed WHERE topic = 'sensor.readings')"
    return f"""(SELECT partition_id, record_offset, record_time, f_id AS id, p_ts AS ts_sec,
        p_t AS temperature, lower(CAST(p_t AS VARCHAR)) LIKE '%nan' AS t_nan
 FROM {parsed_sql(src, "text")} p WHERE good)"""


LANDING_INGEST_JOB_SQL = f"SELECT line_id, id, ts_sec, temperature FROM {_good_lines_sql()} g"

FEED_INGEST_JOB_SQL = f"""
SELECT partition_id, record_offset, record_time, id, ts_sec, temperature FROM {_good_feed_sql()} g
"""

def _readings_history_job_sql() -> str:
    from heatline.plans.ingest import parsed_sql
    both = """(SELECT 'file' AS channel, value AS text FROM sensor_lines
               UNION ALL SELECT 'queue', try(decode(value)) FROM sensor_feed)"""
    return f"""
SELECT f_id AS id, p_ts AS ts_sec, p_t + 0.0 AS temperature,
       count(*) FILTER (WHERE channel = 'file') AS file_deliveries,
       count(*) FILTER (WHERE channel = 'queue') AS queue_deliveries
FROM {parsed_sql(both, "text")} p WHERE good GROUP BY f_id, p_ts, p_t + 0.0
"""


READINGS_HISTORY_JOB_SQL = _readings_history_job_sql()

FREEZING_ALERT_JOB_SQL = f"""
SELECT line_id, CASE WHEN temperature < 32.0 AND NOT t_nan THEN 'side' ELSE 'main' END AS output,
       id, ts_sec, temperature,
       CASE WHEN temperature < 32.0 AND NOT t_nan THEN 'freezing alert for ' || id END AS message
FROM {_good_lines_sql()} g
"""

TRANSFORM_JOB_SQL = f"""
WITH g AS {_good_lines_sql()},
t AS (SELECT *, temperature > 30.0 AND NOT t_nan AS high FROM g)
SELECT 'reduce' AS label, line_id, id,
       first_value(ts_sec) OVER w + row_number() OVER w - 1 AS ts_sec,
       CASE WHEN row_number() OVER w = 1 THEN temperature ELSE temperature + 10 END AS temperature,
       NULL AS status
FROM g WINDOW w AS (PARTITION BY id ORDER BY line_id)
UNION ALL SELECT 'high', line_id, id, ts_sec, temperature, NULL FROM t WHERE high
UNION ALL SELECT 'low', line_id, id, ts_sec, temperature, NULL FROM t WHERE NOT high
UNION ALL SELECT 'all', line_id, id, ts_sec, temperature, NULL FROM t
UNION ALL SELECT 'comap', line_id, id, ts_sec, temperature, 'warning' FROM t WHERE high
UNION ALL SELECT 'comap', line_id, id, NULL, NULL, 'health' FROM t WHERE NOT high
UNION ALL SELECT 'union', line_id, id, ts_sec, temperature, NULL FROM t
UNION ALL SELECT 'custom function', line_id, id, ts_sec, temperature, NULL FROM t, range(2) k(i)
          WHERE starts_with(id, 'sensor_1')
"""

JUMP_ALERT_JOB_SQL = f"""
WITH p AS (SELECT line_id, id, temperature AS current,
                  lag(temperature) OVER (PARTITION BY id ORDER BY line_id) AS previous
           FROM {_good_lines_sql()} g)
SELECT line_id, id, previous, current FROM p
WHERE previous IS NOT NULL AND NOT isnan(abs(current - previous)) AND abs(current - previous) > 10.0
"""


def _window_min_job_sql() -> str:
    from heatline.plans.streams import _stream_window_sql
    return _stream_window_sql(15, 5, _good_lines_sql(), "line_id")


WINDOW_MIN_JOB_SQL = _window_min_job_sql()


def _upsert_sql(latest: str) -> str:
    return f"""
WITH l AS ({latest}),
u AS (SELECT t.sensor, coalesce(l.temperature, t.temp) AS temp
      FROM temperatures t LEFT JOIN l ON t.sensor = l.id)
SELECT sensor, temp FROM u
UNION ALL
SELECT id, temperature FROM l WHERE id NOT IN (SELECT sensor FROM temperatures)
"""


_USABLE = "NOT t_nan AND abs(temperature) <> 'inf'::DOUBLE AND length(id) <= 20"

JDBC_UPSERT_JOB_SQL = _upsert_sql(f"""
SELECT id, temperature FROM {_good_lines_sql()} g WHERE {_USABLE}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1""")

FEED_UPSERT_TEMPERATURES_SQL = _upsert_sql(f"""
SELECT id, temperature FROM {_good_feed_sql()} g WHERE {_USABLE}
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY record_time DESC, partition_id DESC, record_offset DESC) = 1""")
