"""Streaming operators fed in several micro-batches equal their batch forms,
and a stopped job resumes without losing or repeating input."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from heatline.operators import alerts, ingest as ingest_ops
from heatline.operators.aggregates import rolling_reduce
from heatline.operators.udf import KeyedFunction
from heatline.plans import jobs, maintenance, streams
from heatline.sources.tables import READINGS_SCHEMA
from heatline.streaming import ingest, keyed
from heatline.streaming import windows as stream_windows
from heatline.streaming.process import keyed_process_stream
from heatline.streaming.runner import drain, read_batches, write_batch
from sql_compare import compare, duck


def chunked(src: str, order: str, parts: int, dest: str, first: int = 0, last: int | None = None):
    """Write the table as ``parts`` files in ``order`` (one per micro-batch)."""
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    os.makedirs(dest, exist_ok=True)
    for i in range(first, parts if last is None else last):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{dest}/chunk-{i:04d}.parquet")
        time.sleep(0.05)


@pytest.fixture(scope="module")
def readings_chunks(data_dir):
    d = tempfile.mkdtemp(prefix="chunks-")
    chunked(f"{data_dir}/sf0.01/readings.parquet", "seq", 4, d)
    return d


def stream_of(spark, d, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(d)


def test_jump_alert_stream_equals_batch(spark, data_dir, readings_chunks):
    out = tempfile.mkdtemp(prefix="jump-")
    step = keyed.JumpAlerts(spark, f"{out}/state")
    q = drain(stream_of(spark, readings_chunks, READINGS_SCHEMA).writeStream.foreachBatch(
        lambda batch, n: write_batch(step.apply(batch, n), f"{out}/a", n)), f"{out}/cp")
    assert len(q.recentProgress) >= 4
    got = sorted(map(tuple, read_batches(spark, f"{out}/a", streams.JUMP).collect()))
    batch = alerts.jump_alert(spark.read.parquet(f"{data_dir}/sf0.01/readings.parquet"))
    assert got == sorted(map(tuple, batch.collect()))


def halves(spark, data_dir, table, order, tmp_path):
    """A folder with the first half of a table, and a function that adds the rest."""
    target = f"{tmp_path}/{table}.parquet"
    source = f"{data_dir}/sf0.001/{table}.parquet"
    chunked(source, order, 2, target, 0, 1)
    return lambda: chunked(source, order, 2, target, 1, 2)


@pytest.mark.parametrize("query,table,order", [
    (streams.stream_jump_alert, "readings", "seq"), (streams.stream_rolling_reduce, "readings", "seq"),
    (jobs.jump_alert_job, "sensor_lines", "line_id"), (jobs.transform_job, "sensor_lines", "line_id"),
    (jobs.landing_ingest_job, "sensor_lines", "line_id"), (jobs.feed_ingest_job, "sensor_feed", "record_time"),
    (jobs.stream_word_count_job, "text_lines", "line_id"), (jobs.redis_latest_job, "sensor_lines", "line_id"),
    (jobs.jdbc_upsert_job, "sensor_lines", "line_id"), (jobs.feed_upsert_temperatures, "sensor_feed", "record_time"),
    (streams.silent_sensor_job, "readings", "seq"), (streams.alert_digest_job, "readings", "seq"), (streams.window_corrections_job, "readings", "seq"),
    (streams.stream_dedup_readings, "readings", "seq"), (maintenance.temperatures_changelog_job, "sensor_lines", "line_id"), (jobs.kafka_relay_job, "sensor_feed", "record_time"), (jobs.sustained_rise_job, "sensor_lines", "line_id"),
])
def test_stopped_job_resumes_with_the_result_of_one_run(spark, data_dir, tmp_path, query, table, order):
    os.symlink(f"{data_dir}/sf0.001/temperatures.parquet", f"{tmp_path}/temperatures.parquet")
    add_rest = halves(spark, data_dir, table, order, tmp_path)
    query(spark, str(tmp_path), run=f"{tmp_path}/run").count()
    add_rest()
    resumed = sorted(map(repr, query(spark, str(tmp_path), run=f"{tmp_path}/run").collect()))
    assert resumed == sorted(map(repr, query(spark, f"{data_dir}/sf0.001").collect()))


@pytest.mark.parametrize("query,table", [(jobs.jdbc_upsert_job, "sensor_lines"), (jobs.feed_upsert_temperatures, "sensor_feed")])
def test_upsert_jobs_quarantine_what_they_cannot_store(spark, data_dir, tmp_path, query, table):
    query(spark, f"{data_dir}/sf0.01", run=str(tmp_path))
    bad = spark.read.parquet(f"{tmp_path}/quarantine")
    rows = spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet")
    parsed = ingest_ops.with_parsed(rows) if table == "sensor_lines" else ingest_ops.parse_feed(rows)
    kept = parsed.where("_parsed is not null and not isnan(_parsed.temperature) "
                        "and abs(_parsed.temperature) < double('inf') and length(_parsed.id) <= 20")
    assert bad.count() + kept.count() == parsed.count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} == {"not a reading", "not storable"}


def test_history_counts_each_delivery_once(spark, data_dir, tmp_path):
    """Half of the lines, then the rest, then nothing new: the last two give the same table."""
    tables, run = f"{tmp_path}/tables", f"{tmp_path}/run"
    chunked(f"{data_dir}/sf0.001/sensor_feed.parquet", "record_time", 1, f"{tables}/sensor_feed.parquet")
    add_rest = halves(spark, data_dir, "sensor_lines", "line_id", tables)

    def history():
        return sorted(map(repr, jobs.readings_history_job(spark, tables, run=run).collect()))

    half = history()
    add_rest()
    whole = history()
    assert half != whole == history()
    ok, n, m = compare(jobs.readings_history_job(spark, tables, run=run), duck(f"{data_dir}/sf0.001"), jobs.READINGS_HISTORY_JOB_SQL)
    assert ok, (n, m)


def test_silent_sensors_are_reported_once(spark, tmp_path):
    """A replay row by row, with its own watermark and timers, over several micro-batches."""
    rows = [(1, "a", 0), (2, "b", 3000), (3, "b", 3601), (4, "c", 10), (5, "a", 3700), (5, "a", 3700),
            (6, "b", 9000), (7, "d", 100), (8, "a", 5000), (9, "a", 9001), (10, "b", 20000)]
    expected, last, pending, clock = [], {}, {}, -10**9
    for _, name, ts in rows:
        if ts > last.get(name, -1):
            last[name] = pending[name] = ts
        clock = max(clock, ts)
        for sensor in [s for s, t in pending.items() if clock - 1 >= t + 3600]:
            expected.append((sensor, pending[sensor], pending.pop(sensor) + 3600))
    for size in (1, 3, len(rows)):
        silent = keyed.SilentSensors(spark, f"{tmp_path}/{size}")
        got = []
        for n, at in enumerate(range(0, len(rows), size)):
            batch = spark.createDataFrame([(*r, None) for r in rows[at:at + size]], READINGS_SCHEMA)
            got += map(tuple, silent.apply(batch, n).collect())
        assert sorted(got) == sorted(expected)


def in_batches(spark, step, rows, sizes, root, schema, order="seq"):
    """What stands after ``rows`` were applied in micro-batches of these sizes, each of them twice."""
    at = 0
    for n, size in enumerate(sizes):
        batch = spark.createDataFrame(rows[at:at + size], READINGS_SCHEMA)
        for _ in range(2):
            write_batch(step.apply(batch, n), f"{root}/results", n)
        at += size
    assert at == len(rows)
    return sorted(map(tuple, keyed.current_results(spark, f"{root}/results", schema, root).collect()))


#: Made up: sensor "a" is busy, "b" has two readings, some rows are copies, and one sensor comes last.
SHUFFLED = [(seq, "b" if seq in (5, 33) else "c" if seq > 37 else "a", 100 + seq, None if seq % 11 == 0 else float(seq * seq % 41)) for seq in [
    20, 21, 22, 30, 33, 3, 25, 23, 23, 31, 40, 1, 2, 5, 24, 32, 34, 35, 4, 20, 39, 36, 6]]


@pytest.mark.parametrize("sizes", [[23], [5, 1, 3, 14]])
def test_readings_in_any_order_give_the_batch_results(spark, tmp_path, sizes):
    whole = spark.createDataFrame(SHUFFLED, READINGS_SCHEMA)
    jumps = in_batches(spark, keyed.JumpAlerts(spark, f"{tmp_path}/j"), SHUFFLED, sizes, f"{tmp_path}/j", streams.JUMP)
    assert jumps == sorted(map(tuple, alerts.jump_alert(whole).collect())) and len(jumps) > 5
    steps = in_batches(spark, keyed.RollingReduce(spark, f"{tmp_path}/r"), SHUFFLED, sizes, f"{tmp_path}/r", streams.STEPS)
    assert steps == sorted(map(tuple, rolling_reduce(whole).select(*streams.STEPS.names).collect()))


def test_records_reach_the_given_delivery(spark, data_dir, tmp_path):
    for name, query in (("a", jobs.search_index_job), ("b", jobs.redis_latest_job), ("c", jobs.kafka_relay_job)):
        wrote = query(spark, f"{data_dir}/sf0.001", deliver=lambda rows: rows.write.mode("append").parquet(f"{tmp_path}/{name}"))
        assert sorted(map(repr, spark.read.parquet(f"{tmp_path}/{name}").collect())) == sorted(map(repr, wrote.collect()))


def test_upserts_reach_the_given_delivery(spark, data_dir, tmp_path):
    table = jobs.jdbc_upsert_job(spark, f"{data_dir}/sf0.001", deliver=lambda rows: rows.write.mode("append").parquet(f"{tmp_path}/rows"))
    sent = {r.id: r.temperature for r in spark.read.parquet(f"{tmp_path}/rows").collect()}
    assert len(sent) > 5 and sent.items() <= {r.sensor: r.temp for r in table.collect()}.items()


@pytest.mark.parametrize("size,slide", [(10, None), (15, 5)])
def test_window_min_stream_in_batches(spark, data_dir, readings_chunks, size, slide):
    from heatline.plans.streams import _stream_window_sql
    out = tempfile.mkdtemp(prefix="win-")
    s = stream_of(spark, readings_chunks, READINGS_SCHEMA)
    stream_windows.window_min_stream(s, out, f"{out}/cp", size, slide, delay=1)
    stream_windows.flush_open_windows(spark, out)
    ok, n, m = compare(stream_windows.emitted_windows(spark, out), duck(f"{data_dir}/sf0.01"),
                       _stream_window_sql(size, slide or size))
    assert ok, (n, m)


def session(spark, rows, out, size, slide):
    """The windows closed after each of ``rows``, which arrive one by one: ``(start, id, minimum)``."""
    after, seen = [], set()
    for n, (name, ts, temperature) in enumerate(rows):
        row = spark.createDataFrame([(n, name, ts, float(temperature))], READINGS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{out}/rows")
        stream_windows.window_min_stream(stream_of(spark, f"{out}/rows", READINGS_SCHEMA), out, f"{out}/cp", size, slide, delay=1)
        now = {(int(r.window_start.timestamp()), r.id, r.min_temperature) for r in stream_windows.emitted_windows(spark, out).collect()}
        after.append(now - seen)
        seen = now
    return after


def test_windows_close_when_the_watermark_passes_their_end(spark, tmp_path):
    a = [("s1", 199, 35.8), ("s6", 201, 15.4), ("s1", 209, 29), ("s1", 210, 28), ("s1", 201, 27), ("s1", 211, 26)]
    # The fifth row is behind the watermark, but its window is still open.
    assert session(spark, a, str(tmp_path / "tumbling"), 10, None) == [
        set(), {(190, "s1", 35.8)}, set(), set(), set(), {(200, "s1", 27.0), (200, "s6", 15.4)}]
    b = [("s1", 199, 35.8), ("s1", 200, 34), ("s1", 201, 33), ("s1", 204, 30), ("s1", 205, 29), ("s1", 206, 28)]
    assert session(spark, b, str(tmp_path / "sliding"), 15, 5) == [
        set(), set(), {(185, "s1", 35.8)}, set(), set(), {(190, "s1", 30.0)}]


@pytest.mark.parametrize("store", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"])
def test_keyed_function_keeps_state_and_timers_on_a_stream(spark, tmp_path, store):
    class QuietFor10(KeyedFunction):
        """Reports a key's number of readings once none came for 10 s."""

        def process(self, state, row, ctx):
            if "due" in state:
                ctx.delete(state["due"])
            state.update(id=row["id"], n=state.get("n", 0) + 1, due=ctx.clock + 10)
            ctx.register(state["due"])
            return ()

        def on_timer(self, state, due, ctx):
            return [(state["id"], due, state["n"])]

    batches = [[(1, "a", 100), (2, "b", 101), (3, "a", 105)], [(4, "b", 109), (5, "c", 112)], [(6, "c", 140), (7, "a", 90)], [(8, "b", 141)]]
    for n, rows in enumerate(batches):
        spark.createDataFrame([(*r, 1.0) for r in rows], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/rows")
        time.sleep(0.05)
    rows = stream_of(spark, f"{tmp_path}/rows", READINGS_SCHEMA)
    counts = keyed_process_stream(rows, QuietFor10, "id", "seq", "ts_sec", T.StructType().add("id", "string").add("due", "long").add("n", "long"))
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, f"org.apache.spark.sql.execution.streaming.state.{store}")
    try:
        drain(counts.writeStream.format("parquet").option("path", f"{tmp_path}/out"), f"{tmp_path}/cp")
    finally:
        spark.conf.set(key, before)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    # The late third reading of "a" counts. Timers at 150 and 151 are still pending.
    assert got == [("a", 115, 3), ("b", 119, 2), ("c", 122, 1)]


LINES = "line_id long, file string, line_no int, value string"


def test_landing_ingest_resumes(spark, data_dir):
    src = f"{data_dir}/odd/sensor_lines.parquet"
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="ingest-")
    chunked(src, "line_id", 4, landing, 0, 2)
    ingest.ingest_lines(stream_of(spark, landing, LINES), out, f"{out}/cp")
    chunked(src, "line_id", 4, landing, 2, 4)
    ingest.ingest_lines(stream_of(spark, landing, LINES), out, f"{out}/cp")
    good = read_batches(spark, f"{out}/readings", ingest_ops.good_readings(
        ingest_ops.with_parsed(spark.read.parquet(src)), ["line_id"]).schema)
    bad = spark.read.parquet(f"{out}/quarantine")
    lines = spark.read.parquet(src)
    assert good.count() + bad.count() == lines.count()
    ids = good.select("line_id").union(bad.select("line_id"))
    assert ids.distinct().count() == lines.count()


def replayed_rises(rows, delay=10, lateness=60):
    """The timer rules reading by reading, in the order of event time, up to the last watermark."""
    clock, kept = None, []
    for row in sorted(set(rows)):
        if clock is None or row[2] > clock - lateness:
            kept.append(row)
        clock = row[2] if clock is None else max(clock, row[2])
    alerts, sensors = [], {}
    for seq, name, ts, t in sorted(kept, key=lambda r: (r[2], r[0])):
        if ts > clock - lateness or t is None:
            continue
        previous, due = sensors.get(name, (0.0, None))
        if due is not None and due <= ts:
            alerts.append((name, due - delay, due))
            due = None
        if t > previous and due is None:
            due = ts + delay
        elif t < previous or previous == 0.0:
            due = None
        sensors[name] = t, due
    return sorted(alerts + [(name, due - delay, due) for name, (_, due) in sensors.items() if due is not None and due <= clock - lateness])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_event_time_rises_equal_a_replay(spark, data_dir, tmp_path, scale):
    rows = spark.read.parquet(f"{data_dir}/{scale}/readings.parquet").select("seq", "id", "ts_sec", "temperature").where("not isnan(temperature) or temperature is null")
    expected = replayed_rises(list(map(tuple, rows.collect())))
    assert len(expected) > 100
    for cuts in ([], [0.01, 0.3, 0.31, 0.9]):
        rises, got = keyed.EventTimeRises(spark, f"{tmp_path}/{len(cuts)}"), []
        bounds = [-1, *(rows.approxQuantile("seq", cuts, 0.001) if cuts else []), 2**63 - 1]
        for n, (above, upto) in enumerate(zip(bounds, bounds[1:])):
            got += map(tuple, rises.apply(rows.where((rows.seq > above) & (rows.seq <= upto)), n).collect())
        assert sorted(got) == expected


def test_rises_go_on_across_ranges_of_readings(spark, tmp_path):
    """Readings made up for the test: one sensor never falls, one falls seldom, one often, and many have a few readings."""
    rows = [(n, "steady", n // 2, 1.0 + n // 7) for n in range(0, 1200, 3)] + [(n, "seldom", n // 2, float(n % 300)) for n in range(1, 1200, 3)]
    rows += [(n, "often" if n % 2 else f"few{n % 50}", n // 2, float(n * 37 % 11 - 2)) for n in range(2, 1200, 3)]
    df = spark.createDataFrame(rows + rows[::9], READINGS_SCHEMA)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rises = keyed.EventTimeRises(spark, str(tmp_path))
        got = [tuple(r) for n, part in enumerate((df.where("seq < 500"), df.where("seq >= 500"))) for r in rises.apply(part, n).collect()]
    finally:
        spark.conf.set(key, before)
    expected = replayed_rises(rows)
    assert sorted(got) == expected and {"steady", "seldom", "often"} < {name for name, _, _ in expected}


def test_rise_timers_sort_the_readings_once(spark, capsys):
    df = spark.createDataFrame([(1, "a", 1, 1.0)], READINGS_SCHEMA)
    alerts.rise_timers(df, 10, 0.0, "id", ["ts_sec", "seq"], "ts_sec", "temperature").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange rangepartitioning") == 1 and "Window" not in plan and "Join" not in plan
