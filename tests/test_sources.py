"""Raw source ingest keeps every line and record, with invalid UTF-8 bytes
replaced."""

import os

import pyarrow.parquet as pq

from heatline.operators import ingest
from heatline.plans import jobs
from heatline.sources.kafka import queue_records


def test_kafka_messages_become_queue_records(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.001/sensor_feed.parquet")
    names = {"partition_id": "partition", "record_offset": "offset", "record_key": "key", "record_time": "timestamp", "time_type": "timestampType"}
    mapped = queue_records(records.withColumnsRenamed(names))
    assert mapped.select(records.columns).schema == records.schema
    good = [ingest.good_readings(ingest.parse_feed(r), ["partition_id", "record_offset"]) for r in (records, mapped)]
    assert good[0].count() > 0 and good[0].exceptAll(good[1]).isEmpty() and good[1].exceptAll(good[0]).isEmpty()


def test_source_ingest_counts_and_decoding(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    out = jobs.source_ingest_job(spark, folder)
    lines = pq.read_table(f"{folder}/sensor_lines.parquet").to_pylist()
    feed = [r for r in pq.read_table(f"{folder}/sensor_feed.parquet").to_pylist()
            if r["topic"] == "sensor.readings"]
    rows = out.collect()
    assert len(rows) == len(lines) + len(feed)
    got = {(r.partition_id, r.origin): r.value for r in rows if r.label == "kafka source"}
    for r in feed:
        v = r["value"]
        want = None if v is None else v.decode("utf-8", "replace")
        assert got[(r["partition_id"], r["record_offset"])] == want
    files = {r.origin: r.value for r in rows if r.label == "file source"}
    assert all(files[r["line_id"]] == r["value"] for r in lines)


def test_raw_sources_of_empty_tables(spark, data_dir, tmp_path):
    for name in ("sensor_lines", "sensor_feed"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.source_ingest_job(spark, str(tmp_path)).collect() == []
