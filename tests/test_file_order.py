"""Tables whose files are large and not in the order of their rows."""

import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heatline.plans import jobs, streams


def write_large(rows: pa.Table, path: str, modified: int, size: int = 9 << 30) -> None:
    """A file of 9 GB, or ``size``, with a hole before its footer, so that it takes hardly any disk."""
    content = io.BytesIO()
    pq.write_table(rows, content)
    data = content.getvalue()
    footer = 8 + int.from_bytes(data[-8:-4], "little")
    with open(path, "wb") as file:
        file.write(data[:-footer])
        file.seek(size)
        file.write(data[-footer:])
    os.utime(path, (modified, modified))


#: Made up: two sensors, a copy, late event times and a silence of more than an hour.
SEQ = [1, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10, 11]
IDS = ["a", "a", "b", "a", "a", "a", "a", "b", "a", "a", "b", "a"]
TIMES = [101, 103, 104, 102, 118, 131, 131, 90, 140, 5000, 5002, 5100]
TEMPERATURES = [10.0, 30.0, 31.0, 5.0, 50.0, 51.0, 51.0, 20.0, 21.0, 22.0, 33.0, 23.0]


def make_tables(folder, write) -> str:
    readings = pa.table({"seq": SEQ, "id": IDS, "ts_sec": TIMES, "temperature": TEMPERATURES})
    lines = pa.table({"line_id": SEQ, "file": ["f"] * 12, "line_no": pa.array(SEQ, pa.int32()),
                      "value": [f"{i},{s},{t}" for i, s, t in zip(IDS, TIMES, TEMPERATURES)]})
    for name, table in (("readings", readings), ("sensor_lines", lines)):
        os.mkdir(folder / f"{name}.parquet")
        write(table, f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """The same rows in one small file, and in large files of which the last has the first rows."""
    def in_reverse(table: pa.Table, path: str) -> None:
        write_large(table.slice(8), f"{path}/part 0%.parquet", 1_000_000_000)
        write_large(table.slice(4, 4), f"{path}/part 1.parquet", 1_000_000_100)
        write_large(table.slice(0, 4), f"{path}/part 2.parquet", 1_000_000_200)

    return (make_tables(tmp_path_factory.mktemp("small"), lambda table, path: pq.write_table(table, f"{path}/part.parquet")),
            make_tables(tmp_path_factory.mktemp("large"), in_reverse))


@pytest.mark.parametrize("query", [
    streams.stream_tumbling_min, streams.stream_sliding_min, streams.silent_sensor_job, streams.stream_sustained_rise_event, streams.stream_jump_alert,
    streams.stream_rolling_reduce, jobs.window_min_job, jobs.jump_alert_job, jobs.sustained_rise_job, jobs.transform_job])
def test_results_follow_the_rows_and_not_the_files(spark, tables, tmp_path, query):
    small, large = tables
    expected = sorted(map(repr, query(spark, small).collect()))
    assert expected
    assert sorted(map(repr, query(spark, large, run=str(tmp_path)).collect())) == expected
    assert len(os.listdir(f"{tmp_path}/checkpoint/commits")) > 2, "several micro-batches"


@pytest.mark.parametrize("query", [streams.stream_jump_alert, streams.stream_rolling_reduce])
def test_earlier_rows_in_a_later_run_change_the_results(spark, tmp_path, query):
    def add_last(table: pa.Table, path: str) -> None:
        pq.write_table(table.slice(5), f"{path}/late.parquet")

    folder = make_tables(tmp_path, add_last)
    query(spark, folder, run=f"{tmp_path}/run")
    pq.write_table(pa.table({"seq": SEQ[:5], "id": IDS[:5], "ts_sec": TIMES[:5], "temperature": TEMPERATURES[:5]}), f"{folder}/readings.parquet/early.parquet")
    resumed = sorted(map(repr, query(spark, folder, run=f"{tmp_path}/run").collect()))
    assert resumed == sorted(map(repr, query(spark, folder).collect()))


@pytest.mark.parametrize("query", [streams.stream_sliding_min, streams.window_corrections_job, jobs.window_min_job])
def test_windows_take_a_large_table_in_several_micro_batches(spark, tables, tmp_path, query):
    def in_two(table: pa.Table, path: str) -> None:
        write_large(table.slice(6), f"{path}/part 0.parquet", 1_000_000_000, 300 << 20)
        write_large(table.slice(0, 6), f"{path}/part 1.parquet", 1_000_000_100, 300 << 20)

    expected = sorted(map(repr, query(spark, tables[0]).collect()))
    found = query(spark, make_tables(tmp_path, in_two), run=f"{tmp_path}/run")
    assert expected and sorted(map(repr, found.collect())) == expected
    assert len([name for name in os.listdir(f"{tmp_path}/run/checkpoint/commits") if name.isdigit()]) > 1
