"""Timer and jump rules on small hand-made sequences, including odd rows
(NaN, nulls, copies, exact thresholds)."""

import pytest

from heatline.operators import alerts, routing
from heatline.plans.udfs import RiseAlert
from heatline.operators.udf import keyed_process

SCHEMA = "seq long, id string, ts_sec long, temperature double"


def readings(spark, pairs, key="s"):
    rows = [(i + 1, key, t, v) for i, (t, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("pairs,initial,expected", [
    ([(0, 5.0)], 0.0, [(0, 10)]),
    ([(0, 5.0)], None, []),
    ([(0, 5.0), (4, 5.0), (8, 6.0)], 0.0, [(0, 10)]),
    ([(0, 5.0), (9, 4.0)], 0.0, []),
    ([(0, 5.0), (10, 4.0)], 0.0, [(0, 10)]),
    ([(0, 5.0), (12, 6.0)], 0.0, [(0, 10), (12, 22)]),
    ([(0, -5.0), (1, 0.0), (2, 3.0)], 0.0, []),
    ([(0, -5.0), (1, 0.0), (2, 3.0)], None, [(1, 11)]),
    ([(0, 5.0), (3, float("nan")), (4, 6.0)], 0.0, [(0, 10)]),
])
def test_sustained_rise(spark, pairs, initial, expected):
    got = alerts.sustained_rise(readings(spark, pairs), delay=10, initial=initial).collect()
    assert sorted((r.armed_at, r.fired_at) for r in got) == expected


def test_keyed_process_hook_equals_operator(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/readings.parquet")
    direct = alerts.sustained_rise(df).collect()
    clean = alerts.readings_in_order(df).dropDuplicates(["seq"])
    hooked = keyed_process(clean, RiseAlert, "id", "seq", "ts_sec", alerts.RISE_SCHEMA).collect()
    assert sorted(map(tuple, direct)) == sorted(map(tuple, hooked))


def test_jump_alert_cases(spark):
    df = readings(spark, [(0, 20.0), (1, 30.0), (2, 40.5), (3, 30.0), (4, float("nan")), (5, 90.0)])
    got = sorted((r.previous, r.current) for r in alerts.jump_alert(df).collect())
    assert got == [(30.0, 40.5), (40.5, 30.0)]
    seeded = sorted((r.previous, r.current) for r in alerts.jump_alert(df, initial=0.0).collect())
    assert seeded == [(0.0, 20.0), (30.0, 40.5), (40.5, 30.0)]


def test_copies_and_nulls_are_skipped(spark):
    rows = [(1, "s", 0, 10.0), (2, "s", 1, None), (2, "s", 1, None), (3, "s", 2, 25.0), (3, "s", 2, 25.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [(r.seq, r.previous, r.current) for r in alerts.jump_alert(df).collect()] == [(3, 10.0, 25.0)]


def test_routing_boundaries(spark):
    df = readings(spark, [(0, 30.0), (1, float("nan")), (2, 30.5), (3, 32.0), (4, 31.9)]).union(
        spark.createDataFrame([(9, "s", 9, None)], SCHEMA))
    tags = {r.seq: r.tag for r in routing.split_tag(df).collect()}
    assert tags == {1: "low", 2: "low", 3: "high", 4: "high", 5: "high", 9: "low"}
    out = {r.seq: (r.output, r.message) for r in routing.route_side_output(df).collect()}
    assert out[4] == ("main", None) and out[2] == ("main", None) and out[9] == ("main", None)
    assert out[5] == ("side", "freezing alert for s")
