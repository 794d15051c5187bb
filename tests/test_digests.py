"""Alert digests and corrected windows against plain replays."""

import math

import pytest

from heatline.operators.windows import sliding_min
from heatline.plans import streams
from heatline.streaming import keyed, windows
from heatline.streaming.process import KeyedFunctionSteps


def replayed_digests(rows):
    clock, previous, digests, sent = 0, {}, {}, []
    for seq, name, ts, t in sorted({r[0]: r for r in rows}.values()):
        clock = max(clock, ts)
        for sensor in [s for s, d in digests.items() if clock >= d[2] + 3600]:
            sent.append(tuple(digests.pop(sensor)))
        if t is None:
            continue
        jump = abs(t - previous[name]) if name in previous else 0.0
        previous[name] = t
        if not math.isnan(jump) and jump > 10.0:
            digest = digests.setdefault(name, [seq, name, clock, 0, 0.0])
            digest[3] += 1
            digest[4] = max(digest[4], jump)
    return sorted(sent)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_digests_equal_a_replay_wherever_batches_are_cut(spark, data_dir, tmp_path, scale):
    rows = spark.read.parquet(f"{data_dir}/{scale}/readings.parquet").select("seq", "id", "ts_sec", "temperature")
    expected = replayed_digests([tuple(r) for r in rows.collect()])
    assert len(expected) > 5
    assert sorted(map(tuple, streams.alert_digest_job(spark, f"{data_dir}/{scale}").collect())) == expected
    jumps = keyed.ClockedJumps(spark, f"{tmp_path}/j")
    steps, got = KeyedFunctionSteps(spark, f"{tmp_path}/f", streams.JumpDigest, "id", "seq", "clock", streams.DIGEST), []
    bounds = [-1, *rows.approxQuantile("seq", [0.2, 0.7], 0.001), 2**63 - 1]
    for n, (above, upto) in enumerate(zip(bounds, bounds[1:])):
        for _ in range(2):  # the second time as after a failure
            alerts, now = jumps.apply(rows.where((rows.seq > above) & (rows.seq <= upto)), n)
            found = steps.apply(alerts, n, now).collect()
        got += map(tuple, found)
    assert sorted(got) == expected


def test_corrected_windows_are_the_minima_of_all_readings(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    assert streams.window_corrections_job(spark, folder, run=str(tmp_path)).count() > 0
    whole = sliding_min(spark.read.parquet(f"{folder}/readings.parquet"))
    assert sorted(map(repr, windows.corrected_windows(spark, str(tmp_path)).select(whole.columns[:3] + ["min_temperature"]).collect())) == sorted(map(repr, whole.collect()))
