"""The bucketed ordered scan against a plain per-key loop."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from heatline.operators.scan import Scan, keyed_scan, with_order_bucket


def brute(rows):
    out = {}
    by_key = {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((o, v))
    for k, seq in by_key.items():
        total, mx, prev = None, None, None
        for n, (o, v) in enumerate(seq, 1):
            total = v if total is None else total + v
            mx_before = mx
            mx = o if mx is None else max(mx, o)
            out[(k, o)] = (n, total, mx_before, prev, seq[0][1])
            prev = v
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 10_000),
                          st.integers(-50, 50)), min_size=1, max_size=80, unique_by=lambda r: r[1]),
       st.integers(1, 9))
def test_keyed_scan_matches_loop(spark, rows, buckets):
    # most rows on one key, as a hot sensor would have
    rows = [("hot", o, v) if random.random() < 0.6 else (k, o, v) for k, o, v in rows]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    scan = Scan(count="n", sums=[("v", "s")], maxes=[("o", "m", False)], prevs=[("v", "p")],
                firsts=[("v", "f")])
    got = {(r.k, r.o): (r.n, r.s, r.m, r.p, r.f)
           for r in keyed_scan(df, ["k"], ["o"], scan, buckets=buckets).collect()}
    assert got == brute(rows)


def test_dedup_drops_copies(spark):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", 2, 7), ("b", 2, 1)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    out = keyed_scan(df, ["k"], ["o"], Scan(count="n", dedup=True), buckets=2).collect()
    assert sorted((r.k, r.o, r.n) for r in out) == [("a", 1, 1), ("a", 2, 2), ("b", 2, 1)]


def test_outlying_and_uneven_values_fill_no_bucket(spark):
    """One value far off on each side, and half of the rows within a thousandth of the range."""
    values = [-10**12, 10**12, None, *range(0, 1_000_000, 200), *range(500_000, 501_000), *range(500_000, 501_000), *range(500_000, 503_000)]
    df = with_order_bucket(spark.createDataFrame([(v,) for v in values], "o long"), "o", 64)
    rows = sorted(((r.o, r._bucket) for r in df.where("o is not null").collect()))
    assert [b for _, b in rows] == sorted(b for _, b in rows)
    sizes = Counter(b for _, b in rows)
    assert max(sizes.values()) < len(rows) / 16 and len(sizes) > 32
    assert df.where("o is null").first()._bucket == 0
