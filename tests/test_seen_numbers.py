"""Numbers that were seen before are dropped, and kept as ranges without gaps."""

import random

from heatline.streaming.keyed import SeenNumbers


def test_each_number_comes_once_in_any_order(spark, tmp_path):
    numbers = [n for n in range(60) if n not in (20, 41)] * 2
    random.Random(1).shuffle(numbers)
    seen, got = SeenNumbers(spark, str(tmp_path)), []
    for n, at in enumerate(range(0, len(numbers), 40)):
        batch = spark.createDataFrame([(v, f"row {v}") for v in numbers[at:at + 40]], "seq long, id string")
        again = seen.apply(batch, n).collect()  # as after a failure
        fresh = seen.apply(batch, n).collect()
        assert sorted(again) == sorted(fresh)
        got += [tuple(r) for r in fresh]
    assert sorted(got) == [(v, f"row {v}") for v in sorted(set(numbers))]
    assert sorted(map(tuple, seen.ranges.latest().collect())) == [(0, 19), (21, 40), (42, 59)]
