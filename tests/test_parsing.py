"""The reading parser and the tokenizer on hand-made odd lines."""

import math

import pytest
from pyspark.sql import functions as F

from heatline.functions import line_tokens, parse_reading
from heatline.functions.render import sensor_reading_text

CASES = [
    ("sensor_7, 1714521610, 61.91512834374129", ("sensor_7", 1714521610, 61.91512834374129)),
    ("a, 1, 2.5, extra", ("a", 1, 2.5)),
    ("a,1,30.", ("a", 1, 30.0)),
    ("a,1,29", ("a", 1, 29.0)),
    (" a \t,\t+12 , 6.1915e+01\r", ("a", 12, 61.915)),
    ("a,-3,-0.0", ("a", -3, -0.0)),
    ("a,1,NaN", ("a", 1, float("nan"))),
    ("a,1,-Infinity", ("a", 1, float("-inf"))),
    ("\ufeffsensor_1,1,2", ("\ufeffsensor_1", 1, 2.0)),
    ("SENSOR_7,1,2", ("SENSOR_7", 1, 2.0)),
    ("sensor_1, 1714521610, 61,5", ("sensor_1", 1714521610, 61.0)),
    ("a,1", None),
    ("a,1.5,2", None),
    ("", None),
    ("   ", None),
    ("a;1;2", None),
    ("a,1,n/a", None),
    ("a,2024-05-01T00:00:00,2", None),
    ("id, timestamp, temperature", None),
    ("a,99999999999999999999,1", None),
    ("a,1,1.0d", None),
    ("a,1,,", None),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_parse_reading(spark, line, expected):
    row = spark.createDataFrame([(line,)], "value string").select(
        parse_reading(F.col("value")).alias("p")).first().p
    if expected is None:
        assert row is None
        return
    assert row.id == expected[0] and row.ts_sec == expected[1]
    if math.isnan(expected[2]):
        assert math.isnan(row.temperature)
    else:
        assert row.temperature == expected[2]
        assert math.copysign(1, row.temperature) == math.copysign(1, expected[2])


@pytest.mark.parametrize("line,tokens", [
    ("a  b  ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("Hello, world.\tx", ["Hello,", "world.\tx"]),
])
def test_tokens(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "value string").select(
        line_tokens(F.col("value")).alias("t")).first().t
    assert got == tokens


def test_reading_text_round_trips(spark):
    rows = [("s", 1, 31.0), ("s", -2, -0.0), ("s", 3, float("nan")), ("s", 4, 1.0e7), ("s", 5, 1.0e-4)]
    out = spark.createDataFrame(rows, "id string, ts_sec long, temperature double").select(
        sensor_reading_text(F.col("id"), F.col("ts_sec"), F.col("temperature")).alias("v")).collect()
    for (i, ts, t), r in zip(rows, out):
        inner = r.v[len("SensorReading("):-1].split(",")
        assert inner[0] == i and int(inner[1]) == ts
        back = float(inner[2])
        assert (math.isnan(back) and math.isnan(t)) or (back == t and math.copysign(1, back) == math.copysign(1, t))
