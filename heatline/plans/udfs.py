"""User-function queries over ``readings``: each shows one hook at work on
the whole table, with a function a sensor team would plug in."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.operators import alerts, forecast, udf
from heatline.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings").select("seq", "id", "ts_sec", "temperature")


CELSIUS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("ts_sec", T.LongType()), T.StructField("temperature_c", T.DoubleType()),
    T.StructField("missing", T.BooleanType()),
])


def _celsius_setup():
    # Per-task set-up: the conversion constants are prepared once per task.
    offset, scale = 32.0, 5.0 / 9.0

    def convert(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": pdf["seq"], "id": pdf["id"], "ts_sec": pdf["ts_sec"],
                             "temperature_c": (pdf["temperature"] - offset) * scale, "missing": pdf["missing"]})
    return convert


def udf_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading converted to Celsius by a function set up once per task.

    pandas holds null and NaN alike, so a flag tells them apart afterwards.
    """
    readings = _readings(spark, folder).withColumn("missing", F.col("temperature").isNull())
    converted = F.when(~F.col("missing"), F.coalesce("temperature_c", F.lit(float("nan"))))
    return udf.map_with_setup(readings, _celsius_setup, CELSIUS).select("seq", "id", "ts_sec", converted.alias("temperature_c"))


FLAGS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("flag", T.StringType()),
])


def _reading_flags(pdf: pd.DataFrame) -> pd.DataFrame:
    """Zero or more flags per reading: 'high' above 30, 'freezing' below 32
    (a reading can carry both); null and NaN readings carry none."""
    t = pdf["temperature"]
    high = pdf.loc[t > 30.0, ["seq", "id"]].assign(flag="high")
    freezing = pdf.loc[t < 32.0, ["seq", "id"]].assign(flag="freezing")
    return pd.concat([high, freezing], ignore_index=True)


def udtf_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Readings expanded to zero, one or two flag rows each."""
    return udf.flat_map(_readings(spark, folder), _reading_flags, FLAGS)


def _span_and_min(a: tuple, b: tuple) -> tuple:
    """Associative reducer over (ts_sec, temperature): the latest time and
    the lowest temperature (NaN and null ignored)."""
    t = [v for v in (a[1], b[1]) if v is not None and v == v]
    return (max(a[0], b[0]), min(t) if t else None)


def udaf_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's readings folded in arrival order with a user reducer."""
    return udf.fold_by_key(_readings(spark, folder), ["id"], ["seq"], ["ts_sec", "temperature"],
                           _span_and_min, associative=True)


class RiseAlert(udf.KeyedFunction):
    """The sustained-rise rules written against the keyed-process hook."""

    def __init__(self, delay: int = 10):
        self.delay = delay

    def process(self, state, row, ctx):
        state["key"] = row["id"]
        t = row["temperature"]
        prev = state.get("previous", 0.0)
        timer = state.get("timer")
        if t > prev and timer is None:
            state["timer"] = ctx.clock + self.delay
            ctx.register(state["timer"])
        elif t < prev or prev == 0.0:
            if timer is not None:
                ctx.delete(timer)
            state["timer"] = None
        state["previous"] = t
        return ()

    def on_timer(self, state, due, ctx):
        state["timer"] = None
        return [(state["key"], due - self.delay, due)]


def keyed_process(spark: SparkSession, folder: str) -> DataFrame:
    """The sustained-rise alert run through the keyed-process hook (value
    state and timers on each sensor's event clock)."""
    r = alerts.readings_in_order(_readings(spark, folder)).dropDuplicates(["seq"])
    return udf.keyed_process(r, RiseAlert, "id", "seq", "ts_sec", alerts.RISE_SCHEMA)


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor linear trend projected 5, 10 and 15 minutes ahead."""
    return forecast.linear_forecast(_readings(spark, folder))
