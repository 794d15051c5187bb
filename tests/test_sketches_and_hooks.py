"""Approximate queries against exact counts, and the user-function hooks
against plain Python."""

import os

import pytest
from pyspark.sql import functions as F

from heatline.operators import aggregates, udf
from heatline.plans import readings, udfs, words


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_words(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    est = words.approx_distinct_words(spark, folder).first().distinct_words
    exact = words.tokenize(spark, folder).select("token").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_words(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    totals = {r.word: r["count"] for r in words.word_totals(spark, folder).collect()}
    n = sum(totals.values())
    e = 0.0001 * n
    top = {r.word: r["count"] for r in words.approx_top_words(spark, folder).collect()}
    assert len(top) == min(100, len(totals))
    kth = sorted(totals.values(), reverse=True)[min(100, len(totals)) - 1]
    for w, c in top.items():
        assert abs(c - totals[w]) <= e and totals[w] >= kth - 2 * e
    for w, c in totals.items():
        if c > kth + 2 * e:
            assert w in top


def test_approx_active_sensors(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    est = {r.hour_start: r.active_sensors
           for r in readings.approx_active_sensors_per_hour(spark, folder).collect()}
    r = spark.read.parquet(f"{folder}/readings.parquet")
    exact = {row.h: row.n for row in r.groupBy(
        F.timestamp_seconds(F.floor(F.col("ts_sec") / 3600) * 3600).alias("h"))
        .agg(F.countDistinct("id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for h, n in exact.items():
        assert abs(est[h] - n) <= 0.05 * n


def test_fold_paths_agree(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/readings.parquet")
    a = udf.fold_by_key(df, ["id"], ["seq"], ["ts_sec", "temperature"], udfs._span_and_min)
    b = udfs.udaf_fold(spark, f"{data_dir}/odd")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_non_associative_fold_is_last_rolling_step(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/readings.parquet")

    def step(acc, row):  # the reference's reducer: time + 1, new value + 10
        return (acc[0] + 1, row[1] + 10 if row[1] is not None else None)

    folded = {r.id: (r.ts_sec, r.folded) for r in udf.fold_by_key(
        df, ["id"], ["seq"], ["ts_sec", "temperature"], step).collect()}
    rolled = aggregates.rolling_reduce(df)
    last = {r.id: (r.ts_sec, r.step) for r in rolled.groupBy("id").agg(
        F.max_by(F.struct("ts_sec", "step"), "step").alias("x")).select("id", "x.*").collect()}
    assert folded == last


def test_udf_map_and_flat_map(spark, data_dir):
    folder = f"{data_dir}/odd"
    r = spark.read.parquet(f"{folder}/readings.parquet")
    assert udfs.udf_map(spark, folder).count() == r.count()
    flags = udfs.udtf_flat_map(spark, folder)
    hi = r.where((F.col("temperature") > 30) & ~F.isnan("temperature")).count()
    lo = r.where((F.col("temperature") < 32) & ~F.isnan("temperature")).count()
    assert flags.count() == hi + lo


def test_mapped_readings_keep_null_and_nan_apart(spark, data_dir):
    from heatline.plans.udfs import udf_map
    folder = f"{data_dir}/sf0.01"
    count = "count_if({0} is null) as nulls, count_if(isnan({0})) as nans"
    given = spark.read.parquet(f"{folder}/readings.parquet").selectExpr(*count.format("temperature").split(", ")).first()
    assert tuple(udf_map(spark, folder).selectExpr(*count.format("temperature_c").split(", ")).first()) == tuple(given)
