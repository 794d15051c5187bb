"""Forecasts where there is little or nothing to learn a trend from."""

from heatline.operators.forecast import linear_forecast

DAY = 86_400


def test_latest_value_is_the_forecast_after_a_long_silence(spark):
    rows = [(1, "silent", 0, 50.0), (2, "silent", 20 * DAY, 40.0), (3, "single", 5, 30.0), (4, "rising", 0, 10.0), (5, "rising", 60, 11.0)]
    df = spark.createDataFrame(rows, "seq long, id string, ts_sec long, temperature double")
    got = {r.id: r.forecast_temperature for r in linear_forecast(df, horizons=[600]).collect()}
    assert got["silent"] == 40.0 and got["single"] == 30.0
    assert abs(got["rising"] - 21.0) < 1e-6
