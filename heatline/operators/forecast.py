"""Short-term temperature forecasts per sensor.

Each sensor's trend is a weighted least-squares line over all its readings. A
reading's weight fades with its age before the latest reading, by a factor of e
per ``fade`` seconds. The sums behind the line are partial aggregates, so busy
sensors are summed up on every task. The line is projected to
fixed horizons after the latest reading, and each forecast is flagged when it
crosses a threshold the latest reading has not crossed yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Below this weighted spread of the times, doubles no longer hold a trend.
FADED = 1e-200


def linear_forecast(df: DataFrame, horizons: Sequence[int] = (300, 600, 900), fade: int = 1800,
                    threshold: float = 32.0, key: str = "id", seq: str = "seq",
                    seconds: str = "ts_sec", value: str = "temperature") -> DataFrame:
    """``(id, last_ts, last_temperature, horizon_sec, forecast_time,
    forecast_temperature, slope_per_hour, readings, crosses_threshold)``.

    Uses distinct, finite readings; of several in the latest second the last to
    arrive counts as latest. Where there is no trend, because all readings have
    one time or the earlier ones have faded away, the latest value is the forecast.
    """
    x = (df.where(F.col(value).isNotNull() & ~F.isnan(value)
                  & (F.abs(F.col(value)) != F.lit(float("inf"))))
         .dropDuplicates([seq, key]).select(key, seq, seconds, value))
    last = x.groupBy(key).agg(F.max(seconds).alias("last_ts"),
                              F.max_by(value, F.struct(seconds, seq)).alias("last_temperature"))
    dt, v = (F.col(seconds) - F.col("last_ts")).cast("double"), F.col(value)
    w = F.exp(dt / fade)
    sums = {"w": w, "wt": w * dt, "wv": w * v, "wtt": w * dt * dt, "wtv": w * dt * v}
    fit = (x.join(last, key).groupBy(key, "last_ts", "last_temperature")
           .agg(*[F.sum(c).alias(n) for n, c in sums.items()], F.count(F.lit(1)).alias("readings"))
           .withColumn("spread", F.expr("w * wtt - wt * wt"))
           .withColumn("slope", F.when(F.col("spread") > FADED, F.expr("w * wtv - wt * wv") / F.col("spread")).otherwise(0.0))
           .withColumn("intercept", F.when(F.col("spread") > FADED, (F.col("wv") - F.col("slope") * F.col("wt")) / F.col("w"))
                       .otherwise(F.col("last_temperature"))))
    h = F.explode(F.array(*[F.lit(int(s)) for s in horizons])).alias("horizon_sec")
    out = fit.select("*", h)
    pred = F.col("intercept") + F.col("slope") * F.col("horizon_sec")
    crosses = ((F.col("last_temperature") >= F.lit(threshold)) & (pred < F.lit(threshold))) | \
              ((F.col("last_temperature") < F.lit(threshold)) & (pred >= F.lit(threshold)))
    return out.select(key, "last_ts", "last_temperature", "horizon_sec",
                      F.timestamp_seconds(F.col("last_ts") + F.col("horizon_sec")).alias("forecast_time"),
                      pred.alias("forecast_temperature"),
                      (F.col("slope") * 3600).alias("slope_per_hour"), "readings",
                      crosses.alias("crosses_threshold"))
