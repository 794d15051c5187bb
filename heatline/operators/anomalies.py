"""Per-sensor statistical anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zscore_anomalies(df: DataFrame, k: float = 3.0, key: str = "id", seq: str = "seq",
                     value: str = "temperature") -> DataFrame:
    """Readings more than ``k`` population standard deviations from their
    sensor's mean, fitted over all of the sensor's distinct readings.

    The fit is a grouped aggregate (partial on every task); the per-sensor
    statistics table has one row per sensor and is joined back, which adaptive
    execution turns into a broadcast when its measured size allows and
    otherwise splits skewed partitions.
    """
    x = (df.where(F.col(value).isNotNull() & ~F.isnan(value))
         .dropDuplicates([seq, key]))
    stats = x.groupBy(key).agg(F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"))
    z = (F.col(value) - F.col("mean")) / F.col("std")
    return (x.join(stats, key)
            .where((F.col("std") > 0) & (F.abs(F.col(value) - F.col("mean")) > F.lit(k) * F.col("std")))
            .select(seq, key, value, "mean", "std", z.alias("z")))
