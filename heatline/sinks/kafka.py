"""Queue output: ``SensorReading(id,seconds,temperature)`` records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.render import sensor_reading_text


def relay_records(readings: DataFrame, keep: tuple[str, ...] = ("partition_id", "record_offset")) -> DataFrame:
    """One unkeyed record per reading, its value the reading as text."""
    value = sensor_reading_text(F.col("id"), F.col("ts_sec"), F.col("temperature"))
    return readings.select(*keep, value.alias("value"))


def publish(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``value`` of a micro-batch's records to ``topic`` without a key.

    Delivery is at-least-once: a micro-batch repeated after a failure is
    published again. Needs the Spark Kafka connector on the classpath.
    """
    (records.select(F.col("value").cast("string").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
