"""Queue records read from Kafka topics.

Needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def queue_records(messages: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source under the column names that the ingest operators take."""
    return messages.select(
        "topic", F.col("partition").alias("partition_id"), F.col("offset").alias("record_offset"),
        F.col("key").alias("record_key"), "value", F.col("timestamp").alias("record_time"), F.col("timestampType").alias("time_type"))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str], starting_offsets: str = "latest",
                 max_records_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topics`` as a stream.

    ``starting_offsets`` counts for a new query only; a restarted one goes on
    after the offsets in its checkpoint.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    if max_records_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_records_per_trigger)
    return queue_records(reader.load())
