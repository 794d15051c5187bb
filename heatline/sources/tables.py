"""Parquet tables, read in batch or as a stream.

A table lives at ``<folder>/<name>.parquet``: either one parquet file or a
directory of part files, as Spark writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts_sec", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """The same table as a file stream; each new part file is new input, oldest first.

    A micro-batch takes whole files up to ``max_bytes_per_trigger``. Files written in
    parallel needn't be in the order of their rows; jobs that follow that order
    use ``heatline.streaming.ordered``.

    A single-file table is streamed from its folder with a glob filter, since a
    file stream needs a directory.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
