"""Text sources: one row per line of a file, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with the file they came from.

    Only ``\\n`` ends a line, so a carriage return stays part of its line, as a
    line reader that splits on newlines delivers it.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"), "value"))


def line_stream(spark: SparkSession, landing_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files landing in ``landing_dir``, as a stream.

    Every new file is read once; the stream's checkpoint records which files
    were consumed, so a restarted query resumes after the last one.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.text(landing_dir)
            .select(F.col("_metadata.file_path").alias("file"), "value"))
