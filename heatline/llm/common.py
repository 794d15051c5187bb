"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.session import new_run_dir

#: The characters trimmed from line ends and between words: blank, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: An odd number with well spread bits, 2**64 divided by the golden ratio.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of large rows that a task holds at once.
GROUP_BYTES = 16 << 20


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def longer_key(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of word sequences, from those of their words but the last and those of the last."""
    return (prefix ^ (prefix >> np.uint64(29))) * SPREAD + word


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand rows to Python in batches of about ``GROUP_BYTES``, or of one larger row."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(GROUP_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read the table instead of repeating the
    work, also after an executor is lost. Set ``large_rows`` if rows have long
    arrays: Spark decodes thousands of rows of a row group at once, so groups are
    then cut at ``GROUP_BYTES``, with a look at their size from the first row on.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if large_rows:
        writer = writer.options(**{"parquet.block.size": GROUP_BYTES, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1})
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII strings take the faster built-in ``lower``."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(df: DataFrame, order: str, count: int) -> list[int]:
    """Up to ``count - 1`` ascending cut points that split ``df`` into ranges of ``order`` of similar size."""
    shares = [i / count for i in range(1, count)]
    cuts = df.agg(F.percentile_approx(order, shares, 1000)).first()[0]
    return sorted(set(cuts or []))
