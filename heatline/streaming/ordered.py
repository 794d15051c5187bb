"""Parquet tables streamed in the order of a column.

A file stream takes files by their age, and files written in parallel needn't be
in the order of their rows. ``drain_in_order`` first makes an index of the new
files: the range of the order column in each. Micro-batches are then cut along
the column, at its quantiles, and each reads only the files whose range it meets,
with the bounds pushed down to their row groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.sources.tables import table_path
from heatline.streaming.runner import drain

INDEX = "path string, bytes long, low long, high long, first_batch long"
RANGES = "batch long, first_batch long, above long, upto long"
#: Bytes of files to put in a micro-batch if the caller doesn't say.
BATCH_BYTES = 16 << 30


def _written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _plan_batches(spark: SparkSession, path: str, order: str, root: str, max_bytes: int) -> None:
    """Index the files under ``path`` that no earlier plan has, and cut their rows into ranges of about ``max_bytes``."""
    ranges = _written(spark, f"{root}/ranges", RANGES)
    first = ranges.count()
    # An index without ranges is left from a plan that was interrupted, and is written anew.
    known = _written(spark, f"{root}/index", INDEX).join(ranges.select("first_batch").distinct(), "first_batch", "left_semi")
    seen = {r.path for r in known.select("path").collect()}
    new = [name for name in spark.read.parquet(path).inputFiles() if name not in seen]
    if not new:
        return
    rows = spark.read.parquet(*map(unquote, new))
    # Named as ``inputFiles`` names them; the metadata column writes local paths another way.
    files = rows.select(F.input_file_name().alias("path"), F.col("_metadata.file_size").alias("bytes"), order)
    index = files.groupBy("path", "bytes").agg(F.min(order).alias("low"), F.max(order).alias("high"))
    index.withColumn("first_batch", F.lit(first).cast("long")).write.mode("overwrite").parquet(f"{root}/index/{first}")
    size = spark.read.schema(INDEX).parquet(f"{root}/index/{first}").agg(F.sum("bytes")).first()[0]
    if size is None:
        return
    count = math.ceil(size / max_bytes)
    cuts = rows.agg(F.percentile_approx(order, [n / count for n in range(1, count)], 100 * count)).first()[0] if count > 1 else []
    bounds = [None, *sorted(set(cuts or [])), None]
    planned = [(first + n, first, *pair) for n, pair in enumerate(zip(bounds, bounds[1:]))]
    # One file each, as the stream takes one file for a micro-batch.
    spark.createDataFrame(planned, RANGES).coalesce(1).write.option("maxRecordsPerFile", 1).mode("overwrite").parquet(f"{root}/ranges/{first}")


def drain_in_order(spark: SparkSession, folder: str, name: str, order: str, use: Callable[[DataFrame, int], None], run: str,
                   max_bytes: int = BATCH_BYTES) -> None:
    """Call ``use(rows, batch_id)`` for all rows of table ``name`` that ``run`` hasn't used yet, ascending in ``order``.

    Rows with equal order values come in one micro-batch. Files that are added later
    are new input for the next call, and come in order among themselves. Rows without
    an order value come first. A micro-batch that is repeated after a failure has the
    same rows and id.
    """
    path, root = table_path(folder, name), f"{run}/order"
    schema = spark.read.parquet(path).schema
    _plan_batches(spark, path, order, root, max_bytes)
    if not _written(spark, f"{root}/ranges", RANGES).head(1):
        return

    def process(_: DataFrame, batch_id: int) -> None:
        part = _written(spark, f"{root}/ranges", RANGES).where(F.col("batch") == batch_id).first()
        files = _written(spark, f"{root}/index", INDEX).where(F.col("first_batch") == part.first_batch)
        rows_from, column = F.lit(True), F.col(order)
        if part.above is not None:
            files, rows_from = files.where(F.col("high") > part.above), column > part.above
        if part.upto is not None:
            upto = column <= part.upto
            files = files.where(F.col("low").isNull() | (F.col("low") <= part.upto))
            rows_from = rows_from & (upto if part.above is not None else upto | column.isNull())
        paths = [unquote(r.path) for r in files.select("path").collect()]
        use(spark.read.schema(schema).parquet(*paths).where(rows_from) if paths else spark.createDataFrame([], schema), batch_id)

    # Each file of ranges sets off one micro-batch. Its number, not the file, says which range it takes.
    turns = spark.readStream.schema(RANGES).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(f"{root}/ranges")
    drain(turns.writeStream.foreachBatch(process), f"{run}/checkpoint")
