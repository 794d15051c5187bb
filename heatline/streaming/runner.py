"""Running streaming queries to completion and writing micro-batches.

``drain`` runs a query with ``availableNow``: it consumes everything present at
start, in as many micro-batches as the source limits allow, then stops. A
later call with the same checkpoint resumes after the last committed batch.

Micro-batch outputs written from ``foreachBatch`` go to ``<table>/batch=<id>``
with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it: every input row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


#: Keeps keyed state with several columns, which Spark's default store can't.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def drain(writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Start ``writer`` on all available input and wait until it finishes.

    With ``trigger_interval`` (such as ``"60 seconds"``) the query instead
    keeps running, with one micro-batch and checkpoint per interval, until it
    is stopped. There is no time limit. The query uses the RocksDB state
    store, whatever the session's setting is.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=trigger_interval) if trigger_interval else w.trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    conf, (key, provider) = SparkSession.active().conf, STATE_STORE
    before = conf.get(key)
    conf.set(key, provider)
    try:
        q = w.start()
    finally:
        conf.set(key, before)
    q.awaitTermination()
    return q


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Idempotent per-batch write: replaces ``<table>/batch=<batch_id>``."""
    df.write.mode("overwrite").format(fmt).save(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches written by ``write_batch`` (without the batch column)."""
    try:
        df = spark.read.parquet(table)
    except Exception as exc:  # a stream with no input wrote nothing
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.name for f in schema.fields])


class VersionedTable:
    """A table rewritten once per micro-batch, of which the last two versions are kept.

    ``write(df, v)`` stores version ``v`` in the slot that doesn't hold the
    version before it, and then records it as committed; ``before(v)`` reads
    the newest committed version older than ``v``. A replayed batch therefore
    starts again from the same state and overwrites its own version, which
    keeps the carried state exact under retries.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _versions(self) -> list[int]:
        found = []
        for slot in (0, 1):
            try:
                found += [r.v for r in self.spark.read.schema("v long").parquet(f"{self.root}/commit-{slot}").collect()]
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
        return sorted(found)

    def before(self, version: int | None = None) -> DataFrame | None:
        vs = [v for v in self._versions() if version is None or v < version]
        if not vs:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/slot-{vs[-1] % 2}")

    def latest(self) -> DataFrame | None:
        return self.before(None)

    def replace(self, df: DataFrame) -> DataFrame:
        """Store ``df``, which doesn't read this table, as the next version; returns it as written."""
        self.write(df, max(self._versions(), default=-1) + 1)
        return self.latest()

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/slot-{version % 2}")
        (self.spark.range(1).select(F.lit(version).cast("long").alias("v"))
         .write.mode("overwrite").parquet(f"{self.root}/commit-{version % 2}"))
