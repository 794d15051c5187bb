"""Search documents: one per reading, string fields, a deterministic id."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.render import double_text


def search_documents(readings: DataFrame, id_col: str = "line_id") -> DataFrame:
    """``(doc_id, sensor_id, temperature, ts)``; ``doc_id`` makes replays
    overwrite documents instead of duplicating them."""
    return readings.select(F.col(id_col).alias("doc_id"), F.col("id").alias("sensor_id"),
                           double_text(F.col("temperature")).alias("temperature"),
                           F.col("ts_sec").cast("string").alias("ts"))


def bulk_lines(docs: DataFrame, index: str = "sensor") -> DataFrame:
    """The documents as bulk-API NDJSON: an ``index`` action line, then the
    source line, for each document (no document type)."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("doc_id").cast("string").alias("_id")).alias("index")))
    source = F.to_json(F.struct("sensor_id", "temperature", "ts"))
    return docs.select(F.explode(F.array(action, source)).alias("value"))


def deliver_bulk(docs: DataFrame, client_factory: Callable[[], object], index: str = "sensor",
                 batch_size: int = 5000) -> None:
    """Send documents in bulk requests, one client per partition.

    ``client_factory()`` returns an object with ``bulk(lines: list[str])``.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        buf: list[str] = []
        for r in rows:
            buf.append(r.value)
            if len(buf) >= 2 * batch_size:
                client.bulk(buf)
                buf = []
        if buf:
            client.bulk(buf)

    bulk_lines(docs, index).foreachPartition(send)
