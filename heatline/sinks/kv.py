"""Key-value hash sink: the latest value per key as a hash field."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.render import double_text
from heatline.operators.readings import latest_by


def hash_entries(readings: DataFrame, order: list[str], hash_name: str = "sensor_temperature",
                 key: str = "id", value: str = "temperature") -> DataFrame:
    """``(hash, field, value)``: per key, the value of its latest row by
    ``order`` as text. One entry per key, so a batch writes each field once."""
    latest = latest_by(readings, key, order, [*order, value])
    return latest.select(F.lit(hash_name).alias("hash"), F.col(key).alias("field"),
                         double_text(F.col(value)).alias("value"))


def deliver_hash(entries: DataFrame, client_factory: Callable[[], object], batch_size: int = 1000) -> None:
    """Write entries with pipelined ``hset`` calls, one client per partition.

    ``client_factory()`` returns an object with ``hset_many(hash, mapping)``.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        batch: dict[str, dict[str, str]] = {}
        n = 0
        for r in rows:
            batch.setdefault(r.hash, {})[r.field] = r.value
            n += 1
            if n >= batch_size:
                for h, m in batch.items():
                    client.hset_many(h, m)
                batch, n = {}, 0
        for h, m in batch.items():
            client.hset_many(h, m)

    entries.foreachPartition(send)
