"""Relational upsert of the latest value per key.

Per micro-batch, Spark reduces the input to one row per key, writes those rows
to a staging table over JDBC in parallel, and updates matching target rows and
inserts missing keys in one transaction. Re-running a batch
writes the same values again, so replays leave the target unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.operators.readings import latest_by
from heatline.operators.scan import Scan, keyed_scan


def fits_table(key: Column, value: Column, max_key_len: int = 20) -> Column:
    """Whether a ``varchar(max_key_len)``/``double not null`` table can hold the
    pair: a finite value and a key no longer than ``max_key_len``."""
    return F.coalesce(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))) & (F.length(key) <= max_key_len), F.lit(False))


def latest_values(readings: DataFrame, order: list[str], key: str = "id",
                  value: str = "temperature") -> DataFrame:
    """``(key, value, *order)``: one row per key, its latest by ``order``."""
    return latest_by(readings, key, order, [*order, value])


def upsert(target: DataFrame, latest: DataFrame, order: list[str], target_key: str = "sensor",
           target_value: str = "temp", key: str = "id", value: str = "temperature") -> DataFrame:
    """The target after the upsert, as a DataFrame with the same columns.

    Every target row whose key was read takes the new value (duplicates
    included) unless a reading later by ``order`` has set it; keys with no
    target row gain one; other rows stay.
    """
    new = latest.select(F.col(key).alias("_k"), F.col(value).alias("_v"), *[F.col(o).alias(f"_{o}") for o in order])
    newer = F.col("_k").isNotNull() & (F.col(order[0]).isNull() | (F.struct(*[f"_{o}" for o in order]) > F.struct(*order)))
    columns = {target_value: "_v"} | {o: f"_{o}" for o in order}
    return target.join(new, F.col(target_key) == F.col("_k"), "full").select(
        F.coalesce(target_key, "_k").alias(target_key),
        *[F.when(newer, F.col(n)).otherwise(F.col(c)).alias(c) for c, n in columns.items()])


def row_changes(target: DataFrame, readings: DataFrame, order: str, target_key: str = "sensor",
                target_value: str = "temp", key: str = "id", value: str = "temperature") -> DataFrame:
    """What each reading, applied in ``order``, changes in the target: ``<order>, <target_key>, operation, before, after``.

    One row per target row that is inserted or gets another value. All of a key's
    rows hold its last reading, so only its first needs the values in the target.
    """
    steps = keyed_scan(readings.select(order, key, value), [key], [order], Scan(count="_step", prevs=[(value, "_previous")]))
    rows = target.select(F.col(target_key).alias("_k"), F.col(target_value).alias("_v"))
    both = steps.join(rows, F.col(key) == F.col("_k"), "left")
    inserted = (F.col("_step") == 1) & F.col("_k").isNull()
    both = both.withColumn("before", F.when(F.col("_step") == 1, F.col("_v")).otherwise(F.col("_previous")))
    return both.where(inserted | (F.col("before") != F.col(value))).select(
        order, F.col(key).alias(target_key), F.when(inserted, "insert").otherwise("update").alias("operation"), "before", F.col(value).alias("after"))


def upsert_statements(table: str, staging: str, key: str = "sensor", value: str = "temp") -> list[str]:
    """MySQL statements that update the rows of staged keys and insert the keys that have none."""
    return [
        f"UPDATE {table} t JOIN {staging} s ON t.{key} = s.{key} SET t.{value} = s.{value}",
        f"INSERT INTO {table} ({key}, {value}) SELECT s.{key}, s.{value} FROM {staging} s "
        f"LEFT JOIN {table} t ON t.{key} = s.{key} WHERE t.{key} IS NULL",
    ]


def jdbc_upsert(latest: DataFrame, url: str, table: str, staging: str, properties: dict,
                target_key: str = "sensor", target_value: str = "temp",
                key: str = "id", value: str = "temperature") -> None:
    """Stage one row per key over JDBC, then update and insert in one transaction."""
    (latest.select(F.col(key).alias(target_key), F.col(value).alias(target_value))
     .write.mode("overwrite").jdbc(url, staging, properties=properties))
    jvm = latest.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        for statement in upsert_statements(table, staging, target_key, target_value):
            conn.createStatement().executeUpdate(statement)
        conn.commit()
    finally:
        conn.close()
