"""Jobs that keep published tables right: readings won back from quarantine, and a log of table changes.

As in ``heatline.plans.jobs``, all output lies in the ``run`` folder, and a call
with the folder of an earlier one goes on after the input that was used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.functions.parsing import parse_reading, repair_reading
from heatline.operators import ingest
from heatline.plans.ingest import parsed_sql
from heatline.plans.jobs import _USABLE, _good_lines_sql
from heatline.session import new_run_dir
from heatline.sinks import jdbc
from heatline.sources.tables import read_table, stream_table
from heatline.streaming.ordered import drain_in_order
from heatline.streaming.runner import VersionedTable, drain, read_batches, write_batch

REPAIRED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition_id", T.IntegerType()), T.StructField("position", T.LongType()),
    T.StructField("id", T.StringType()), T.StructField("ts_sec", T.LongType()), T.StructField("temperature", T.DoubleType()),
])


def quarantine_repair_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Readings from lines and records whose fault has a known meaning, such as semicolons between fields.

    ``<run>/readings`` holds them together with the readings that were good as they
    came, told apart by ``repaired``. All other values stay in ``<run>/quarantine``.
    """
    run = run or new_run_dir(spark, "quarantine_repair")
    origin = ["topic", "partition_id", "position"]

    def write(batch: DataFrame, batch_id: int) -> None:
        good, text = parse_reading(F.col("text")), F.col("text")
        parsed = batch.withColumn("_good", good).withColumn("_parsed", F.coalesce("_good", repair_reading(text)))
        parsed = parsed.withColumn("repaired", F.col("_good").isNull()).drop("_good").persist()
        try:
            write_batch(ingest.good_readings(parsed, [*origin, "repaired"]), f"{run}/readings", batch_id)
            write_batch(ingest.bad_lines(parsed, [*origin, "raw"]), f"{run}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    values = ingest.line_and_record_values(stream_table(spark, folder, "sensor_lines"), stream_table(spark, folder, "sensor_feed"))
    drain(values.writeStream.foreachBatch(write), f"{run}/checkpoint")
    readings = read_batches(spark, f"{run}/readings", T.StructType([*REPAIRED.fields, T.StructField("repaired", T.BooleanType())]))
    return readings.where("repaired").drop("repaired")


def _quarantine_repair_job_sql() -> str:
    second = "regexp_replace(string_split(text, ',')[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    values = """(SELECT NULL AS topic, NULL AS partition_id, line_id AS position, value AS text FROM sensor_lines
                 UNION ALL SELECT topic, partition_id, record_offset, try(decode(value)) FROM sensor_feed)"""
    bad = f"""(SELECT topic, partition_id, position, CASE WHEN contains(text, ',') THEN text ELSE replace(text, ';', ',') END AS text
               FROM {parsed_sql(values, "text")} p WHERE NOT coalesce(good, false))"""
    mended = f"""(SELECT topic, partition_id, position, string_split(text, ',')[1] || ',' || CASE
                    WHEN regexp_full_match({second}, '[+-]?[0-9]+[.][0-9]+') THEN string_split({second}, '.')[1]
                    WHEN regexp_full_match({second}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
                    THEN epoch(try_strptime({second}, '%Y-%m-%dT%H:%M:%SZ'))::BIGINT::VARCHAR
                    ELSE {second} END || ',' || string_split(text, ',')[3] AS text FROM {bad} b)"""
    return f"SELECT topic, partition_id, position, f_id AS id, p_ts AS ts_sec, p_t AS temperature FROM {parsed_sql(mended, 'text')} m WHERE good"


QUARANTINE_REPAIR_JOB_SQL = _quarantine_repair_job_sql()

CHANGES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("sensor", T.StringType()), T.StructField("operation", T.StringType()),
    T.StructField("before", T.DoubleType()), T.StructField("after", T.DoubleType()),
])


def temperatures_changelog_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Every row change that the lines, applied one by one, make in the table temperatures.

    The log is ``<run>/changes`` and the table ``<run>/temperatures``. Lines that are no
    reading or that the table can't hold go to ``<run>/quarantine``. Lines that are
    added for a later call are applied after the earlier ones.
    """
    run = run or new_run_dir(spark, "temperatures_changelog")
    table = VersionedTable(spark, f"{run}/temperatures", T.StructType([T.StructField("sensor", T.StringType()), T.StructField("temp", T.DoubleType())]))
    start = read_table(spark, folder, "temperatures").select("sensor", "temp")

    def use(batch: DataFrame, batch_id: int) -> None:
        usable = F.col("_parsed").isNotNull() & jdbc.fits_table(F.col("_parsed.id"), F.col("_parsed.temperature"))
        parsed = ingest.with_parsed(batch).withColumn("usable", usable).persist()
        try:
            good = ingest.good_readings(parsed.where("usable"), ["line_id"])
            before = table.before(batch_id)
            before = start if before is None else before
            write_batch(jdbc.row_changes(before, good, "line_id"), f"{run}/changes", batch_id)
            after = jdbc.upsert(before.withColumn("line_id", F.lit(None).cast("long")), jdbc.latest_values(good, ["line_id"]), ["line_id"])
            table.write(after.select("sensor", "temp"), batch_id)
            write_batch(parsed.where("not usable").select(batch.columns), f"{run}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    drain_in_order(spark, folder, "sensor_lines", "line_id", use, run)
    return read_batches(spark, f"{run}/changes", CHANGES)


TEMPERATURES_CHANGELOG_JOB_SQL = f"""
WITH s AS (SELECT line_id, id, temperature, row_number() OVER w AS step, lag(temperature) OVER w AS previous
           FROM {_good_lines_sql()} g WHERE {_USABLE} WINDOW w AS (PARTITION BY id ORDER BY line_id)),
c AS (SELECT line_id, id AS sensor, CASE WHEN step = 1 AND sensor IS NULL THEN 'insert' ELSE 'update' END AS operation,
             CASE WHEN step = 1 THEN temp ELSE previous END AS before, temperature AS after
      FROM s LEFT JOIN temperatures ON sensor = id)
SELECT * FROM c WHERE operation = 'insert' OR before <> after
"""
