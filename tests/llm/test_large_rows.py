"""Tables whose rows hold long arrays are written and read a few rows at a time."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from heatline.llm import common


def test_few_large_rows_are_held_at_once(spark, monkeypatch):
    monkeypatch.setattr(common, "GROUP_BYTES", 1 << 20)
    rows = spark.range(0, 20, 1, 1).select("id", F.transform(F.sequence(F.lit(1), F.lit(1 << 16)), lambda n: F.xxhash64(n, "id")).alias("numbers"))
    table = common.materialize(rows, "large-rows", large_rows=True)
    files = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in table.inputFiles()]
    groups = [file.row_group(n).num_rows for file in files for n in range(file.num_row_groups)]
    assert sum(groups) == 20 and max(groups) <= 5

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows], pa.int64())], names=["rows"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    with common.small_arrow_batches(spark):
        batches = [r.rows for r in table.mapInArrow(sizes, "rows long").collect()]
    assert sum(batches) == 20 and max(batches) <= 5
    assert spark.conf.get(key) == before
