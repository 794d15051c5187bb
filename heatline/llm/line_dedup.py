"""Removal of lines that repeat across documents.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased. Keys of at least ``min_chars`` characters that stand in at least
``min_documents`` documents keep their lines only in the newest document, the
one with the largest id; every other line stays.

The documents are gone through in batches, newest first. ``LineRuns`` holds the
keys that newer batches have claimed, as levels of sorted runs: each batch is
merge-anti-joined with the runs, what is left is claimed by the batch's newest
document and added as a run, and full levels are compacted into the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.llm.common import ASCII_SPACE, ascii_lower, free_name, materialize, slices
from heatline.sources.tables import read_table

#: Two hashes of a key, 96 bits together.
KEY = ["h1", "h2"]


class LineRuns:
    """Keys seen so far, as levels of sorted runs of ``KEY`` and ``keeper``.

    A key stands in one run only, so runs need no merging when they are read.
    ``fanout`` runs of one level are compacted into one run of the next.
    """

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def read(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, batch: DataFrame) -> DataFrame:
        """Add the keys of ``batch`` that no run holds; returns them as written."""
        seen = self.read()
        if seen is not None:
            batch = batch.join(seen.hint("merge"), KEY, "left_anti")
        fresh = materialize(batch.sortWithinPartitions(*KEY), "line-run")
        self.levels[0].append(fresh)
        self._compact()
        return fresh

    def _compact(self) -> None:
        for n, level in enumerate(self.levels):
            if len(level) < self.fanout:
                return
            merged = reduce(DataFrame.unionByName, level)
            merged = merged.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
            if n + 1 == len(self.levels):
                self.levels.append([])
            self.levels[n + 1].append(materialize(merged, "line-run"))
            level.clear()


def _line_key(line: Column, min_chars: int) -> Column:
    key = ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))
    return F.when(F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("h1"), F.hash(key).alias("h2")))


def _occurrences(rows: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that has a key: ``doc, body, pos, h1, h2``."""
    keyed = rows.select("doc", "body", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keyed = keyed.select("doc", "body", "pos", _line_key(F.col("line"), min_chars).alias("key")).where("key is not null")
    return keyed.select("doc", "body", "pos", "key.*")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 5,
                        min_chars: int = 40, batches: int = 4) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to ``docs``.

    Null and empty texts have one empty line. Rows that share an id count as
    one document when lines are counted, and all of them keep the lines that
    their id keeps; a null id counts as the smallest. Columns of ``docs`` that
    have the names of new ones are replaced.
    """
    doc, body, text = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))), F.xxhash64(F.col(text_col)), F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(doc.alias("doc"), body.alias("body"), text.alias("text"))
    cuts = slices(rows, "doc", batches)
    batch = reduce(lambda n, cut: n + (F.col("doc") > cut).cast("int"), cuts, F.lit(0))
    lines = materialize(_occurrences(rows, min_chars), "lines")

    per_document = lines.groupBy(*KEY, "doc").agg(F.count(F.lit(1)).alias("n"))
    common = per_document.groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= min_documents)
    # Written first, so that the join knows the size: few keys are broadcast, and among many a very common line is split.
    common = materialize(common.select(*KEY), "common-keys")
    repeated = materialize(lines.join(common, KEY, "left_semi").withColumn("batch", batch), "repeated-lines")
    # Written too, as the anti-join would otherwise be done before the aggregate, with all rows of a common line.
    claims = materialize(repeated.groupBy("batch", *KEY).agg(F.max("doc").alias("keeper")), "claims", ["batch"])

    runs = LineRuns()
    for n in range(len(cuts), -1, -1):
        runs.add(claims.where(F.col("batch") == n).select(*KEY, "keeper"))

    dropped = (repeated.join(runs.read(), KEY).where("doc != keeper")
               .groupBy("doc", "body").agg(F.collect_set("pos").alias("dropped")))
    lines_col, dropped_col, doc_col, body_col = (free_name(docs, c) for c in ("lines", "dropped", "doc", "body"))
    dropped = dropped.select(F.col("doc").alias(doc_col), F.col("body").alias(body_col), F.col("dropped").alias(dropped_col))
    split = docs.withColumns({doc_col: doc, body_col: body, lines_col: F.split(text, "\n")})
    joined = split.join(dropped, [doc_col, body_col], "left")
    positions = F.sequence(F.lit(0), F.size(lines_col) - 1)
    kept = F.transform(F.array_except(positions, dropped_col), lambda i: F.col(lines_col)[i])
    return joined.withColumns({
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.when(F.col(dropped_col).isNull(), 0).otherwise(F.size(dropped_col)).cast("long"),
        "kept_text": F.array_join(F.when(F.col(dropped_col).isNull(), F.col(lines_col)).otherwise(kept), "\n"),
    }).drop(doc_col, body_col, lines_col, dropped_col)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after removal, with the digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
