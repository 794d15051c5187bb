"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the document's word shingles. Distinct fingerprints are dealt into
blocks, and a task compares two blocks tile by tile with exclusive-or and bit
counts. Tiles are cut from fingerprints sorted by population count, and a pair
of tiles is skipped if these counts differ by more than the radius, because
then no two of its fingerprints can be that close. Each task returns a spanning
forest of the links it found, not the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.llm.common import free_name, materialize
from heatline.llm.components import connected_components
from heatline.session import ship_package
from heatline.sources.tables import read_table

#: Fingerprints in a block at most, on average; two blocks meet in one task.
BLOCK = 1 << 18
#: Blocks at least, so that small inputs use several tasks.
LEAST_BLOCKS = 8
#: Fingerprints on each side of a tile.
TILE = (256, 4096)
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The unsigned fingerprint of a text: words between ASCII white space, A-Z lower-cased.

    Fewer words than a shingle count as one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(words)) - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        part = zip(starts[at:at + SHINGLES_AT_ONCE].tolist(), last[at:at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in part], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(doc_id, body, fingerprint)`` of every row: a hash of its text, and the fingerprint as a signed 64-bit integer."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], names=["doc_id", "body", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, body long, fingerprint long")


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while not np.array_equal(above := parent[found], found):
        found = above
    return found


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put linked nodes under one root, the smallest; works on all links at once."""
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def close_pairs_forest(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Parents in a forest over ``left`` followed by ``right`` that joins fingerprints within ``radius`` bits.

    Compares every fingerprint of one side with every one of the other, or
    ``left`` with itself. Both are unsigned and sorted by population count.
    """
    same = right is None
    other = left if same else right
    parent = np.arange(len(left) + (0 if same else len(right)))
    shift, (rows, columns) = 0 if same else len(left), TILE
    ones, other_ones = np.bitwise_count(left), np.bitwise_count(other)
    for i in range(0, len(left), rows):
        a = left[i:i + rows]
        low, high = int(ones[i]) - radius, int(ones[min(i + rows, len(left)) - 1]) + radius
        for j in range(i // columns * columns if same else 0, len(other), columns):
            b = other[j:j + columns]
            if int(other_ones[j + len(b) - 1]) < low or int(other_ones[j]) > high:
                continue
            near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
            if near.any():
                near &= _roots(parent, np.arange(i, i + len(a)))[:, None] != _roots(parent, np.arange(j, j + len(b)) + shift)
                x, y = np.nonzero(near)
                _unite(parent, x + i, y + j + shift)
    return _roots(parent, np.arange(len(parent)))


def _links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between the ``rep`` of close fingerprints, enough to connect all that are close."""
    blocks = max(LEAST_BLOCKS, math.ceil(distinct.count() / BLOCK))

    def compare(table: pa.Table) -> pa.Table:
        bits = table.column("fingerprint").to_numpy().view(np.uint64)
        order = np.argsort(np.bitwise_count(bits), kind="stable")
        bits, reps, block = bits[order], table.column("rep").to_numpy()[order], table.column("block").to_numpy()[order]
        x, y = table.column("x")[0].as_py(), table.column("y")[0].as_py()
        left = block == x
        parent = close_pairs_forest(bits[left], None if x == y else bits[~left], radius)
        reps = np.concatenate((reps[left], reps[~left]))
        linked = parent != np.arange(len(parent))
        return pa.table({"a": reps[linked], "b": reps[parent[linked]]})

    block = F.pmod(F.xxhash64("fingerprint"), F.lit(blocks)).cast("int")
    dealt = distinct.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("fingerprint", "rep", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    return dealt.groupBy("x", "y").applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """The groups of ``near_duplicate_groups``, with the hash of each text as ``body``."""
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))
    named = materialize(distinct.where("rep is not null"), "distinct-fingerprints")
    components = connected_components(_links(named, radius))
    labels = named.join(components, F.col("rep") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(labels, "fingerprint", "left").select("doc_id", "body", "fingerprint", "component_id")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    Fingerprints link if ``radius`` bits or fewer differ, and ``component_id``
    is the smallest id that links reach. Texts without words (null, empty,
    white space) have fingerprint zero, which links like any other. Rows that
    repeat an id each give a row. A row without an id can be in a component, but
    never names it, unless the component has no id at all: then it is null.
    """
    return _grouped(docs, id_col, text_col, shingle, radius).drop("body")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id names their group of near duplicates.

    So a row without an id goes if a row with one is like it. Among rows without an
    id alone, one text of each fingerprint stays. Rows that are alike in id and text
    stay or go together.
    """
    groups = _grouped(docs, id_col, text_col, shingle, radius)
    gone, body = free_name(docs, "gone"), free_name(docs, "body")
    nameless = groups.where("component_id is null")
    first = nameless.groupBy("fingerprint").agg(F.min("body").alias("first"))
    others = nameless.join(first, "fingerprint").where("body != first")
    copies = groups.where("component_id is not null and not doc_id <=> component_id").select("doc_id", "body").unionByName(others.select("doc_id", "body"))
    copies = copies.select(F.col("doc_id").alias(gone), F.col("body").alias(body)).distinct()
    return docs.join(copies, F.col(id_col).eqNullSafe(F.col(gone)) & (F.xxhash64(text_col) == F.col(body)), "left_anti")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
