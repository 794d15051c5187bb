"""Ranked search for texts by their words, as dense matrix products.

Documents are reduced to the terms that the items asked for have. A tile of the
items' term counts times a tile of document impacts then gives all scores of the
tile at once. All numbers are whole. The products run in floating point, which
is exact as long as sums stay below 2**53, so tiles are cut along the terms
wherever a sum could pass that. From every tile only rows that can still be among
an item's best go on, ties included.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatline.llm.common import materialize
from heatline.session import ship_package
from heatline.sources.tables import read_table

#: Characters of items that a task holds at once; more items take one pass over the documents for each part.
PART_CHARS = 4_000_000
#: Sides of a tile.
TILE_DOCUMENTS, TILE_ITEMS = 1024, 256
#: Whole numbers below are exact in floating point.
EXACT = 2**53
#: Letters, digits and all characters beyond ASCII make terms. A-Z become a-z, other characters separate terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

TERMS = "doc_id long, length long, terms array<int>, counts array<long>"
FOUND = "item_id long, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


class Items:
    """Items as tiles of term counts over the terms that the items of a tile have."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        counts = [Counter(terms_of(text.encode())) for _, text in items]
        self.numbers = {term: n for n, term in enumerate(sorted({t for c in counts for t in c}))}
        self.tiles = []
        for at in range(0, len(items), TILE_ITEMS):
            tile = counts[at:at + TILE_ITEMS]
            terms = np.array(sorted({self.numbers[t] for c in tile for t in c}), np.int64)
            asked = np.zeros((len(terms), len(tile)))
            for n, c in enumerate(tile):
                asked[np.searchsorted(terms, [self.numbers[t] for t in c]), n] = list(c.values())
            self.tiles.append((self.ids[at:at + TILE_ITEMS], terms, asked))


def exact_scores(impacts: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Whole ``impacts @ asked``, in as few floating-point products as stay exact.

    Both hold whole numbers from 0 on. Terms are taken together for as long as the
    largest impacts and counts of each could not add up to 2**53.
    """
    most = impacts.max(axis=0, initial=0) * asked.max(axis=1, initial=0)
    total, start, bound = np.zeros((len(impacts), asked.shape[1]), np.int64), 0, 0.0
    for term, more in enumerate(most.tolist()):
        if bound + more >= EXACT:
            total += (impacts[:, start:term] @ asked[start:term]).astype(np.int64)
            start, bound = term, 0.0
        bound += more
    return total + (impacts[:, start:] @ asked[start:]).astype(np.int64)


class BestDocuments:
    """The ``k`` best documents of every item of a tile so far: highest scores first, ties by ascending id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)
        self.best = tuple(np.zeros(0, np.int64) for _ in range(3))

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        document, item = np.nonzero(scores >= self.least)
        if not len(item):
            return
        item, score, doc_id = map(np.concatenate, zip(self.best, (item, scores[document, item], doc_ids[document])))
        order = np.lexsort((doc_id, -score, item))
        item, score, doc_id = item[order], score[order], doc_id[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        # An equal score still counts: its document may have a smaller id.
        self.least[item[rank == self.k - 1]] = score[rank == self.k - 1]
        self.best = item[rank < self.k], score[rank < self.k], doc_id[rank < self.k]


def _parts(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of about ``PART_CHARS`` characters."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // PART_CHARS + 1
    for part in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == part).collect()]


def _search(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """The ``k`` best documents of each item, or more where several tasks found some."""
    numbers = items.numbers

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bounds, terms, counts = [], [0], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = terms_of(text.as_py())
                known = Counter(map(numbers.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                terms.extend(known)
                counts.extend(known.values())
                bounds.append(len(terms))
            ends = pa.array(bounds, pa.int32())
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                                   pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], names=["doc_id", "length", "terms", "counts"])

    counted = materialize(docs.mapInArrow(count, TERMS).where("length > 0"), "document-terms")
    documents, words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestDocuments(len(ids), k) for ids, _, _ in items.tiles]
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                tile = batch.slice(at, TILE_DOCUMENTS)
                size = 8 * np.array([25 + 75 * n * documents // words for n in tile.column("length").to_pylist()], np.int64)
                row = np.repeat(np.arange(tile.num_rows), tile.column("terms").value_lengths().to_numpy())
                term, often = (tile.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                impact = weights[term] * (1_000_000_000 * often // (1000 * often + size[row]))
                for (_, terms, asked), found in zip(items.tiles, best):
                    column = np.minimum(np.searchsorted(terms, term), len(terms) - 1) if len(terms) else np.zeros(len(term), np.int64)
                    here = terms[column] == term if len(terms) else np.zeros(len(term), bool)
                    impacts = np.zeros((tile.num_rows, len(terms)))
                    impacts[row[here], column[here]] = impact[here]
                    found.add(tile.column("doc_id").to_numpy(), exact_scores(impacts, asked))
        for (ids, _, _), found in zip(items.tiles, best):
            item, scores, doc_ids = found.best
            yield pa.record_batch([ids[item], doc_ids, scores], names=["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(score, FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest for each item, equal scores by ascending id.

    A term weighs the more, the fewer documents hold it; repeats within a document
    count less and less, and less still in long documents. Documents that share no
    term with an item aren't ranked for it, so null and empty texts never are. Rows
    without an id aren't ranked either, but their words count. Rows that repeat a
    document's id are ranked each on its own. An item id that stands in several rows
    is answered for its smallest text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).dropna()
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    parts = []
    for part in _parts(items.groupBy("item_id").agg(F.min("text").alias("text"))):
        # Written at once, so that the driver holds one part of the items at a time.
        ranked = _search(docs, Items(part), k).withColumn("rank", rank).where(F.col("rank") <= k)
        parts.append(materialize(ranked.select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that are most like each benchmark item."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
