"""Exact top-k search by inner product, with pruning of whole blocks.

Vectors are seen as documents whose terms are the vector's places. Documents
are put in an order that brings those with the same strongest term together,
and cut into blocks. For each block its largest and smallest weight of every term are
kept, which bound the score that a query can reach there. A query takes the
blocks in the order of their bounds, scores a block's rows, its forward index,
and stops at the first block whose bound is below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatline.session import ship_package
from heatline.sources.tables import read_table

#: Rows of a block.
BLOCK = 256
#: Documents and queries in one task at most, on average.
TASK_DOCUMENTS, TASK_QUERIES = 1 << 15, 1 << 12
#: Parts of the documents at least, so that small inputs use several tasks.
LEAST_PARTS = 6
#: Whole numbers up to here are exact in floating point.
EXACT = 2**53


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer ``a @ b.T``; through floating point, which is faster, where that is exact."""
    top = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if top < EXACT:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    if top >= 2**63:
        raise OverflowError("inner products of these vectors can pass 64 bits; scale the components down")
    return a @ b.T


def best_documents(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, document id, score)`` of each query's ``k`` best documents with another id, ties to the smaller id."""
    order = np.lexsort((ids, np.abs(vectors).argmax(axis=1)))
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = _products(np.maximum(queries, 0), highest) + _products(np.minimum(queries, 0), lowest)
    turn = np.argsort(-bounds, axis=1, kind="stable")
    least = np.full(len(queries), np.iinfo(np.int64).min)
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    live = np.arange(len(queries))
    for step in range(len(starts)):
        live = live[bounds[live, turn[live, step]] >= least[live]]
        if not len(live):
            break
        found = [best]
        for block in np.unique(turn[live, step]):
            asking, at = live[turn[live, step] == block], slice(starts[block], starts[block] + BLOCK)
            scores = _products(queries[asking], vectors[at])
            q, d = np.nonzero((scores >= least[asking][:, None]) & (query_ids[asking][:, None] != ids[at]))
            found.append((asking[q], ids[at][d], scores[q, d]))
        row, document, score = map(np.concatenate, zip(*found))
        order = np.lexsort((document, -score, row))
        row, document, score = row[order], document[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        least[row[rank == k - 1]] = score[rank == k - 1]
        best = row[rank < k], document[rank < k], score[rank < k]
    return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes, values = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy()
    found = np.zeros((len(sizes), int(sizes.max(initial=1)) or 1), np.int64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = values
    return found


def top_documents(queries: DataFrame, documents: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` documents with the largest inner product.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers. Ties
    go to the smaller id, and a document with the query's own id is no
    candidate. Vectors of unequal length are compared as if filled up with
    zeros. A query id that stands in several rows is answered for its smallest
    vector; a document id in several rows is a candidate for each. Components so
    large that a score could pass 64 bits raise an error.
    """
    ship_package(documents.sparkSession)
    asked = queries.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    given = documents.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    parts = max(LEAST_PARTS, math.ceil(given.count() / TASK_DOCUMENTS))
    groups = max(1, math.ceil(asked.count() / TASK_QUERIES))

    def lot(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search(table: pa.Table) -> pa.Table:
        vectors, ids = _matrix(table.column("vector")), table.column("vec_id").to_numpy()
        query = table.column("query").to_numpy()
        if query.all() or not query.any():
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        row, document, score = best_documents(ids[query], vectors[query], ids[~query], vectors[~query], k)
        return pa.table({"query_id": ids[query][row], "vec_id": document, "score": score})

    dealt = asked.select("*", F.lit(True).alias("query"), lot(groups).alias("group"), every(parts).alias("part")).unionByName(
        given.select("*", F.lit(False).alias("query"), every(groups).alias("group"), lot(parts).alias("part")))
    found = dealt.groupBy("group", "part").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vectors: DataFrame, scale: int = 256, vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` with components rounded down after scaling, without vectors that are null or hold null or non-finite components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return vectors.where(finite).select("vec_id", F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best neighbours of every fiftieth embedding among all others."""
    vectors = whole_numbers(read_table(spark, folder, "embeddings"))
    return top_documents(vectors.where("vec_id % 50 = 0"), vectors)
