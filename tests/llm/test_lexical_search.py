"""Tiled search against scores computed document by document in whole numbers."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatline.llm import lexical_search
from heatline.llm.lexical_search import Items, exact_scores, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_ranks_equal_scores_of_single_documents(spark):
    words = "the cat Sat on a mat Émile's été 東京 x1 ran home dog-eared".split()
    docs = [(n, " ".join(words[(n * k * k + k) % len(words)] for k in range(n % 17))) for n in range(200)]
    docs += [(7, "the cat"), (None, "the cat sat"), (300, None), (301, ""), (302, "!?."), (303, "cat " * 3000), *((n, "a mat") for n in range(400, 440))]
    items = [(1, "The cat the CAT"), (2, "a mat"), (3, "unheard"), (4, ""), (5, "été 東京, dog eared"), (6, "a mat")]
    asked = spark.createDataFrame([*items, (7, None), (None, "cat"), (1, "The cat the CAT")], ITEMS).withColumn("rank", F.lit("a column of the caller"))
    for k in (1, 3, 1000):
        got = ranked_documents(spark.createDataFrame(docs, DOCS).repartition(3), asked, k)
        assert sorted(map(tuple, got.collect())) == expected(docs, items, k)


def test_parts_of_the_items_give_the_same_ranks(spark, data_dir, monkeypatch):
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("documents", "benchmark"))
    rows = sorted(map(tuple, ranked_documents(docs, items).collect()))
    assert rows == expected([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 10)
    monkeypatch.setattr(lexical_search, "PART_CHARS", 4000)
    assert sorted(map(tuple, ranked_documents(docs, items).collect())) == rows


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "cat")], DOCS), spark.createDataFrame([(1, "cat")], ITEMS)
    assert ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []


@pytest.mark.parametrize("size", [10, 2**30, 2**49])
def test_products_are_exact_beyond_floating_point(size):
    rng = np.random.default_rng(1)
    impacts, asked = rng.integers(0, size, (5, 40)), rng.integers(0, 4, (40, 3))
    assert (exact_scores(impacts.astype(float), asked.astype(float)) == impacts @ asked).all()


def test_tiles_hold_the_terms_of_their_items():
    many = Items([(n, f"word{n} word{n} shared") for n in range(600)])
    assert [len(ids) for ids, _, _ in many.tiles] == [256, 256, 88]
    assert [asked.shape for _, _, asked in many.tiles] == [(257, 256), (257, 256), (89, 88)]
