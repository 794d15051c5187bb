"""Merged stripes against phrases counted one by one."""

import re
from collections import Counter

import pytest

from heatline.llm.collocations import collocations

DOCS = "doc_id long, lang string, text string"


def expected(docs, top=2000, longest=3, least=10, covered=50):
    counts, totals = {}, Counter()
    for _, lang, text in docs:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covers = Counter()
        for p, a in candidates.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1)} - {p}:
                covers[inner] = max(covers[inner], a)
        scored = []
        for p, a in candidates.items():
            if 100 * covers[p] < covered * a:
                score, _, left, right = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("settings", [{}, {"least": 2, "top": 5}, {"least": 1, "longest": 5}, {"least": 2, "covered": 100, "longest": 2}])
def test_phrases_equal_single_counts(spark, settings):
    # Made up: repeated rows, odd white space, pieces of one word, characters beyond ASCII, a very common word.
    texts = ["New York is big. New York, New  York\tis old!", "a a a a a", "", None, " . ,\n", "Café São Paulo;café são paulo\x0bCAFÉ", "no\x1fbreak no\x1fbreak", "x"]
    docs = [(n, lang, texts[(n * n + n // 3) % len(texts)]) for n in range(90) for lang in ("en", None)] + [(1, "en", texts[0])] * 3 + [(2, "de", "the " * 5000)]
    frame = spark.createDataFrame(docs, DOCS).repartition(3)
    assert sorted(map(tuple, collocations(frame, **settings).collect())) == expected(docs, **settings)


def test_documents_equal_single_counts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang", "text")
    assert sorted(map(tuple, collocations(docs).collect())) == expected(docs.collect())


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
