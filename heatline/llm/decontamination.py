"""Benchmark items that documents contain, with a few words changed.

An item of n words may differ by ``errors * n`` word edits. If it is split into
one piece more than that, at least one piece is in the document unchanged. The
pieces of all items are searched at once with an Aho-Corasick automaton, and at
each hit Myers' bit-parallel algorithm ("A Fast Bit-Vector Algorithm for
Approximate String Matching", 1999) finds the item's edit distance to the text
around it, with words as symbols.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.llm.common import free_name, materialize
from heatline.session import ship_package
from heatline.sources.tables import read_table

#: The dot above belongs to a word: lower-casing a dotted capital I leaves it behind the i.
WORD = re.compile(r"\w[\w\u0307]*")
#: Scripts that put no blanks between words: Thai, Lao, Burmese and Khmer, kana and Chinese characters. Each character is taken as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}](?:[^\W{UNSPACED}]|\u0307)*")
ERRORS = 0.2
#: Items with fewer words say too little to tell a changed copy from other text; they are searched for exact copies.
LEAST_WORDS = 8
#: Characters of benchmark text that a task holds at once; larger benchmarks take one pass over the documents for each part.
PART_CHARS = 8_000_000
MATCHES = "doc_id long, body long, item_id long, distance int, item_words int, start int, end int"


def _word_pattern(text: str) -> re.Pattern:
    return WORD_OR_CHARACTER if not text.isascii() and HAS_UNSPACED.search(text) else WORD


def _joined_words(text: str) -> str:
    """The words of ``text`` in lower case; they are found before that, so that their number and places are the text's."""
    return " ".join(_word_pattern(text).findall(text)).lower()


def best_match(item: list[str], text: list[str]) -> tuple[int, int]:
    """The smallest number of word edits between ``item`` and any stretch of ``text``, and the first place where such a stretch ends."""
    places: dict[str, int] = {}
    for n, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << n
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for at, word in enumerate(text, 1):
        equal = places.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more, fewer = down | ~(across | up) & full, up & across
        score += bool(more & last) - bool(fewer & last)
        more, fewer = more << 1, fewer << 1
        steady = equal | down
        up, down = (fewer | ~(steady | more)) & full, more & steady & full
        if score < best:
            best, end = score, at
    return best, end


class Benchmark:
    """Items ready for search: ``(item_id, text)`` pairs, cut into pieces."""

    def __init__(self, items: list[tuple[int, str]], errors: float = ERRORS):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = _joined_words(text).split()
            if not words:
                continue
            budget = int(errors * len(words)) if len(words) >= LEAST_WORDS else 0
            cuts = [len(words) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(f" {' '.join(words[a:b])} ", []).append((len(self.items), a))
            self.items.append((item_id, words, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[tuple]:
        """``(item_id, distance, item_words, start, end)`` of each item within its budget, at its best place in the text."""
        if not self.items or not text:
            return []
        joined = f" {_joined_words(text)} "
        hits = [(end + 1 - size, n, first) for end, (size, owners) in self.automaton.iter(joined) for n, first in owners]
        if not hits:
            return []
        words, starts, at = joined.split(), [], 0
        for word in words:
            starts.append(at)
            at += len(word) + 1
        found: dict[int, tuple] = {}
        for place in sorted({(n, max(0, bisect_right(starts, at) - 1 - first)) for at, n, first in hits}):
            n, begin = place
            item_id, item, budget = self.items[n]
            low = max(0, begin - budget)
            distance, end = best_match(item, words[low:begin + len(item) + budget])
            if distance <= budget and (n not in found or distance < found[n][0]):
                found[n] = distance, low + end
        spans = [m.span() for m in _word_pattern(text).finditer(text)] if found else []
        result = []
        for n, (distance, end) in found.items():
            item_id, item, _ = self.items[n]
            # The shortest stretch that ends there: the same search, backwards.
            length = best_match(item[::-1], words[max(0, end - 2 * len(item)):end][::-1])[1]
            result.append((item_id, distance, len(item), spans[end - length][0], spans[end - 1][1]))
        return result


def _parts(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in lists of about ``PART_CHARS`` characters."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // PART_CHARS + 1
    for part in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == part).collect()]


def _matches(docs: DataFrame, benchmark: DataFrame, errors: float, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """The matches of ``benchmark_matches``, with the hash of the document's text as ``body``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(items, errors)
            for batch in batches:
                found = [(i.as_py(), b.as_py(), *m) for i, b, t in zip(*batch.columns) for m in index.matches(t.as_py())]
                kinds = [pa.int64(), pa.int64(), pa.int64(), *[pa.int32()] * 4]
                columns = zip(*found) if found else [[]] * 7
                names = [field.split()[0] for field in MATCHES.split(", ")]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        return rows.mapInArrow(run, MATCHES)

    # Written at once, so that the driver holds one part of the benchmark at a time.
    parts = [materialize(search(items), "benchmark-matches") for items in _parts(benchmark, item_col, item_text_col)]
    return reduce(DataFrame.unionByName, parts)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and item that it contains: ``doc_id, item_id, distance, item_words, start, end``.

    ``distance`` counts changed words; case, punctuation and white space don't
    matter. ``start`` and ``end`` are characters of the text. Null and empty
    texts match nothing. Items under ``LEAST_WORDS`` words must stand there unchanged.
    Rows of either table that repeat an id are matched on their own.
    """
    return _matches(docs, benchmark, errors, id_col, text_col, item_col, item_text_col).drop("body")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with or without an id; other rows of the same id stay."""
    hit, body = free_name(docs, "hit"), free_name(docs, "body")
    leaks = _matches(docs, benchmark, errors, id_col, text_col, "item_id", "text").select(F.col("doc_id").alias(hit), F.col("body").alias(body)).distinct()
    return docs.join(leaks, F.col(id_col).eqNullSafe(F.col(hit)) & (F.xxhash64(text_col) == F.col(body)), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and the number of words changed."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
