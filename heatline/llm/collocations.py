"""Collocations: word sequences that occur together more often than their parts suggest.

Counts are kept as stripes: each prefix, a sequence of words, keys a counter of the
words that follow it. A task builds the stripes of its texts, and stripes of the same
prefix are merged by adding their counters up element by element. The empty prefix
has a stripe too, whose counter holds the single words. So the merged stripes give
all that a score needs: the count of an extension, the total of a prefix, which is
an entry of the stripe one word shorter, and the largest count among the longer
phrases that hold a phrase.

Long stripes, as those of very common words, are cut into parts by the following word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatline.llm.common import Numbers, longer_key, materialize
from heatline.session import ship_package
from heatline.sources.tables import read_table

#: Characters of text whose stripes a task builds at once.
TASK_CHARS = 1 << 23
#: Characters of text whose stripes make one part, on average.
PART_CHARS = 1 << 24
#: A-Z become a-z, tabs blanks, and the characters that end a piece line feeds.
PIECE_BYTES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).lower()
#: Stripes of one part: ``sizes[i]`` of the ``following`` words, with their ``counts``, belong to ``prefixes[i]``. Single words are spelt out.
STRIPES = "language string, words int, part int, prefixes array<long>, sizes array<int>, following array<long>, counts array<long>, spelt array<string>"
PHRASES = "language string, words int, key long, prefix long, word long, spelt string, n long"


def stripes(texts: list[bytes], longest: int) -> Iterator[tuple]:
    """``(words, prefix, following, count, spelt)`` of all phrases of up to ``longest`` words, as arrays in which equal prefixes stand together; ``words`` is their length."""
    numbers = Numbers({b"\n": 0, b"": 1})
    split = b"\n".join(texts).translate(PIECE_BYTES).replace(b"\n", b" \n ").split(b" ")
    place = np.fromiter(map(numbers.__getitem__, split), np.int64, len(split))
    place = place[place != 1]
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64)
    # Of every place: the number and the hash of the phrase that ends there. First it is the empty one.
    number, keys = np.zeros(len(place), np.int64), np.zeros(1, np.uint64)
    ends = np.flatnonzero(place > 0)
    for words in range(1, longest + 1):
        if not len(ends):
            return
        before = number[ends - 1] if words > 1 else number[ends]
        pairs, inverse, counts = np.unique(before * len(hashes) + place[ends], return_inverse=True, return_counts=True)
        prefix, last = np.divmod(pairs, len(hashes))
        spelt = np.array(list(numbers), object)[last] if words == 1 else None
        yield words, keys[prefix], hashes[last], counts, spelt
        number = np.zeros(len(place), np.int64)
        number[ends] = inverse
        keys = longer_key(keys[prefix], hashes[last])
        # A phrase goes on where the next place is a word too.
        ends = ends[1:][np.diff(ends) == 1]


def _in_parts(language: str, found: tuple, parts: int) -> pa.RecordBatch:
    """Stripes as rows of ``STRIPES``, one for each part."""
    words, prefix, following, counts, spelt = found
    part = (longer_key(prefix, following) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, prefix, following, counts = part[order], prefix[order], following[order], counts[order]
    new_part = np.append(True, part[1:] != part[:-1])
    heads = np.flatnonzero(new_part | np.append(True, prefix[1:] != prefix[:-1]))
    rows, entries = np.flatnonzero(new_part[heads]), np.append(np.flatnonzero(new_part), len(part))

    def lists(bounds: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))

    stripe_bounds = np.append(rows, len(heads))
    names = pa.nulls(len(rows), pa.list_(pa.string())) if spelt is None else lists(entries, [w.decode() for w in spelt[order]], pa.string())
    return pa.record_batch([
        pa.array([language] * len(rows)), pa.array([words] * len(rows), pa.int32()), pa.array(part[entries[:-1]], pa.int32()),
        lists(stripe_bounds, prefix[heads].view(np.int64), pa.int64()), lists(stripe_bounds, np.diff(np.append(heads, len(part))), pa.int32()),
        lists(entries, following.view(np.int64), pa.int64()), lists(entries, counts, pa.int64()), names], names=[f.split()[0] for f in STRIPES.split(", ")])


def _merge(least: int, rows: pa.Table) -> pa.Table:
    """Add up the stripes of one part: its phrases with at least ``least`` occurrences, and for single words the total of the part."""
    sizes, following, counts = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("sizes", "following", "counts"))
    prefix = np.repeat(rows.column("prefixes").combine_chunks().flatten().to_numpy(), sizes)
    order = np.lexsort((following, prefix))
    prefix, following, counts = prefix[order], following[order], counts[order]
    heads = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (following[1:] != following[:-1])))
    totals = np.add.reduceat(counts, heads)
    kept = totals >= least
    heads, n = heads[kept], totals[kept]
    language, words = rows.column("language")[0].as_py(), rows.column("words")[0].as_py()
    spelt = pa.nulls(len(heads), pa.string())
    if words == 1:
        spelt = rows.column("spelt").combine_chunks().flatten().take(pa.array(order[heads]))
    key = longer_key(prefix[heads].view(np.uint64), following[heads].view(np.uint64)).view(np.int64)
    table = pa.table({"language": pa.array([language] * len(heads), pa.string()), "words": pa.array([words] * len(heads), pa.int32()),
                      "key": key, "prefix": prefix[heads], "word": following[heads], "spelt": spelt, "n": n})
    if words > 1:
        return table
    total = {"language": [language], "words": [0], "key": [0], "prefix": [0], "word": [0], "spelt": [None], "n": [int(totals.sum())]}
    return pa.concat_tables([table, pa.table(total, table.schema)])


def common_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``language, phrase, n`` of all phrases of 1 to ``longest`` words with at least ``least`` occurrences in a language.

    ``docs`` has ``language`` and ``text``. The phrase is an array of words. The empty
    phrase stands for all words of the language, whatever their number.
    """
    ship_package(docs.sparkSession)
    parts = math.ceil((docs.agg(F.sum(F.length("text"))).first()[0] or 0) / PART_CHARS) or 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for language, texts in held.items():
                for found in stripes(texts, longest):
                    yield _in_parts(language, found, parts)

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                text = text.as_py()
                held.setdefault(language, []).append(text)
                size += len(text)
                if size >= TASK_CHARS:
                    yield from flush()
                    held, size = {}, 0
        yield from flush()

    texts = docs.select("language", "text").where("text is not null")
    merged = texts.mapInArrow(build, STRIPES).groupBy("language", "words", "part").applyInArrow(lambda rows: _merge(least, rows), PHRASES)
    merged = materialize(merged, "phrases")

    # Phrases are spelt word by word: each prefix is a phrase that is one word shorter.
    spelt = merged.where("words = 1").select("language", "word", "spelt")
    empty = F.expr("cast(array() as array<string>)")
    level = merged.where("words = 1").select("language", F.array("spelt").alias("phrase"), "key", "n")
    found = [merged.where("words = 0").groupBy("language").agg(F.sum("n").alias("n")).select("language", empty.alias("phrase"), "n"), level.drop("key")]
    for size in range(2, longest + 1):
        prefixes = level.select("language", "phrase", F.col("key").alias("prefix"))
        longer = merged.where(F.col("words") == size).select("language", "key", "prefix", "word", "n")
        level = longer.join(prefixes, ["language", "prefix"]).join(spelt, ["language", "word"]).select(
            "language", F.concat("phrase", F.array("spelt")).alias("phrase"), "key", "n")
        found.append(level.drop("key"))
    return materialize(reduce(DataFrame.unionByName, found), "common-phrases")


def _weakest_cut(phrases: DataFrame) -> DataFrame:
    """Every phrase of two words or more at the cut where it holds together least: ``language, phrase, a, l, r, score``.

    Products can pass 64 bits and are taken as decimals of 38 digits.
    """
    size = F.size("phrase")
    at = F.explode(F.sequence(F.lit(1), size - 1))
    cuts = phrases.where(size > 1).select("language", "phrase", F.col("n").alias("a"), at.alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("phrase", F.lit(1), F.col("cut")), "right": F.slice("phrase", F.col("cut") + 1, size)})
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("language", F.col("phrase").alias(side), F.col("n").alias(n)), ["language", side])
    score = F.expr("1000000BD * cast(a as decimal(19, 0)) * a div (cast(l as decimal(19, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("language", "phrase", "a").agg(weakest).select("language", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def _longest_count(phrases: DataFrame) -> DataFrame:
    """``language, phrase, longer``: the largest count of a longer phrase that holds the phrase."""
    size = F.size("phrase")
    starts = F.explode(F.sequence(F.lit(1), size - 1)).alias("start")
    inner = phrases.where(size > 2).select("language", "phrase", "n", starts)
    inner = inner.select("language", "phrase", "n", "start", F.explode(F.sequence(F.lit(2), F.least(size - 1, size - F.col("start") + 1))).alias("length"))
    return inner.groupBy("language", F.slice("phrase", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, covered: int = 50, language_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are separated by blanks and tabs, phrases end at punctuation and line ends,
    and A-Z are lower-cased. A phrase that occurs ``a`` times, ``least`` at least, scores
    ``1000000 * a * a / (l * r)``, rounded down, where ``l`` and ``r`` count its parts before
    and after a cut. The lowest-scoring cut counts, the first one of several. ``n``
    counts all words of the language. A phrase is left out if a longer one holds it in
    ``covered`` or more of 100 occurrences. Equal scores are ranked by ``a``, then by the
    phrase. Rows without a language count as ``und``; null and empty texts have no words.
    Rows that repeat an id or a text all count.
    """
    language = F.coalesce(F.col(language_col), F.lit("und"))
    phrases = common_phrases(docs.select(language.alias("language"), F.col(text_col).alias("text")), longest, least)
    totals = phrases.where(F.size("phrase") == 0).select("language", F.col("n").alias("total"))
    scored = _weakest_cut(phrases).join(_longest_count(phrases), ["language", "phrase"], "left")
    scored = scored.where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))).withColumn("phrase", F.array_join("phrase", " "))

    # Ranked in lots first, so that no task sorts all phrases of a language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    lot = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    scored = scored.withColumn("lot", lot)
    for group in (["language", "lot"], ["language"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return scored.join(totals, "language").select(F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language among all documents."""
    return collocations(read_table(spark, folder, "documents"))
