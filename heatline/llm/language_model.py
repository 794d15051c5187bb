"""Log-probabilities of texts under a backoff language model of the corpus.

The model is a weighted automaton. Its states are the contexts that were seen in
the texts learnt from, and an arc leads from a context over a word to the next
one. If a state has no arc for a word, its failure arc leads to the next shorter
context, down to the root, which has an arc for every word. A text is scored in
one traversal from left to right that adds up the weights of its arcs.

Weights are hierarchical Dirichlet estimates (MacKay and Peto, "A Hierarchical
Dirichlet Language Model", 1995), which need nothing but counts of word
sequences. The counts cover the whole corpus and fit no single machine. So
texts are put into blocks. Every block sends its distinct sequences, each to the
part of the counts that it belongs to, and gets the totals back. From these it
builds the piece of the automaton that its own texts can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.llm.common import Numbers, longer_key, materialize, small_arrow_batches
from heatline.session import ship_package
from heatline.sources.tables import read_table

#: Words of a block.
BLOCK_WORDS = 1 << 19
#: Word sequences that one task counts, on average.
PART_SEQUENCES = 1 << 21
#: Marks around a text and their numbers in every block. No word has a blank in it.
BEGIN, END = b" begin", b" end"
BEGIN_KEY = xxhash.xxh64_intdigest(BEGIN)

BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, words array<int>, hashes array<long>"
SEQUENCES = "block long, size int, part int, keys array<long>, counts array<long>"
TOTALS = "block long, size int, part int, totals array<long>, vocabulary long, tokens long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers between ``BEGIN`` and ``END``, up to ``block_words`` to a block; a longer text has its own."""
    names = [field.split()[0] for field in BLOCKS.split(", ")]
    first = TaskContext.get().partitionId() << 32

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), (t.as_py() for t in batch.column(2).cast(pa.binary())))

    def block(number: int) -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64).view(np.int64)
        values = [doc_ids, held_out, np.array([len(t) for t in texts], np.int32), np.concatenate(texts), hashes]
        kinds = [pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int64()]
        return pa.record_batch([pa.array([first + number]), *[pa.array([v], pa.list_(k)) for v, k in zip(values, kinds)]], names=names)

    done, size = 0, 0
    numbers, doc_ids, held_out, texts = Numbers(), [], [], []
    for doc_id, held, text in rows():
        words = [BEGIN, *(text or b"").lower().split(), END]
        if size and size + len(words) > block_words:
            yield block(done)
            done, size = done + 1, 0
            numbers, doc_ids, held_out, texts = Numbers(), [], [], []
        texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        doc_ids.append(doc_id)
        held_out.append(held)
        size += len(words)
    if size:
        yield block(done)


@dataclass
class Sequences:
    """The distinct word sequences of one length in a block.

    ``keys`` are their hashes in ascending order, ``last`` is a place where each of
    them ends, and ``at`` the number of the one that ends at each place, or -1.
    """

    keys: np.ndarray
    last: np.ndarray
    at: np.ndarray


def sequences(words: np.ndarray, hashes: np.ndarray, lengths: np.ndarray, order: int) -> list[Sequences]:
    """The sequences of 1 to ``order`` words within the texts of a block, ``BEGIN`` and ``END`` included."""
    own = hashes.view(np.uint64)[words]
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    key, found = own, []
    for size in range(1, order + 1):
        if size > 1:
            key = longer_key(np.concatenate((key[:1], key[:-1])), own)
        ends = np.flatnonzero(place >= size - 1)
        keys, last, inverse = np.unique(key[ends], return_index=True, return_inverse=True)
        at = np.full(len(words), -1)
        at[ends] = inverse
        found.append(Sequences(keys, ends[last], at))
    return found


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that brings the keys of each part together, the parts that have any, and where they begin and end in it."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    return order, found, np.append(starts, len(keys))


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


def _arrays(batch: pa.RecordBatch | pa.Table, row: int) -> dict[str, np.ndarray]:
    return {c: batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("held_out", "lengths", "words", "hashes")}


def _sum_up(table: pa.Table) -> pa.Table:
    """Totals of the sequences of one part, for each block in the order of its keys."""
    keys, counts = (table.column(c).combine_chunks() for c in ("keys", "counts"))
    distinct, inverse = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    totals = np.bincount(inverse, counts.flatten().to_numpy(), len(distinct)).astype(np.int64)
    word = (totals > 0) & (distinct.view(np.uint64) != BEGIN_KEY) & (table.column("size")[0].as_py() == 1)
    rest = [0] * (table.num_rows - 1)
    bounds = np.append(0, np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False)))
    return pa.table({"block": table.column("block"), "size": table.column("size"), "part": table.column("part"), "totals": _lists(bounds, totals[inverse]),
                     "vocabulary": pa.array([int(word.sum()), *rest], pa.int64()), "tokens": pa.array([int(totals[word].sum()), *rest], pa.int64())})


class BackoffAutomaton:
    """The part of the model that the texts of one block can reach.

    ``found`` and ``counts`` are the block's sequences by length and how often each
    of them stands in the texts learnt from. A context of n words that was seen c
    times gives the part ``strengths[n - 1] / (c + strengths[n - 1])`` of its
    probability to the next shorter one.
    """

    def __init__(self, words: np.ndarray, found: list[Sequences], counts: list[np.ndarray], strengths: Sequence[float], tokens: int, vocabulary: int):
        self.width = int(words.max()) + 1
        self.arcs: dict[int, tuple[float, int]] = {}
        self.failure, self.backoff = [0], [0.0]
        chance = state = reach = None
        for size, (these, seen) in enumerate(zip(found, counts), 1):
            if size == 1:
                chance = (seen + 1) / (tokens + vocabulary + 1)
                source = shorter_reach = np.zeros(len(seen), np.int64)
                self.base = np.log10(chance)
                has_arc = np.ones(len(seen), bool)
            else:
                context, shorter = found[size - 2].at[these.last - 1], found[size - 2].at[these.last]
                strength = strengths[size - 2]
                chance = (seen + strength * chance[shorter]) / (counts[size - 2][context] + strength)
                source, shorter_reach = state[context], reach[shorter]
                has_arc = seen > 0
            state, reach = np.full(len(seen), -1), shorter_reach.copy()
            if size < len(found):
                is_state = np.flatnonzero(seen > 0)
                state[is_state] = reach[is_state] = len(self.failure) + np.arange(len(is_state))
                self.failure += shorter_reach[is_state].tolist()
                self.backoff += np.log10(strengths[size - 1] / (seen[is_state] + strengths[size - 1])).tolist()
            if size == 1:
                self.start = int(reach[found[0].at[0]])
            keys = source[has_arc] * self.width + words[these.last[has_arc]]
            self.arcs.update(zip(keys.tolist(), zip(np.log10(chance[has_arc]).tolist(), reach[has_arc].tolist())))

    def score(self, words: list[int]) -> float:
        """The log10 probability of a text's words, ``END`` included, after ``BEGIN``."""
        arcs, failure, backoff, width = self.arcs, self.failure, self.backoff, self.width
        total, state = 0.0, self.start
        for word in words:
            arc = arcs.get(state * width + word)
            while arc is None:
                total += backoff[state]
                state = failure[state]
                arc = arcs.get(state * width + word)
            total += arc[0]
            state = arc[1]
        return total


def score_texts(docs: DataFrame, held_out: Column, strengths: Sequence[float] = (1000.0,), id_col: str = "doc_id", text_col: str = "text",
                block_words: int = BLOCK_WORDS, part_sequences: int = PART_SEQUENCES) -> DataFrame:
    """Score every row of ``docs`` by a model learnt from the rows where ``held_out`` is false.

    Words stand between ASCII white space, with A-Z lower-cased, and the end of a
    text counts as a token; null and empty texts consist of it alone. With one
    value in ``strengths`` the model looks back one word, with two values two
    words, and so on. Returns ``doc_id, held_out``, the numbers of tokens and of
    those that were learnt, the ``train_tokens`` learnt from, and the log10
    probabilities of the text by single words (``base_score``) and by the model
    (``score``). Rows that repeat an id are scored, and learnt from, each on its own.
    A row is held out if ``held_out`` is null.
    """
    ship_package(docs.sparkSession)
    order = len(strengths) + 1
    rows = docs.select(F.col(id_col).cast("long"), F.coalesce(held_out, F.lit(True)), F.col(text_col))
    blocks = materialize(rows.toDF("doc_id", "held_out", "text").mapInArrow(lambda batches: _blocks(batches, block_words), BLOCKS), "text-blocks", large_rows=True)
    words = blocks.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = math.ceil(words / part_sequences) or 1

    def sequence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _arrays(batch, row)
                learnt = np.repeat(~block["held_out"], block["lengths"])
                for size, these in enumerate(sequences(block["words"], block["hashes"], block["lengths"], order), 1):
                    counts = np.bincount(these.at[learnt & (these.at >= 0)], minlength=len(these.keys))
                    turn, part, bounds = _dealt(these.keys, parts)
                    yield pa.record_batch([
                        pa.array([batch.column("block")[row].as_py()] * len(part), pa.int64()), pa.array([size] * len(part), pa.int32()), pa.array(part, pa.int32()),
                        _lists(bounds, these.keys[turn].view(np.int64)), _lists(bounds, counts[turn])], names=["block", "size", "part", "keys", "counts"])

    with small_arrow_batches(docs.sparkSession):
        counted = blocks.mapInArrow(sequence_counts, SEQUENCES).groupBy("size", "part").applyInArrow(_sum_up, TOTALS)
        totals = materialize(counted, "sequence-totals", large_rows=True)
    vocabulary, tokens = totals.agg(F.coalesce(F.sum("vocabulary"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _arrays(texts, 0)
        found = sequences(block["words"], block["hashes"], block["lengths"], order)
        counts = [np.zeros(len(these.keys), np.int64) for these in found]
        dealt = [_dealt(these.keys, parts) for these in found]
        for size, part, values in zip(answers.column("size").to_pylist(), answers.column("part").to_pylist(), answers.column("totals")):
            turn, those, bounds = dealt[size - 1]
            n = int(np.searchsorted(those, part))
            counts[size - 1][turn[bounds[n]:bounds[n + 1]]] = values.values.to_numpy()
        automaton = BackoffAutomaton(block["words"], found, counts, strengths, tokens, vocabulary)
        ends = np.cumsum(block["lengths"])
        starts = ends - block["lengths"] + 1
        scores = [automaton.score(block["words"][a:b].tolist()) for a, b in zip(starts, ends)]
        # Sums over each text without its first place, which holds BEGIN.
        known, base = (np.append(0, np.cumsum(v[found[0].at])) for v in ((counts[0] > 0).astype(np.int64), automaton.base))
        return pa.table({
            "doc_id": texts.column("doc_ids")[0].values, "held_out": block["held_out"], "n_tokens": ends - starts, "n_known": known[ends] - known[starts],
            "train_tokens": np.full(len(ends), tokens), "base_score": base[ends] - base[starts], "score": scores})

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents"), held_out)
