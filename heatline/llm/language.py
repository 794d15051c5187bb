"""Language identification with a small convolutional network over bytes.

The network slides filters of several widths over the bytes of a window, keeps
each filter's largest answer, and turns these answers into probabilities with a
softmax. It is trained in numpy on a bounded sample of labelled text. A
document is cut into windows of one length that cover all of its bytes, and its
language is the one with the largest mean probability over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from heatline.session import ship_package
from heatline.sources.tables import read_table

UNDETERMINED = "und"
#: Bytes in a window. Each window also sees the first bytes of the next one, so no filter misses a place.
WINDOW = 256
#: Windows that go through the network at once.
WINDOWS_AT_ONCE = 16
WIDTHS = (2, 3, 4)
#: Filters of each width.
FILTERS = 12
#: Labelled documents per language to learn from, and the characters taken from each.
SAMPLE = 400
SAMPLE_CHARS = 1024
#: Language counts are broadcast up to this many languages.
LANGUAGES = 10_000
#: Bytes as the network sees them: A-Z in lower case, every other ASCII byte that is no letter as a blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def windows(text: str) -> np.ndarray:
    """The folded bytes of a text in rows of ``WINDOW`` and the bytes that overlap; blanks fill the last row up."""
    data, more = text.encode().translate(FOLD), max(WIDTHS) - 1
    count = max(1, -(-len(data) // WINDOW))
    padded = np.frombuffer(data.ljust(count * WINDOW + more), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + more)[::WINDOW]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class ByteNet:
    """Weights of the network and its forward pass.

    ``filters[k, byte, f]`` is what filter ``f`` adds for a byte at its place
    ``k``; a filter narrower than the widest has zeros in its last places.
    """

    def __init__(self, languages: list[str], rng: np.random.Generator):
        count = FILTERS * len(WIDTHS)
        self.languages = languages
        self.used = (np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS)).astype(np.float32)[:, None]
        self.filters = rng.normal(0, 0.3, (max(WIDTHS), 256, count)).astype(np.float32) * self.used
        self.dense = rng.normal(0, 0.1, (count, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """The filters' answers at each place: (windows, places, filters)."""
        return sum(np.take(f, rows[:, k:k + WINDOW], axis=0) for k, f in enumerate(self.filters))

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.dense + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    @cached_property
    def pairs(self) -> list[np.ndarray]:
        """The answers for two neighbouring bytes, so that prediction looks up half as often."""
        return [(a[:, None] + b).reshape(256 * 256, -1) for a, b in zip(self.filters[::2], self.filters[1::2])]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of each language for each window."""
        pooled = []
        for at in range(0, len(rows), WINDOWS_AT_ONCE):
            part = rows[at:at + WINDOWS_AT_ONCE].astype(np.intp)
            two = part[:, :-1] * 256 + part[:, 1:]
            total = np.take(self.pairs[0], two[:, :WINDOW], axis=0)
            for k, table in enumerate(self.pairs[1:], 1):
                total += np.take(table, two[:, 2 * k:2 * k + WINDOW], axis=0)
            pooled.append(total.max(axis=1))
        return self.probabilities(np.concatenate(pooled))


def train(texts: list[str], labels: list[str], epochs: int = 10, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteNet:
    """Fit the network with Adam; every language weighs the same, however many texts it has."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    net = ByteNet(languages, rng)
    cut = [windows(t) for t in texts]
    rows = np.concatenate(cut)
    target = np.repeat([languages.index(x) for x in labels], [len(c) for c in cut])
    weight = len(target) / (len(languages) * np.bincount(target, minlength=len(languages)))
    weights = [net.filters, net.dense, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            step += 1
            grads = _gradients(net, rows[order[at:at + batch]], target[order[at:at + batch]], weight)
            for w, g, (mean, square) in zip(weights, grads, moments):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return net


def _gradients(net: ByteNet, rows: np.ndarray, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Of the weighted cross-entropy; a filter learns only at the place of its largest answer."""
    answers = net.answers(rows)
    best, pooled = answers.argmax(axis=1), answers.max(axis=1)
    slope = net.probabilities(pooled)
    slope[np.arange(len(rows)), target] -= 1
    slope *= (weight[target] / len(rows)).astype(np.float32)[:, None]
    down = (slope @ net.dense.T) * (pooled > 0)
    filters = np.zeros_like(net.filters)
    for k, grad in enumerate(filters):
        np.add.at(grad, (np.take_along_axis(rows, best + k, axis=1), np.arange(best.shape[1])), down)
    return [filters * net.used, np.maximum(pooled, 0).T @ slope, slope.sum(axis=0)]


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample: int = SAMPLE, sample_chars: int = SAMPLE_CHARS) -> ByteNet | None:
    """Train on at most ``sample`` documents of each language in ``labelled``; None if no row has text and a language.

    The sample is the documents whose ids have the smallest hashes, and of a
    long one ``sample_chars`` characters from a place that also follows from
    the hash. What reaches the driver is therefore bounded. Each language is
    first thinned out to a few times its sample, so that picking the smallest
    hashes stays a small job for any number of documents.
    """
    text, lot = F.col(text_col), F.xxhash64(F.col(id_col))
    start = F.pmod(lot, F.greatest(F.lit(1), F.length(text) - sample_chars)).cast("int") + 1
    labelled = labelled.where(text.isNotNull() & F.col(lang_col).isNotNull())
    counts = labelled.groupBy(F.col(lang_col).alias("lang")).agg((F.lit(2.0**63) * 4 * sample / F.count(F.lit(1))).alias("reach"))
    rows = labelled.select(F.col(lang_col).alias("lang"), lot.alias("lot"), F.substring(text, start, F.lit(sample_chars)).alias("text"))
    rows = rows.join(F.broadcast(counts) if counts.count() <= LANGUAGES else counts, "lang").where(F.col("lot") + 2.0**63 <= 2 * F.col("reach"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    chosen = rows.withColumn("n", first).where(F.col("n") <= sample).orderBy("lang", "n").collect()
    chosen = [(r["text"], r["lang"]) for r in chosen if has_letter(r["text"])]
    return train(*map(list, zip(*chosen))) if chosen else None


def identify(docs: DataFrame, net: ByteNet | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``: the language and its mean probability over all windows.

    Texts that are null or have no letter, and all texts if there is no network,
    are ``und`` with score 0. Columns of ``docs`` with these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("lang_pred", "score")))
    at = docs.columns.index(text_col)

    def judge(text: str | None) -> tuple[str, float]:
        if net is None or not has_letter(text):
            return UNDETERMINED, 0.0
        mean = net.predict(windows(text)).mean(axis=0, dtype=np.float64)
        return net.languages[int(mean.argmax())], min(1.0, float(mean.max()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(at)]
            langs, scores = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.record_batch([*batch.columns, langs, scores], names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def keep_known_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that have a language, with the one that the network tells in ``lang_col``.

    Rows whose text is null or has no letter go. The network learns from the
    languages given in ``docs``; if it has none, languages stay as they are.
    """
    net = fit(docs, id_col, text_col, lang_col)
    if net is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    told = identify(docs, net, text_col).where(F.col("lang_pred") != UNDETERMINED)
    return told.withColumn(lang_col, F.col("lang_pred")).select(docs.columns)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum: documents that the network doesn't learn from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, told by a network that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    net = fit(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), net).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
