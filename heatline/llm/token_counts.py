"""Token counts of whole texts under a sentence-piece vocabulary.

No piece of such a vocabulary has a blank behind another character, so merges
never cross from a word into the blank before the next one, and a text's count
is the sum over its pre-tokens: runs of blanks with the word behind them. Which
pre-tokens are a single token is proved once, by encoding every piece of the
vocabulary alone. Texts look these up, and only the other pre-tokens are merged,
each once per batch of texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.session import ship_package
from heatline.sources.tables import read_table

#: How the vocabulary writes a blank.
MARK = "▁"
PRE_TOKEN = re.compile(" +[^ ]*")
#: Merged pre-tokens remembered between texts; when there are more, the memory starts anew.
REMEMBERED = 200_000


class TokenCounter:
    """Counts tokens with the model whose file content is ``model``."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        #: Whether texts can be split before blanks.
        self.splits = not any(MARK in p.lstrip(MARK) for p in pieces)
        #: Whether a token starts a word, by token id; only used if texts can be split.
        self.starts = np.array([p.startswith(MARK) for p in pieces])
        words = [p[1:] for p in pieces if p.startswith(MARK) and MARK not in p[1:]]
        #: Words that are one token with the blank before them; the last blank of a text is one without a word.
        self.whole = {w for w in words if len(self.processor.encode(w)) == 1} | {""}
        self.merged: dict[str, int] = {}

    def _merge(self, words: list[str]) -> None:
        """Remember the counts of ``words``. Words without blanks are encoded in one text: each starts with the only marked tokens."""
        plain = [w for w in words if " " not in w]
        ids = self.processor.encode(" ".join(plain))
        starts = np.flatnonzero(self.starts[ids]) if plain else []
        self.merged.update(zip(plain, np.diff(starts, append=len(ids)).tolist()))
        self.merged.update((w, len(self.processor.encode(w))) for w in words if " " in w)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.splits or MARK in text:
            return len(self.processor.encode(text))
        # The tokenizer puts a blank before the text, and one before each pre-token encoded alone.
        words = text.split(" ")
        if "" in words:
            words = [w[1:] for w in PRE_TOKEN.findall(" " + text)]
        whole, merged = self.whole, self.merged
        rest = [w for w in words if w not in whole]
        new = list({w for w in rest if w not in merged})
        if len(merged) + len(new) > REMEMBERED:
            merged.clear()
            new = list(set(rest))
        if new:
            self._merge(new)
        return len(words) - len(rest) + sum(map(merged.__getitem__, rest))


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row of ``docs``; null and empty texts have no bytes and no tokens.

    Counts leave out begin and end tokens, and strings that look like special
    tokens count as ordinary text. The model is read on the driver and sent to the tasks.
    """
    ship_package(docs.sparkSession)
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            tokens = pa.array([counter.count(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), tokens], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4096 tokens."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, folder, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
