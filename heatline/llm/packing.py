"""Packing of tokenised documents into training sequences of one length.

Documents are packed online by the sum-of-squares rule (Csirik et al., "On the
Sum-of-Squares Algorithm for Bin Packing", 2006). Of the places that an item
fits, a new window included, it goes to the one that leaves the smallest sum of
squared counts of partly filled windows, counted by fill level. That keeps the
fill levels mixed, so that later items find a level that they fill up.

Each input partition is packed on its own and in order, so no text is shuffled
and a repeated task gives the same sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatline.session import ship_package
from heatline.sources.tables import read_table

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Pieces in an output batch.
BATCH = 2048


@lru_cache(maxsize=1)
def load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file's content; the end-of-text string is one token, after the last rank."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(definition)


def encode(text: str, rank_lines: bytes, definition: bytes) -> np.ndarray:
    """The token ids of ``text``.

    The rank encoding is the faster one, but fails on white space of about a
    million characters in a row; the tokenizer of the same vocabulary doesn't.
    """
    try:
        return load_encoding(rank_lines).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load_tokenizer(definition).encode(text, add_special_tokens=False).ids, np.uint32)


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows of ``window`` tokens.

    ``levels[h]`` counts the open windows that hold ``h`` tokens. ``place`` and
    ``finish`` return windows that are complete, as lists of pieces.
    """

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window + 1)]

    def level_for(self, size: int) -> int:
        """The fill level to add ``size`` tokens to; 0 opens a window, and ties go to the fullest."""
        before, after = self.levels[:self.window - size + 1], self.levels[size:]
        # One window fewer at the old level and one more at the new one: (n - 1)^2 - n^2 and (n + 1)^2 - n^2.
        gain, cost = 1 - 2 * before, 2 * after + 1
        gain[0] = cost[-1] = 0  # a new window leaves no level, and a full one reaches none
        change = gain + cost
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, piece: tuple) -> list | None:
        size = len(piece[2])
        if size == self.window:
            return [piece]
        level = self.level_for(size)
        window = self.open[level].pop() if level else []
        self.levels[level] -= bool(level)
        window.append(piece)
        if level + size == self.window:
            return window
        self.open[level + size].append(window)
        self.levels[level + size] += 1
        return None

    def finish(self) -> Iterator[list]:
        """Close the open windows without padding: the emptiest are cut up to fill the fullest.

        What is left over at the end is cut into windows whose lengths are
        powers of two.
        """
        rest = [w for level in self.open for w in level]
        loose: list[tuple] = []
        room = 0
        while rest:
            window = rest.pop()
            room = self.window - sum(len(p[2]) for p in window)
            while room and (loose or rest):
                if not loose:
                    loose = rest.pop(0)
                piece = loose.pop()
                window.append(_cut(piece, 0, room))
                if len(piece[2]) > room:
                    loose.append(_cut(piece, room, None))
                room -= len(window[-1][2])
            if room:
                loose = window
                break
            yield window
        while loose:
            left = 1 << (min(self.window, sum(len(p[2]) for p in loose)).bit_length() - 1)
            window = []
            while left:
                piece = loose.pop()
                window.append(_cut(piece, 0, left))
                if len(piece[2]) > left:
                    loose.append(_cut(piece, left, None))
                left -= len(window[-1][2])
            yield window


def _cut(piece: tuple, first: int, end: int | None) -> tuple:
    doc_id, start, ids, doc_tokens = piece
    return doc_id, start + first, ids[first:end], doc_tokens


def pack_documents(docs: DataFrame, ranks_file: str, window: int = 1024, id_col: str = "doc_id", text_col: str = "text", separator: int = 0) -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``window`` tokens, one output row per piece.

    A document is its token ids and then ``separator``; null and empty texts
    are the separator alone. Whole windows are cut off first, the rest is placed
    by the sum-of-squares rule. ``ids`` holds the piece's ids as little-endian
    unsigned 32-bit integers. ``start`` is the piece's place in its document,
    ``offset`` the one in its sequence. Rows that repeat an id are documents of
    their own. The tokenizer's ranks, and its definition in the ``.json`` file of
    the same name, are read on the driver and sent to the tasks.
    """
    ship_package(docs.sparkSession)
    rank_lines, definition = Path(ranks_file).read_bytes(), Path(ranks_file).with_suffix(".json").read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window)
        sequence = TaskContext.get().partitionId() << 40

        def complete() -> Iterator[list]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = np.append(encode(text.as_py() or "", rank_lines, definition), np.uint32(separator)).astype("<u4", copy=False)
                    for start in range(0, len(ids), window):
                        if done := packer.place((doc_id.as_py(), start, ids[start:start + window], len(ids))):
                            yield done
            yield from packer.finish()

        rows: list[tuple] = []
        for pieces in complete():
            offset = 0
            for doc_id, start, ids, doc_tokens in pieces:
                rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, sequence, offset))
                offset += len(ids)
            sequence += 1
            if len(rows) >= BATCH:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, folder, "documents"), ranks_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
