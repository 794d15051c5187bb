"""A corpus made ready for training: five stages from raw documents to packed sequences.

Each stage works on all documents that the one before it kept, and is written
to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.llm.common import materialize
from heatline.llm.decontamination import drop_contaminated
from heatline.llm.language import keep_known_languages
from heatline.llm.line_dedup import drop_repeated_lines
from heatline.llm.packing import pack_documents
from heatline.llm.simhash import keep_one_of_each_group
from heatline.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language; ``lang`` becomes the language told from the text."""
    return keep_known_languages(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat across documents from all but the newest; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs)
    return kept.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("lines", unrepeated_lines),
    ("near duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
