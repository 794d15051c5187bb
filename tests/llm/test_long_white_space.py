import os

import numpy as np

from heatline.llm import packing


def test_a_million_blanks_are_packed(spark):
    """The text is made up for the test."""
    folder = os.environ["TOKENIZER_DIR"]
    text = f"before{' ' * 1_200_000}after<|endoftext|>"
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    pieces = packing.pack_documents(docs.coalesce(1), os.path.join(folder, "byte_bpe_50k.tiktoken")).where("doc_id = 1").orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in pieces])
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        assert packing.load_encoding(ranks.read()).decode(ids[:-1].tolist()) == text
