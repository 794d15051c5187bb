"""The backoff automaton against probabilities computed word by word from plain counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatline.llm import language_model
from heatline.llm.language_model import score_texts

#: Made up: repeated rows, a repeated id, texts without words, capitals beyond ASCII.
TEXTS = [(1, "the cat sat on the mat"), (2, "The cat\tran\x0bhome"), (2, "a dog ran home"), (3, None), (4, ""), (5, " \n"), (6, "the the the the"),
         (7, "the cat sat on the mat"), (8, "É the cat é"), (9, "unheard words here"), (10, "the cat sat on a dog"), (None, "the cat"), (12, "dog " * 50)]
HELD_OUT = {4, 7, 9, 10, None}
SCHEMA = "doc_id long, text string"


def words_of(text):
    return ["<s>", *(text or "").encode().lower().split(), "</s>"]


def expected(strengths):
    counts = Counter()
    for doc_id, text in TEXTS:
        if doc_id not in HELD_OUT:
            words = words_of(text)
            counts.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(len(words), i + len(strengths) + 1) + 1))
    single = {k: n for k, n in counts.items() if len(k) == 1 and k != ("<s>",)}
    tokens, vocabulary = sum(single.values()), len(single)

    def chance(context, word):
        if not context:
            return (single.get((word,), 0) + 1) / (tokens + vocabulary + 1)
        strength = strengths[len(context) - 1]
        return (counts[*context, word] + strength * chance(context[1:], word)) / (counts[context] + strength)

    rows = []
    for doc_id, text in TEXTS:
        words = words_of(text)
        at = range(1, len(words))
        rows.append((doc_id, doc_id in HELD_OUT, len(words) - 1, sum((w,) in single for w in words[1:]), tokens,
                     sum(math.log10(chance((), words[i])) for i in at),
                     sum(math.log10(chance(tuple(words[max(0, i - len(strengths)):i]), words[i])) for i in at)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("strengths", [(1000.0,), (2.0,), (3.0, 0.5), (5.0, 1.0, 0.3)])
@pytest.mark.parametrize("block,part", [(1 << 19, 1 << 21), (8, 10)])
def test_scores_equal_a_recursive_model(spark, strengths, block, part):
    docs = spark.createDataFrame(TEXTS, SCHEMA).withColumn("words", F.lit("a column of the caller"))
    held_out = F.col("doc_id").isin([i for i in HELD_OUT if i])
    got = sorted(map(tuple, score_texts(docs, held_out, strengths, block_words=block, part_sequences=part).collect()), key=repr)
    want = expected(strengths)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [x for r in got for x in r[5:]] == pytest.approx([x for r in want for x in r[5:]])


def test_empty_table_and_nothing_to_learn_from(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).collect() == []
    row, = score_texts(spark.createDataFrame([(1, "some words")], SCHEMA), F.lit(True)).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0)


def test_model_predicts_texts_that_it_did_not_learn(spark, data_dir):
    held_out = language_model.document_scores(spark, f"{data_dir}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]
