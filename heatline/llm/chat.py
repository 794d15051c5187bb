"""Chat conversations as training examples: one for each assistant turn.

An example has all turns before the reply as context, and only the reply is
trained on. Turns stand between control strings; where a text holds such a
string itself, a backslash behind its first character takes the effect away,
and ``unescape`` removes it again:

    [INST]user
    question[/INST]<s>assistant
    reply</s>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.sources.tables import read_table

ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings; each gets one backslash more than it has."""
    return F.regexp_replace(text, r"(<\\*)(/?s>)|(\[\\*)(/?INST\])", r"$1$3\\$2$4")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(<\\*)\\(/?s>)|(\[\\*)\\(/?INST\])", r"$1$3$2$4")


def _formatted(turn: Column) -> Column:
    head = F.concat(F.url_encode(turn["role"]), F.lit("\n"), escape(turn["text"]))
    reply = turn["role"] == ASSISTANT
    return F.when(reply, F.concat(F.lit("<s>"), head, F.lit("</s>"))).otherwise(F.concat(F.lit("[INST]"), head, F.lit("[/INST]")))


def chat_examples(turns: DataFrame) -> DataFrame:
    """From rows ``conv_id, turn, role, text`` to ``conv_id, example, text, loss_start, loss_chars, whole``.

    ``text`` is the formatted context and reply, and the loss mask covers
    ``loss_chars`` characters from ``loss_start``, counted from 0. ``whole`` is
    true for the example that holds all turns of the conversation. Turns behind
    the last reply are no context of any reply; they come in one more example
    that has no characters to train on.

    Turns go by ``turn``, nulls first; rows that share a turn number all count
    and go by role and text. Null roles and texts are empty. Rows without a
    ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    talks = talks.select("conv_id", F.size("turns").alias("n"), F.transform("turns", lambda t: t["role"] == ASSISTANT).alias("reply"),
                         F.transform("turns", _formatted).alias("parts"))
    talks = talks.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("example"))
    last = F.col("reply")[F.col("example") - 1]
    examples = talks.where(last | (F.col("example") == F.col("n"))).select(
        "conv_id", "example", (F.col("example") == F.col("n")).alias("whole"), last.alias("reply"),
        F.array_join(F.slice("parts", 1, F.col("example") - 1), "").alias("context"), F.col("parts")[F.col("example") - 1].alias("target"))
    head = len(f"<s>{ASSISTANT}\n")
    return examples.select(
        "conv_id", "example", F.concat("context", "target").alias("text"),
        (F.length("context") + F.when(F.col("reply"), head).otherwise(F.length("target"))).alias("loss_start"),
        F.when(F.col("reply"), F.length("target") - head - len("</s>")).otherwise(0).alias("loss_chars"), "whole")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""
    parts = F.regexp_extract_all(text, F.lit(r"(?s)(?:<s>|\[INST\])(.*?)(?:</s>|\[/INST\])"), F.lit(1))
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation say when they are read back: turns, trained text and size."""
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    found = chat_examples(turns).select("conv_id", "example", F.length("text").alias("chars"), loss.alias("loss"), F.when(F.col("whole"), F.col("text")).alias("all"))
    talks = found.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"), F.first("all", True).alias("all"), F.sum("chars").alias("formatted_chars"))
    talks = talks.select("conv_id", read_turns(F.col("all")).alias("turns"), F.array_join("losses.loss", "").alias("loss"), "formatted_chars")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.encode(said, "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"), "formatted_chars")
