"""Per-key aggregates: word counts and running (rolling) aggregates.

Final totals are plain grouped aggregates with a map-side partial step.
Running forms emit one row per input row in a given order and use
``keyed_scan``, so a hot key or a very common word is still spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.functions.tokens import line_tokens
from heatline.operators.scan import Scan, keyed_scan


def tokenize(lines: DataFrame, line_col: str = "value", keep: Sequence[str] = ("line_id",),
             pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select(*keep, F.posexplode(line_tokens(F.col(line_col))).alias(pos, token))


def word_count(tokens: DataFrame, word: str = "token") -> DataFrame:
    """``(word, count)``: total occurrences of each distinct token."""
    return (tokens.where(F.col(word).isNotNull())
            .groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("count")))


def running_word_count(tokens: DataFrame, word: str = "word",
                       order: Sequence[str] = ("line_id", "pos")) -> DataFrame:
    """Every occurrence with the count of its word so far (1, 2, ...)."""
    return keyed_scan(tokens, [word], list(order), Scan(count="count"))


def rolling_sum(df: DataFrame, key: str = "id", order: str = "seq",
                value: str = "temperature", keep_first: Sequence[str] = ("ts_sec",)) -> DataFrame:
    """Running per-key sum of ``value``; ``keep_first`` columns take the key's
    first row's values. Adds ``step`` (1-based) and ``sum_<value>``.

    Nulls add nothing (the sum is null while all are null) and NaN sticks.
    """
    scan = Scan(count="step", sums=[(value, f"sum_{value}")],
                firsts=[(c, f"_first_{c}") for c in keep_first])
    out = keyed_scan(df, [key], [order], scan)
    for c in keep_first:
        out = out.withColumn(c, F.col(f"_first_{c}")).drop(f"_first_{c}")
    return out


def rolling_reduce(df: DataFrame, key: str = "id", order: str = "seq",
                   ts: str = "ts_sec", value: str = "temperature",
                   ts_step: int = 1, value_add: float = 10.0) -> DataFrame:
    """The left fold ``(acc, r) -> (acc.ts + ts_step, r.value + value_add)``,
    emitting every step. Step 1 is the key's first row unchanged.

    The fold is not associative, but it has a closed form: step ``n`` carries
    the first row's time plus ``(n - 1) * ts_step`` and row ``n``'s value plus
    ``value_add``. That needs only a running count and the key's first time.
    """
    scan = Scan(count="step", firsts=[(ts, "_first_ts")])
    out = keyed_scan(df, [key], [order], scan)
    step = F.col("step")
    return (out.withColumn(ts, F.col("_first_ts") + (step - 1) * F.lit(ts_step))
               .withColumn(value, F.when(step == 1, F.col(value))
                           .otherwise(F.col(value) + F.lit(value_add)))
               .drop("_first_ts"))
