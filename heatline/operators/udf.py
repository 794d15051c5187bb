"""Hooks for user-supplied logic: scalar maps with set-up, flat maps, folds and
keyed processes with value state and timers.

All of them run as Arrow-batched pandas code inside Spark tasks
(``mapInPandas``); rows are shuffled and sorted by Spark, never gathered on
the driver. Built-in column expressions remain the fast path; these hooks are
for logic that cannot be written as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.operators.scan import BUCKET, with_order_bucket
from heatline.session import ship_package


def map_with_setup(df: DataFrame, setup: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                   schema: T.StructType | str) -> DataFrame:
    """Apply a batch function made by ``setup()`` once per task.

    ``setup`` runs where the task runs (open a model, build a lookup table);
    the function it returns maps each Arrow batch to a batch of the same
    length, one output row per input row.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = setup()
        for pdf in batches:
            out = fn(pdf)
            if len(out) != len(pdf):
                raise ValueError("a mapped batch must keep its number of rows")
            yield out

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it may return any number of rows per
    input row (zero included)."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def _fold_sorted(batches: Iterator[pd.DataFrame], keys: Sequence[str], cols: Sequence[str],
                 reducer: Callable[[tuple, tuple], tuple]) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by key; emits one row per key with the accumulator and
    the number of rows folded. State is carried across batches."""
    cur, acc, n = None, None, 0
    out_k: list[tuple] = []
    out_acc: list[tuple] = []
    out_n: list[int] = []
    for pdf in batches:
        ks = list(zip(*[pdf[k].tolist() for k in keys]))
        vs = list(zip(*[pdf[c].tolist() for c in cols]))
        for k, v in zip(ks, vs):
            if k != cur:
                if cur is not None:
                    out_k.append(cur); out_acc.append(acc); out_n.append(n)
                cur, acc, n = k, v, 1
            else:
                acc, n = reducer(acc, v), n + 1
        if out_k:
            yield _fold_frame(keys, cols, out_k, out_acc, out_n)
            out_k, out_acc, out_n = [], [], []
    if cur is not None:
        yield _fold_frame(keys, cols, [cur], [acc], [n])


def _fold_frame(keys, cols, ks, accs, ns) -> pd.DataFrame:
    data: dict[str, Any] = {k: [x[i] for x in ks] for i, k in enumerate(keys)}
    data.update({c: [a[i] for a in accs] for i, c in enumerate(cols)})
    data["folded"] = ns
    return pd.DataFrame(data)


def fold_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                reducer: Callable[[tuple, tuple], tuple], associative: bool = False) -> DataFrame:
    """Left-fold each key's rows (as tuples of ``cols``) in ``order``.

    Returns ``keys``, the folded ``cols`` and ``folded`` (rows folded). Rows
    stream through a task sorted by key, so memory stays bounded. A
    non-associative reducer needs each key's rows in one sequence; when the
    reducer is ``associative``, a key is cut into range buckets of the first
    order column, each bucket is folded in parallel, and the bucket results
    are folded in bucket order, so a hot key is spread over many tasks.
    """
    ship_package(df.sparkSession)
    keys, order, cols = list(keys), list(order), list(cols)
    base = df.select(*dict.fromkeys(keys + order + cols))
    fields = [df.schema[c] for c in keys + cols] + [T.StructField("folded", T.LongType())]
    schema = T.StructType(fields)

    def folder(group_keys: list[str]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield from _fold_sorted(batches, group_keys, cols, reducer)
        return run

    if not associative:
        return (base.repartition(*keys).sortWithinPartitions(*keys, *order)
                .mapInPandas(folder(keys), schema))

    x = with_order_bucket(base, order[0])
    part_schema = T.StructType(fields[:len(keys)] + [T.StructField(BUCKET, T.IntegerType())]
                               + fields[len(keys):])
    partial = (x.repartition(*keys, BUCKET).sortWithinPartitions(*keys, BUCKET, *order)
               .mapInPandas(folder(keys + [BUCKET]), part_schema))
    counts = partial.groupBy(*keys).agg(F.sum("folded").alias("_n"))
    merged = (partial.drop("folded").repartition(*keys).sortWithinPartitions(*keys, BUCKET)
              .mapInPandas(folder(keys), schema))
    return merged.drop("folded").join(counts, keys).withColumnRenamed("_n", "folded")


class KeyedFunction:
    """A per-key process with value state and event-clock timers.

    Subclass and implement ``process(state, row, ctx)`` and optionally
    ``on_timer(state, due, ctx)``; both return an iterable of output tuples.
    ``state`` is a dict kept per key; ``ctx.register(due)`` and
    ``ctx.delete(due)`` manage timers; ``ctx.clock`` is the key's clock, the
    largest event time seen so far. A timer due at or before the clock fires
    before the row is processed; timers still pending at the end fire.
    """

    def process(self, state: dict, row: dict, ctx: "TimerContext") -> Iterable[tuple]:
        raise NotImplementedError

    def on_timer(self, state: dict, due: int, ctx: "TimerContext") -> Iterable[tuple]:
        return ()


class TimerContext:
    def __init__(self):
        self.timers: set[int] = set()
        self.clock: int | None = None

    def register(self, due: int) -> None:
        self.timers.add(due)

    def delete(self, due: int) -> None:
        self.timers.discard(due)

    def due_by(self, clock: int | None) -> list[int]:
        if clock is None:
            return sorted(self.timers)
        return sorted(t for t in self.timers if t <= clock)


def run_keyed(fn: KeyedFunction, key, rows: Iterable[dict], state: dict, ctx: TimerContext,
              time_col: str, at_end: bool) -> list[tuple]:
    """Drive ``fn`` over one key's rows in order (shared by batch and stream)."""
    out: list[tuple] = []
    for row in rows:
        t = row[time_col]
        ctx.clock = t if ctx.clock is None else max(ctx.clock, t)
        for due in ctx.due_by(ctx.clock):
            ctx.delete(due)
            out.extend(fn.on_timer(state, due, ctx))
        out.extend(fn.process(state, row, ctx))
    if at_end:
        for due in ctx.due_by(None):
            ctx.delete(due)
            out.extend(fn.on_timer(state, due, ctx))
    return out


def keyed_process(df: DataFrame, fn_factory: Callable[[], KeyedFunction], key: str, order: str,
                  time_col: str, schema: T.StructType) -> DataFrame:
    """Run a ``KeyedFunction`` over each key's rows in ``order`` (batch).

    Rows are hash-partitioned by key and sorted, then streamed through one
    function instance per task; only the current key's state is in memory.
    """
    ship_package(df.sparkSession)
    cols = df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = fn_factory()
        cur, state, ctx = None, {}, TimerContext()
        names = [f.name for f in schema.fields]
        for pdf in batches:
            out: list[tuple] = []
            for row in pdf[cols].to_dict("records"):
                if row[key] != cur:
                    if cur is not None:
                        out.extend(run_keyed(fn, cur, [], state, ctx, time_col, at_end=True))
                    cur, state, ctx = row[key], {}, TimerContext()
                out.extend(run_keyed(fn, cur, [row], state, ctx, time_col, at_end=False))
            if out:
                yield pd.DataFrame(out, columns=names)
        if cur is not None:
            tail = run_keyed(fn, cur, [], state, ctx, time_col, at_end=True)
            if tail:
                yield pd.DataFrame(tail, columns=names)

    return df.repartition(key).sortWithinPartitions(key, order).mapInPandas(run, schema)
