"""Ordered prefix computations that stay parallel on hot keys.

Running counts, sums, maxima, a key's previous value and its first value all
follow one order (arrival ``seq``, or ``line_id`` then position). A window
``partitionBy(key).orderBy(order)`` would put every row of a key into one
task, and a hot key can hold a third of the data. Instead the order column is
cut into contiguous range buckets and the work is done in three steps:

1. inside each ``(key, bucket)``: the running value with a window function;
2. per ``(key, bucket)``: one partial aggregate, a table no larger than
   ``keys x buckets``, and over it the prefix of the earlier buckets;
3. a join of that carry back on ``(key, bucket)``.

Step 1 and the partial aggregate share one hash exchange on
``(key, bucket)``; the join reuses it for the large side. The carry table is
small, and adaptive execution broadcasts it when its measured size allows.
Floating-point sums are added bucket by bucket, so they can differ from a
strict left-to-right sum in the last bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def default_buckets(spark) -> int:
    """Four range buckets per shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Shares of the rows at which the order column is cut into segments. The thin ones
#: at both ends keep far-off values from stretching the buckets of all others.
SEGMENT_SHARES = (0.001, 0.01, *(n / 16 for n in range(1, 16)), 0.99, 0.999)


def with_order_bucket(df: DataFrame, order_col: str, buckets: int | None = None,
                      name: str = BUCKET) -> DataFrame:
    """Add ``name``: the range bucket (0, 1, ...) of ``order_col``, about ``buckets`` in all.

    The column is cut at approximate quantiles into segments, and each segment
    into buckets of equal width, as many as its share of the rows. So the
    bounds come from one small aggregate, and uneven or outlying values can't
    put more than about a sixteenth of the rows into one bucket of many. The
    bucket is monotone in the order column: every bucket is a contiguous range
    and equal values share a bucket. Rows without a value are in bucket 0.
    """
    buckets = buckets or default_buckets(df.sparkSession)
    if buckets <= 1:
        return df.withColumn(name, F.lit(0))
    value = F.col(order_col).cast("double")
    low, high, cuts = df.agg(F.min(value), F.max(value), F.percentile_approx(value, list(SEGMENT_SHARES))).first()
    if low is None or low == high:
        return df.withColumn(name, F.lit(0))
    # Where several shares end at one value, the last one counts.
    shares = {low: 0.0} | {cut: share for cut, share in zip(cuts, SEGMENT_SHARES) if low < cut < high} | {high: 1.0}
    marks, first, bucket = list(shares.items()), 0, None
    for (start, below), (end, upto) in zip(marks, marks[1:]):
        count = max(1, round(buckets * (upto - below)))
        inside = F.least(F.floor((value - start) / ((end - start) / count)), F.lit(count - 1)) if count > 1 else F.lit(0)
        here = (inside + first).cast("int")
        bucket = F.when(value < end, here) if bucket is None else bucket.when(value < end, here)
        first += count
    return df.withColumn(name, F.when(value.isNull(), 0).otherwise(bucket.otherwise(first - 1)))


@dataclass
class Scan:
    """What to compute along the order, per key (an empty key means all rows).

    ``count``: name for the 1-based running row count.
    ``sums``: ``(column, name)`` running sums, rows 1..n (null while all null).
    ``maxes``: ``(column, name, inclusive)`` running maxima; exclusive maxima
    cover rows 1..n-1 and are null on the first row.
    ``prevs``: ``(column, name)`` the previous row's value (null on the first).
    ``firsts``: ``(column, name)`` the value on the key's first row.
    ``dedup``: drop rows whose order value equals the previous row's
    (identical copies), before anything is counted.
    """

    count: str | None = None
    sums: Sequence[tuple[str, str]] = field(default_factory=list)
    maxes: Sequence[tuple[str, str, bool]] = field(default_factory=list)
    prevs: Sequence[tuple[str, str]] = field(default_factory=list)
    firsts: Sequence[tuple[str, str]] = field(default_factory=list)
    dedup: bool = False


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], scan: Scan,
               bucket_on: str | None = None, buckets: int | None = None,
               keep_bucket: bool = False) -> DataFrame:
    """Add the columns described by ``scan``, computed per key along ``order``.

    ``bucket_on`` (default: the first order column) is cut into range buckets;
    rows that tie on it must be in one bucket, so it must lead ``order``. An
    input that already carries the bucket column (from an earlier scan with
    ``keep_bucket=True``) is reused as is: no new bounds are computed and the
    rows are already partitioned by key and bucket.
    """
    keys = list(keys)
    order = list(order)
    bucket_on = bucket_on or order[0]
    x = df if BUCKET in df.columns else with_order_bucket(df, bucket_on, buckets)
    part = keys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ord_struct = F.struct(*order)

    if scan.dedup:
        x = (x.withColumn("_prev_ord", F.lag(ord_struct).over(w))
             .where(F.col("_prev_ord").isNull() | (F.col("_prev_ord") != ord_struct))
             .drop("_prev_ord"))

    # 1. inside each (key, bucket)
    inner: list[Column] = [F.row_number().over(w).alias("_rn")]
    for i, (c, _) in enumerate(scan.sums):
        inner.append(F.sum(c).over(upto).alias(f"_s{i}"))
    for i, (c, _, inclusive) in enumerate(scan.maxes):
        inner.append(F.max(c).over(upto if inclusive else before).alias(f"_m{i}"))
    for i, (c, _) in enumerate(scan.prevs):
        inner.append(F.lag(c).over(w).alias(f"_p{i}"))
    x = x.select("*", *inner)

    # 2. one partial row per (key, bucket), then the carry from earlier buckets
    partial: list[Column] = [F.count(F.lit(1)).alias("_cnt")]
    for i, (c, _) in enumerate(scan.sums):
        partial.append(F.sum(c).alias(f"_ps{i}"))
    for i, (c, _, _) in enumerate(scan.maxes):
        partial.append(F.max(c).alias(f"_pm{i}"))
    for i, (c, _) in enumerate(scan.prevs):
        partial.append(F.max_by(F.struct(F.col(c).alias("v")), ord_struct)["v"].alias(f"_pl{i}"))
    for i, (c, _) in enumerate(scan.firsts):
        partial.append(F.min_by(F.struct(F.col(c).alias("v")), ord_struct)["v"].alias(f"_pf{i}"))
    carry_src = x.groupBy(*part).agg(*partial)

    ww = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    earlier = ww.rowsBetween(Window.unboundedPreceding, -1)
    whole = ww.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry_cols: list[Column] = [F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_oc")]
    for i in range(len(scan.sums)):
        carry_cols.append(F.sum(f"_ps{i}").over(earlier).alias(f"_os{i}"))
    for i in range(len(scan.maxes)):
        carry_cols.append(F.max(f"_pm{i}").over(earlier).alias(f"_om{i}"))
    for i in range(len(scan.prevs)):
        carry_cols.append(F.lag(f"_pl{i}").over(ww).alias(f"_op{i}"))
    for i in range(len(scan.firsts)):
        carry_cols.append(F.first(f"_pf{i}").over(whole).alias(f"_of{i}"))
    carry = carry_src.select(*part, *carry_cols)

    # 3. join the carry back and combine
    y = x.join(carry, on=part, how="inner")
    out: list[Column] = []
    if scan.count:
        out.append((F.col("_oc") + F.col("_rn")).alias(scan.count))
    for i, (_, name) in enumerate(scan.sums):
        o, s = F.col(f"_os{i}"), F.col(f"_s{i}")
        out.append(F.when(o.isNull(), s).when(s.isNull(), o).otherwise(o + s).alias(name))
    for i, (c, name, inclusive) in enumerate(scan.maxes):
        out.append(F.greatest(F.col(f"_om{i}"), F.col(f"_m{i}")).alias(name))
    for i, (_, name) in enumerate(scan.prevs):
        out.append(F.when(F.col("_rn") == 1, F.col(f"_op{i}")).otherwise(F.col(f"_p{i}")).alias(name))
    for i, (_, name) in enumerate(scan.firsts):
        out.append(F.col(f"_of{i}").alias(name))
    internal = {c for c in y.columns if c.startswith("_") and c not in df.columns}
    if not keep_bucket and BUCKET not in df.columns:
        internal.add(BUCKET)
    keep = [c for c in y.columns if c not in internal]
    return y.select(*keep, *out)

