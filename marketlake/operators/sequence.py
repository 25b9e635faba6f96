"""Ordered scans per key that stay balanced when one key is very large.

Comparing a row with its predecessor or successor within a key is a window
over the key. If one key holds a large share of all rows, a plain window puts
that share into one task. These helpers split every key's timeline into
fixed time buckets, scan each (key, bucket) on its own, and stitch the bucket
edges with a small per-bucket summary. The result equals a window over the
whole key ordered the same way.

Orders are ascending with NULLs first. Rows with a NULL time come before all
others; among themselves their order is free, so they are spread over
``NULL_SPLITS`` buckets of their own by a hash of their values and ordered by
that bucket first. A key whose times are mostly unreadable is then split too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# First bucket of NULL times: before every real bucket.
NULL_BUCKET = -(2**62)
# Number of buckets NULL-time rows of one key are spread over.
NULL_SPLITS = 64

# Default width of a time bucket: 30 days.
DEFAULT_BUCKET_SECONDS = 30 * 24 * 3600


def null_rank(ts, values) -> Column:
    """Order of a NULL-time row among NULL-time rows: a hash of ``values`` in
    ``[0, NULL_SPLITS)``; 0 for rows with a time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    cols = [F.col(c) if isinstance(c, str) else c for c in values]
    return F.when(ts.isNull(), F.pmod(F.xxhash64(*cols), F.lit(NULL_SPLITS))).otherwise(F.lit(0)).cast("int")


def time_bucket(ts, seconds: int = DEFAULT_BUCKET_SECONDS, rank=None) -> Column:
    """Bucket number of a timestamp; NULL times get the first buckets.

    ``rank`` (see ``null_rank``) spreads NULL-time rows over several buckets.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    null_bucket = F.lit(NULL_BUCKET) + (F.lit(0) if rank is None else rank)
    return F.coalesce(F.floor(F.unix_seconds(ts) / F.lit(seconds)), null_bucket).cast("long")


def month_bucket(d) -> Column:
    """Calendar month number of a date (year * 12 + month - 1)."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def changed(a: Column, b: Column, fields: Sequence[str]) -> Column:
    """True when two structs differ null-safely in any of ``fields``."""
    out = F.lit(False)
    for f in fields:
        out = out | ~a[f].eqNullSafe(b[f])
    return out


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on keys that may be NULL, keeping the left key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, "inner")
    return out.drop(*[f"_r_{k}" for k in keys])


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    prev: str | None = "_prev",
    next: str | None = "_next",
) -> DataFrame:
    """Add the previous and next row's ``value`` per key, in ``order``.

    ``prev`` and ``next`` are struct columns with one field, ``v``; they are
    NULL when there is no such row, and hold a NULL ``v`` when the neighbour's
    value is NULL. ``order`` columns sort ascending, NULLs first; ``bucket``
    must grow with that order.
    """
    b = "_bucket"
    # One shuffle by (key, bucket) feeds both the scan and its edge summary,
    # so Spark reuses it instead of computing the input twice.
    x = df.withColumn(b, bucket).repartition(*keys, b)
    w = Window.partitionBy(*keys, b).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = F.struct(*[F.col(c) for c in order], F.struct(F.col(value).alias("v")).alias("_val"))
    if prev:
        x = x.withColumn(prev, F.lag(F.struct(F.col(value).alias("v"))).over(w))
    if next:
        x = x.withColumn(next, F.lead(F.struct(F.col(value).alias("v"))).over(w))

    edges = x.groupBy(*keys, b).agg(
        F.min(ranked)["_val"].alias("_first"), F.max(ranked)["_val"].alias("_last")
    )
    w2 = Window.partitionBy(*keys).orderBy(b)
    edges = edges.select(
        *keys,
        b,
        F.lag("_last").over(w2).alias("_prev_bucket_last"),
        F.lead("_first").over(w2).alias("_next_bucket_first"),
    )
    out = _join_null_safe(x, edges, [*keys, b])
    if prev:
        out = out.withColumn(prev, F.coalesce(F.col(prev), F.col("_prev_bucket_last")))
    if next:
        out = out.withColumn(next, F.coalesce(F.col(next), F.col("_next_bucket_first")))
    return out.drop(b, "_prev_bucket_last", "_next_bucket_first")
