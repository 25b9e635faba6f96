"""Point-in-time (as-of) lookups against a versioned dimension.

A fact at time ``t`` matches the version of its key whose interval
``[start, end)`` holds ``t``; a NULL end is open. Spark has no range join, so
the join is made an equi-join on (key, calendar month): each version is
listed once per month its interval touches, clamped to the months in which
its key has facts, and each fact meets only the versions of its own month.
A key with a long history is thus spread over its months instead of
comparing every fact with every version.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.sequence import month_bucket

EPOCH = "1970-01-01 00:00:00"


def effective_starts(
    history: DataFrame,
    valid_from: str,
    predecessor_from: str,
    effective_from: str = "effective_from",
    floor: str = EPOCH,
) -> DataFrame:
    """Stretch each key's first version back to ``floor``.

    A version whose predecessor is missing, or has a NULL start, starts at
    ``floor``; others start at their own ``valid_from``. ``predecessor_from``
    is the struct made by ``close_intervals``.
    """
    pred = F.col(predecessor_from)
    first = pred.isNull() | pred["v"].isNull()
    return history.withColumn(
        effective_from,
        F.when(first, F.lit(floor).cast("timestamp")).otherwise(F.col(valid_from)),
    )


def _month(c: Column) -> Column:
    return month_bucket(c)


def point_in_time_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    at: str,
    start: str,
    end: str,
    how: str = "left",
    share_facts: bool = False,
) -> DataFrame:
    """Join each fact to the versions whose ``[start, end)`` holds ``at``.

    ``at``, ``start`` and ``end`` are all dates or all timestamps; a NULL
    ``end`` is open and a NULL ``start`` never matches. With ``how='left'``
    every fact is kept, with NULL dimension columns when nothing matches.
    Dimension columns must not share names with fact columns.

    The facts are read twice, once for the months they span. With
    ``share_facts``, for facts that end in a costly shuffle, both readings ask
    for the same rows and columns, so that Spark computes that shuffle once.
    """
    m = "_pit_month"
    # The months in which each key has facts bound how far versions are listed.
    last = F.max(F.struct(at, *[c for c in facts.columns if c != at]))[at] if share_facts else F.max(at)
    span = facts.groupBy(F.col(fact_key).alias("_pit_key")).agg(_month(F.min(at)).alias("_pit_lo"), _month(last).alias("_pit_hi"))
    d = dim.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(start) < F.col(end))))
    # A plain equality would filter NULL keys below the shuffle, in this reading only.
    same = d[dim_key].eqNullSafe(span["_pit_key"]) if share_facts else d[dim_key] == span["_pit_key"]
    d = d.join(span, same, "inner")
    lo = F.greatest(_month(F.col(start)), F.col("_pit_lo"))
    hi = F.least(F.coalesce(_month(F.col(end)), F.col("_pit_hi")), F.col("_pit_hi"))
    d = (
        d.where(lo <= hi)
        .withColumn(m, F.explode(F.sequence(lo, hi)))
        .drop("_pit_key", "_pit_lo", "_pit_hi")
        .withColumnRenamed(m, "_pit_dim_month")
    )
    f = facts.withColumn(m, _month(F.col(at)))
    cond = (
        (f[fact_key] == d[dim_key])
        & (f[m] == d["_pit_dim_month"])
        & (f[at] >= d[start])
        & (d[end].isNull() | (f[at] < d[end]))
    )
    return f.join(d, cond, how).drop(m, "_pit_dim_month")


def as_of(dim: DataFrame, at, valid_from: str, valid_to: str) -> DataFrame:
    """Versions whose ``[valid_from, valid_to)`` holds the instant ``at``."""
    at = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    return dim.where(
        (F.col(valid_from) <= at) & (F.col(valid_to).isNull() | (at < F.col(valid_to)))
    )


def latest_as_of(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    at: str,
    start: str,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Attach to each fact the dimension row with the latest ``start`` at or before ``at``.

    This is the as-of lookup for a dimension whose rows per key form
    contiguous half-open intervals ``[start, next start)``, as a type 2
    history does once its zero-length versions are left out. Rows with a NULL
    ``start`` never match; facts with a NULL ``at`` or key match nothing.

    Instead of comparing facts with versions, both are merged into one time
    line per key and the latest version is carried forward, so the work is
    linear in the rows of a key. The time line is cut into buckets (scanned
    in parallel) and the version in force at the start of each bucket comes
    from a small per-bucket summary. Dimension columns other than the key
    are added to the facts; they must not share names with fact columns.
    """
    from marketlake.operators.sequence import DEFAULT_BUCKET_SECONDS, time_bucket

    seconds = bucket_seconds or DEFAULT_BUCKET_SECONDS
    fact_cols = facts.columns
    dim_cols = [c for c in dim.columns if c != dim_key]
    fact_type = facts.select(F.struct(*fact_cols).alias("s")).schema["s"].dataType
    dim_type = dim.select(F.struct(*dim_cols).alias("s")).schema["s"].dataType

    # Facts without a time match nothing and skip the scan.
    timeless = facts.where(F.col(at).isNull()).select(
        *fact_cols, *[F.lit(None).cast(dim_type[c].dataType).alias(c) for c in dim_cols]
    )
    events = facts.where(F.col(at).isNotNull()).select(
        F.col(fact_key).alias("_k"),
        F.col(at).cast("timestamp").alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(*fact_cols).alias("_fact"),
        F.lit(None).cast(dim_type).alias("_ver"),
    ).unionByName(
        dim.where(F.col(start).isNotNull()).select(
            F.col(dim_key).alias("_k"),
            F.col(start).cast("timestamp").alias("_t"),
            F.lit(0).alias("_kind"),
            F.lit(None).cast(fact_type).alias("_fact"),
            F.struct(*dim_cols).alias("_ver"),
        )
    )
    events = events.withColumn("_b", time_bucket("_t", seconds)).repartition("_k", "_b")
    # A version starting at the fact's instant already holds it: versions sort first.
    w = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.col("_t").asc_nulls_first(), "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = events.withColumn("_cur", F.last("_ver", ignorenulls=True).over(w))

    edges = events.groupBy("_k", "_b").agg(
        F.max(F.when(F.col("_kind") == 0, F.struct("_t", "_ver")))["_ver"].alias("_last")
    )
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select("_k", "_b", F.last("_last", ignorenulls=True).over(before).alias("_carry"))

    hits = events.where(F.col("_kind") == 1).join(edges, ["_k", "_b"], "left")
    found = F.coalesce(F.col("_cur"), F.col("_carry"))
    timed = hits.select(
        *[F.col("_fact")[c].alias(c) for c in fact_cols],
        *[found[c].alias(c) for c in dim_cols],
    )
    return timed.unionByName(timeless)
