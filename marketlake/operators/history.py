"""Type 2 history (slowly changing dimension) from repeated snapshots.

Each observation carries a key, an observation time and the tracked
attributes. Per key, in time order with NULL times first, an observation
whose attributes differ null-safely from the previous one starts a new run;
the first observation always starts one. Each run becomes one version whose
validity starts at its earliest observation and ends where the next version
starts (half-open); the last version of a key is current.

Rows that share a time are ordered by their attributes (NULLs first), so that
the result is repeatable; rows without a time come first, ordered by a hash of
their attributes and then the attributes. A return to an earlier state (A, B, A) is a new
version, not a reopening of the old one.

All ordered steps run per (key, time bucket) and are stitched at bucket edges
(see ``marketlake.operators.sequence``), so a key with a large share of the
observations is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.sequence import (
    DEFAULT_BUCKET_SECONDS,
    _join_null_safe,
    changed,
    null_rank,
    time_bucket,
    with_neighbors,
)

NULL_RANK = "_null_rank"


def neighbors_in_time(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    value: str,
    prev: str | None = "_prev",
    next: str | None = "_next",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Previous and next ``value`` per key in time order (see ``with_neighbors``).

    The order is ``ts`` (NULLs first, spread by ``null_rank`` of ``tiebreak``),
    then ``tiebreak``: the order every step of the type 2 history uses.
    """
    x = df.withColumn(NULL_RANK, null_rank(ts, tiebreak))
    out = with_neighbors(
        x,
        keys,
        [ts, NULL_RANK, *tiebreak],
        value,
        time_bucket(ts, bucket_seconds, F.col(NULL_RANK)),
        prev=prev,
        next=next,
    )
    return out.drop(NULL_RANK)


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tracked: Sequence[str],
    run: str = "_run",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Number the runs of unchanged ``tracked`` values per key, in time order.

    Adds ``run``, increasing by one at every change, so that rows of one run
    share a number and a later return to an earlier state gets a new one.
    """
    b = "_bucket"
    attrs = F.struct(*[F.col(c) for c in tracked])
    order = [F.col(ts).asc_nulls_first(), F.col(NULL_RANK)] + [F.col(c).asc_nulls_first() for c in tracked]
    w = Window.partitionBy(*keys, b).orderBy(*order)
    # A range frame gives identical rows the same count whatever order they
    # come in; only one of them can carry the change.
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    # One shuffle by (key, bucket) feeds both the scan and its edge summary,
    # so Spark reuses it instead of computing the input twice.
    x = (
        df.withColumn(NULL_RANK, null_rank(ts, tracked))
        .withColumn(b, time_bucket(ts, bucket_seconds, F.col(NULL_RANK)))
        .repartition(*keys, b)
        .withColumn("_prev_attrs", F.lag(attrs).over(w))
        .withColumn(
            "_change",
            F.when(F.col("_prev_attrs").isNull(), F.lit(0)).otherwise(
                changed(F.col("_prev_attrs"), attrs, tracked).cast("int")
            ),
        )
        .withColumn("_changes_so_far", F.sum("_change").over(upto))
    )

    # Per bucket: its first and last state and the changes inside it.
    ranked = F.struct(F.col(ts), F.col(NULL_RANK), *[F.col(c) for c in tracked])
    edges = x.groupBy(*keys, b).agg(
        F.min(ranked).alias("_first"),
        F.max(ranked).alias("_last"),
        F.sum("_change").alias("_inner"),
    )
    w2 = Window.partitionBy(*keys).orderBy(b)
    edges = (
        edges.withColumn("_prev_last", F.lag("_last").over(w2))
        .withColumn(
            "_opens",
            F.when(F.col("_prev_last").isNull(), F.lit(1)).otherwise(
                changed(F.col("_prev_last"), F.col("_first"), tracked).cast("int")
            ),
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_opens") + F.col("_inner")).over(
                    w2.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*keys, b, "_opens", "_offset")
    )
    out = _join_null_safe(x, edges, [*keys, b])
    return out.withColumn(
        run, (F.col("_offset") + F.col("_opens") + F.col("_changes_so_far")).cast("long")
    ).drop(b, NULL_RANK, "_prev_attrs", "_change", "_changes_so_far", "_opens", "_offset")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tracked: Sequence[str],
    run: str = "_run",
    valid_from: str = "valid_from",
) -> DataFrame:
    """One row per run: its attributes and its earliest observation time."""
    return (
        df.groupBy(*keys, run, *tracked)
        .agg(F.min(ts).alias(valid_from))
        .drop(run)
    )


def close_intervals(
    versions: DataFrame,
    keys: Sequence[str],
    valid_from: str,
    tiebreak: Sequence[str],
    valid_to: str = "valid_to",
    current: str | None = "is_current",
    predecessor_from: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """End each version where the next version of its key starts.

    The next version is the next in ``valid_from`` order (NULLs first, ties by
    ``tiebreak``; see ``neighbors_in_time``). The last version gets a NULL end and, when ``current`` is
    given, is flagged current. With ``predecessor_from``, also adds the
    previous version's ``valid_from`` as a one-field struct (``v``), NULL when
    there is no previous version.
    """
    x = neighbors_in_time(
        versions,
        keys,
        valid_from,
        tiebreak,
        valid_from,
        prev="_prev" if predecessor_from else None,
        next="_next",
        bucket_seconds=bucket_seconds,
    )
    x = x.withColumn(valid_to, F.col("_next")["v"]).drop("_next")
    if current:
        x = x.withColumn(current, F.col(valid_to).isNull())
    if predecessor_from:
        x = x.withColumnRenamed("_prev", predecessor_from)
    return x


def scd2(
    observations: DataFrame,
    keys: Sequence[str],
    ts: str,
    tracked: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    current: str = "is_current",
    predecessor_from: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Type 2 history of ``tracked`` per key from timed observations.

    Returns ``keys``, ``tracked``, ``valid_from``, ``valid_to`` and
    ``current`` (plus ``predecessor_from`` when asked for).
    """
    obs = observations.select(*keys, ts, *tracked)
    runs = number_runs(obs, keys, ts, tracked, bucket_seconds=bucket_seconds)
    versions = collapse_runs(runs, keys, ts, tracked, valid_from=valid_from)
    out = close_intervals(
        versions,
        keys,
        valid_from,
        tracked,
        valid_to=valid_to,
        current=current,
        predecessor_from=predecessor_from,
        bucket_seconds=bucket_seconds,
    )
    cols = [*keys, *tracked, valid_from, valid_to, current]
    if predecessor_from:
        cols.append(predecessor_from)
    return out.select(*cols)
