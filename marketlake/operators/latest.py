"""Keep the newest whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the row with the greatest ``ts``, NULL losing to any time.

    The newest row wins whole, NULL fields included. Rows tied on ``ts`` are
    ordered by the ``tiebreak`` columns, greatest first, so the choice is
    repeatable.

    Spark plans ``row_number() == 1`` as a window group limit that keeps one
    row per key in every map task before the shuffle, so a key that holds a
    large share of the rows does not reach the reducer in full.
    """
    order = [F.col(ts).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
