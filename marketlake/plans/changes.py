"""What changed in the price facts between two builds.

Downstream copies of the facts take over the changed rows alone instead of
loading the whole table again. Facts are never removed, because a later build
reads all that an earlier one read, so new and differing rows are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.sequence import changed
from marketlake.plans.models import FACT_COLUMNS
from marketlake.sources.tables import VersionedTable

KEY = ["symbol", "price_date"]
VALUES = [c for c in FACT_COLUMNS if c not in KEY]


def _same_key(other: DataFrame) -> Column:
    return F.col("symbol").eqNullSafe(other["_symbol"]) & F.col("price_date").eqNullSafe(other["_date"])


def _keys(facts: DataFrame) -> list[Column]:
    return [facts["symbol"].alias("_symbol"), facts["price_date"].alias("_date")]


def fact_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows of ``later`` that ``earlier`` lacks (``inserted``) or holds with other values (``updated``)."""
    before = earlier.select(*_keys(earlier), F.struct(*VALUES).alias("_before"))
    change = F.when(F.col("_before").isNull(), "inserted").when(changed(F.struct(*VALUES), F.col("_before"), VALUES), "updated")
    return later.join(before, _same_key(before), "left").select(*KEY, change.alias("change"), *VALUES).where("change IS NOT NULL")


def apply_changes(copy: VersionedTable, changes: DataFrame) -> None:
    """Put changed facts into a stored copy, in place of those with the same key.

    Doing so again changes nothing.
    """
    keys = changes.select(*_keys(changes))
    kept = copy.read().join(keys, _same_key(keys), "left_anti")
    copy.replace(kept.unionByName(changes.drop("change")))
