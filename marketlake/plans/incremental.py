"""Incremental maintenance of the models from newly loaded raw rows.

Plain Parquet has no MERGE, so a merge writes the table anew, as one complete
version that takes effect at once. What a merge saves is parsing: only the new
raw rows are read, and only the histories and facts they touch are worked out
again. Rows of other symbols are copied as they are.

The type 2 history cannot be merged from its versions alone: a late pull
inside a run can split it, and the pulls that extended the run are no longer
visible in the versions. So the distinct profile observations are kept as a
log next to the history, and the history of every ticker in a batch is
rebuilt from its log. All merges are idempotent: applying the same batch
again leaves every table unchanged, so a retried batch or a rerun after a
stop is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import latest_per_key, scd2
from marketlake.plans import models
from marketlake.plans.models import BAR, HISTORY_COLUMNS, TRACKED
from marketlake.sources.tables import VersionedTable, materialize


class ModelStore:
    """Stored models of one warehouse, under ``location``, kept by merges."""

    def __init__(self, spark: SparkSession, location: str):
        loc = location.rstrip("/")
        self.spark = spark
        self.prices = VersionedTable(spark, f"{loc}/daily_prices")
        self.observations = VersionedTable(spark, f"{loc}/profile_observations")
        self.history = VersionedTable(spark, f"{loc}/company_history")
        self.profiles = VersionedTable(spark, f"{loc}/latest_profiles")
        self.facts = VersionedTable(spark, f"{loc}/price_facts")

    # ------------------------------------------------------------ full builds

    def build(self, bronze_prices: DataFrame, bronze_overview: DataFrame) -> None:
        """Build every stored model from whole raw tables."""
        self.prices.create(models.daily_prices(bronze_prices))
        self.observations.create(_observation_log(bronze_overview))
        self.history.create(models.company_history(bronze_overview))
        self.profiles.create(models.latest_profiles(bronze_overview))
        self.facts.create(models.facts_from(self.prices.read(), models.add_effective(self.history.read())))

    # ------------------------------------------------------------------ merges

    def merge_prices(self, batch: DataFrame) -> DataFrame:
        """Upsert the newest bars of raw price rows ``batch``; return the symbols it has rows of."""
        if self.prices.exists():
            # The newest bars of the batch are found along with the merge, so bars are sorted just once.
            new = models.price_observations(batch).drop("ingested_at")
            both = self.prices.read().unionByName(new)
            self.prices.replace(latest_per_key(both, ["symbol", "price_date"], "ingested_at_ts", tiebreak=BAR))
        else:
            self.prices.create(models.daily_prices(batch))
        # All of them, changed or not: after a stop the facts may still lack what the prices have.
        return batch.select("symbol").distinct()

    def merge_profiles(self, batch: DataFrame) -> None:
        """Keep the newest valid profile per ticker given raw profile rows ``batch``."""
        new = models.latest_profiles(batch)
        if not self.profiles.exists():
            self.profiles.create(new)
            return
        both = self.profiles.read().unionByName(new)
        merged = latest_per_key(both, ["ticker"], "ingested_at_ts", tiebreak=[*TRACKED, "symbol", "ingested_at"])
        self.profiles.replace(merged)

    def merge_history(self, batch: DataFrame) -> DataFrame:
        """Fold raw profile rows ``batch`` into the history; return the tickers whose history is rebuilt.

        Late pulls may split or re-close stored versions: every ticker in the
        batch gets its history rebuilt from its whole observation log.
        """
        new = materialize(_observation_log(batch), "new-observations")
        tickers = new.select("ticker").distinct()
        if not self.observations.exists():
            self.observations.create(new)
            self.history.create(_history_of(new))
            return tickers
        self.observations.replace(self.observations.read().unionByName(new).distinct())
        rebuilt = _history_of(self.observations.read().join(tickers, "ticker", "left_semi"))
        if self.history.exists():
            self.history.replace(self.history.read().join(tickers, "ticker", "left_anti").unionByName(rebuilt))
        else:  # a first merge that stopped between its two tables
            self.history.create(rebuilt)
        return tickers

    def refresh_facts(self, symbols: DataFrame) -> None:
        """Recompute the fact rows of ``symbols`` from the stored prices and history."""
        prices, history = self.prices.read(), self.history.read()
        if not self.facts.exists():
            self.facts.create(models.facts_from(prices, models.add_effective(history)))
            return
        symbols = symbols.select(F.col(symbols.columns[0]).alias("symbol")).distinct()
        own = history.join(symbols.select(F.col("symbol").alias("ticker")), "ticker", "left_semi")
        fresh = models.facts_from(prices.join(symbols, "symbol", "left_semi"), models.add_effective(own))
        self.facts.replace(self.facts.read().join(symbols, "symbol", "left_anti").unionByName(fresh))

    def apply(self, bronze_prices: DataFrame | None, bronze_overview: DataFrame | None) -> None:
        """Merge newly loaded raw rows of both tables and refresh the facts they touch."""
        touched = []
        if bronze_prices is not None:
            touched.append(self.merge_prices(bronze_prices))
        if bronze_overview is not None:
            self.merge_profiles(bronze_overview)
            touched.append(self.merge_history(bronze_overview).select(F.col("ticker").alias("symbol")))
        if touched:
            symbols = touched[0]
            for t in touched[1:]:
                symbols = symbols.unionByName(t)
            self.refresh_facts(materialize(symbols.distinct(), "touched"))


def _observation_log(bronze_overview: DataFrame) -> DataFrame:
    """Distinct (ticker, pull time, tracked attributes) of valid profile pulls."""
    obs = models.profile_observations(bronze_overview)
    return obs.select("ticker", "pulled_at", *TRACKED).distinct()


def _history_of(log: DataFrame) -> DataFrame:
    hist = scd2(log, ["ticker"], "pulled_at", TRACKED, "dbt_valid_from", "dbt_valid_to", "is_current")
    return hist.select(*HISTORY_COLUMNS)
