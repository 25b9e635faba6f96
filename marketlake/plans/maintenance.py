"""Upkeep of the raw data: archiving, taking back a source, restoring landing files, setting broken rows aside.

None of these edits rows. Rows are archived, removed or quarantined whole, and
the models are then built by their usual rules from what is left.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import (
    is_date_text,
    is_integer_text,
    is_json,
    is_number_text,
    object_entries,
    pull_time,
    read_fields,
)
from marketlake.plans import build, checks
from marketlake.plans.models import BAR_FIELDS, CAP_KEY, SERIES_KEY, VOLUME_FIELD, series_bars
from marketlake.plans.refresh import Warehouse, stored_step
from marketlake.sources.bronze import RawStore
from marketlake.sources.landing import landing_files_of, read_landing, write_landing
from marketlake.sources.tables import materialize, publish

PRICES, OVERVIEW = "time_series_daily", "overview"


def _dates() -> Column:
    """The trading dates that a raw price row carries; NULL without a series."""
    return F.transform(F.map_keys(object_entries("raw_json", SERIES_KEY)), lambda key: F.when(is_date_text(key), F.to_date(key)))


# ------------------------------------------------------------------- archiving


def superseded_pulls(prices: DataFrame) -> DataFrame:
    """For each price pull, how many of its bars no newer pull has replaced.

    A pull is the rows of one symbol and pull time that carry bars. Returns
    ``symbol, pulled_at, raw_rows, bars, live_bars, archived``; a pull can be
    archived when none of its bars is live.
    """
    rows = prices.select("symbol", pull_time("ingested_at").alias("pulled_at"), F.posexplode(_dates()).alias("at", "date"))
    rows = materialize(rows, "pull-dates")
    pulls = rows.groupBy("symbol", "pulled_at").agg(
        F.count_if(F.col("at") == 0).alias("raw_rows"), F.count_distinct("date").alias("bars")
    )
    # The newest pull of a date holds its live bar, so counting these needs no join with the bars.
    newest = rows.groupBy("symbol", "date").agg(F.max("pulled_at").alias("newest"))
    live = newest.groupBy(F.col("symbol").alias("_symbol"), "newest").agg(F.count(F.lit(1)).alias("live"))
    same = (F.col("symbol") == F.col("_symbol")) & F.col("pulled_at").eqNullSafe(F.col("newest"))
    live_bars = F.coalesce("live", F.lit(0))
    return pulls.join(live, same, "left").select(
        "symbol", "pulled_at", "raw_rows", "bars", live_bars.alias("live_bars"), (live_bars == 0).alias("archived")
    )


def archive_superseded_pulls(store: RawStore) -> DataFrame:
    """Move the rows of superseded pulls from the raw price table to its archive; report all pulls.

    The daily prices built from the remaining rows stay the same. A second run
    finds nothing to move.
    """
    report = materialize(superseded_pulls(store.read(PRICES)), "superseded")
    gone = report.where("archived").select(F.col("symbol").alias("_symbol"), F.col("pulled_at").alias("_at"))
    if gone.isEmpty():
        return report
    rows = store.read(PRICES, lineage=True)
    same = (F.col("symbol") == F.col("_symbol")) & pull_time("ingested_at").eqNullSafe(F.col("_at"))
    has_bars = F.coalesce(F.size(_dates()) > 0, F.lit(False))
    marked = rows.join(gone.withColumn("_gone", F.lit(True)), same, "left").withColumn("_gone", F.col("_gone").isNotNull() & has_bars)
    store.move(PRICES, marked.where("_gone").select(*rows.columns), marked.where("NOT _gone").select(*rows.columns))
    return report


# ---------------------------------------------------------- taking back a source


def changed_by_removal(prices: DataFrame, source: str) -> DataFrame:
    """Keys of the daily prices whose newest pull changes when a source is removed."""
    bars = prices.select(
        "symbol",
        pull_time("ingested_at").alias("pulled_at"),
        F.col("source").eqNullSafe(F.lit(source)).alias("removed"),
        F.explode(_dates()).alias("price_date"),
    )
    kept = F.when(~F.col("removed"), F.col("pulled_at"))
    keys = bars.groupBy("symbol", "price_date").agg(
        F.max("pulled_at").alias("old_pulled_at"), F.max(kept).alias("new_pulled_at"), F.count_if(~F.col("removed")).alias("left")
    )
    change = F.when(F.col("left") == 0, "removed").when(~F.col("old_pulled_at").eqNullSafe(F.col("new_pulled_at")), "replaced")
    keys = keys.select("symbol", "price_date", change.alias("change"), "old_pulled_at", "new_pulled_at")
    return keys.where(F.col("change").isNotNull())


def retract_source(warehouse: Warehouse, source: str, run_id: str) -> DataFrame:
    """Remove all rows of ``source`` from both raw tables and build the models anew.

    Returns the daily prices that this changes. A run that stopped can be
    started again under the same ``run_id`` and ends in the same result.
    """
    spark, store = warehouse.spark, warehouse.raw
    changes = stored_step(spark, warehouse.journal(run_id), "changes", lambda: changed_by_removal(store.read(PRICES), source))
    for dataset in (OVERVIEW, PRICES):
        rows, own = store.read(dataset, lineage=True), F.col("source").eqNullSafe(F.lit(source))
        if not rows.where(own).isEmpty():
            store.replace(dataset, rows.where(~own), f"without-{run_id}")
    build.write_models(spark, store.read(PRICES), store.read(OVERVIEW), warehouse.models_location, database=warehouse.database)
    return changes


# ------------------------------------------------------- a lost landing area


def restore_landing(tagged: DataFrame, landing_root: str, unrestored: str, restored: str | None = None) -> int:
    """Write one landing file per distinct raw row of ``tagged`` into an empty landing area.

    ``tagged`` holds raw rows with their ``table_name``. Those whose payload is
    not valid JSON have no landing file that could be loaded; they are written
    as a table to ``unrestored``. Returns the number of files; with ``restored``,
    they are also listed there, as ``write_landing`` returns them.
    """
    if not read_landing(tagged.sparkSession, landing_root).isEmpty():
        raise FileExistsError(f"the landing area {landing_root} is not empty")
    valid = F.coalesce(is_json("raw_json"), F.lit(False))
    tagged.where(~valid).distinct().write.parquet(unrestored)
    files = write_landing(landing_files_of(tagged.where(valid)), landing_root)
    if restored is None:
        return files.count()
    files.write.parquet(restored)
    return tagged.sparkSession.read.parquet(restored).count()


# ------------------------------------------------------------------ quarantine


def _bad_profile() -> Column:
    """Whether a profile row holds a market cap that the models can't take."""
    profile = F.array(read_fields("raw_json", "Symbol", CAP_KEY))
    return F.exists(profile, lambda p: p["Symbol"].isNotNull() & p[CAP_KEY].isNotNull() & ~is_integer_text(p[CAP_KEY]))


def _bad_series() -> Column:
    """Whether a price row holds a date, price or volume that the models can't take."""

    def bad(bar: Column) -> Column:
        tests = [~is_date_text(bar["key"])]
        tests += [bar["value"][key].isNotNull() & ~is_number_text(bar["value"][key]) for _, key in BAR_FIELDS]
        tests += [bar["value"][VOLUME_FIELD[1]].isNotNull() & ~is_integer_text(bar["value"][VOLUME_FIELD[1]])]
        return functools.reduce(Column.__or__, [F.coalesce(test, F.lit(False)) for test in tests])

    return F.exists(F.map_entries(series_bars("raw_json")), bad)


def broken_reason(bad_value: Column) -> Column:
    """Why the models can't take a raw row: ``invalid_json``, ``bad_value``, or NULL if they can."""
    return F.when(F.col("raw_json").isNotNull() & ~is_json("raw_json"), "invalid_json").when(F.coalesce(bad_value, F.lit(False)), "bad_value")


def quarantined_build(
    spark: SparkSession, prices: DataFrame, overview: DataFrame, location: str, database: str = build.DEFAULT_DATABASE
) -> DataFrame:
    """Build the four models without the raw rows that would make them fail.

    Broken rows are written whole, with their ``reason``, to the tables
    ``quarantine_overview`` and ``quarantine_time_series_daily``; the raw tables
    stay as they are. Reports, for each raw table, how many rows were set aside
    and kept, and how many rows its model has.
    """
    build.tables.ensure_namespace(spark, database, f"{location}/{database}.db")
    kept, report = {}, []
    for dataset, rows, bad in ((OVERVIEW, overview, _bad_profile()), (PRICES, prices, _bad_series())):
        marked, seen = rows.withColumn("reason", broken_reason(bad)), Observation()
        reasons = [F.count_if(F.col("reason") == reason).alias(reason) for reason in ("invalid_json", "bad_value")]
        # The rows are counted in the same pass that finds the broken ones.
        counted = marked.observe(seen, F.count(F.lit(1)).alias("rows_in"), *reasons)
        publish(spark, counted.where("reason IS NOT NULL"), database, f"quarantine_{dataset}", f"{location}/tables")
        kept[dataset] = marked.where("reason IS NULL").drop("reason")
        report.append([dataset, *(seen.get[name] for name in ("rows_in", "invalid_json", "bad_value"))])
    stored = build.write_models(spark, kept[PRICES], kept[OVERVIEW], location, database=database)
    rows = [
        (dataset, rows_in, invalid, bad, rows_in - invalid - bad, stored[model].count())
        for (dataset, rows_in, invalid, bad), model in zip(report, (checks.STG_OVERVIEW, checks.STG_DAILY_PRICES))
    ]
    schema = "table_name string, rows_in bigint, invalid_json bigint, bad_value bigint, rows_kept bigint, model_rows bigint"
    return spark.createDataFrame(rows, schema)
