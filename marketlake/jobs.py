"""Jobs over a folder of raw tables.

Each job takes a Spark session and the folder holding the raw tables
(``bronze_overview``, ``bronze_time_series_daily``, ``api_responses`` and
``landing_files``, each stored as ``<name>.parquet``) and returns a
DataFrame. They are the entry points a scheduler or notebook calls; the
DataFrame work lives in ``marketlake.plans`` and ``marketlake.sources``.

Jobs that write (landing files, raw tables, models) write under a new folder
in the cluster's shared checkpoint folder unless given a ``location``.

Defaults of time parameters fall inside the span of the sample data (pulls
from 2023-01-02 to 2024-12-31), so that reports over it are meaningful; pass
your own for other data.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.quality import run_checks
from marketlake.plans import audits, build, changes, checks, maintenance, models, reports
from marketlake.session import new_workspace, prepare
from marketlake.sources import landing, raw
from marketlake.sources.bronze import RawStore, load_landing
from marketlake.sources.tables import VersionedTable

# Default "as of" instant of freshness reports: two days after the last pull.
FRESHNESS_AS_OF = "2025-01-02 00:00:00"
# Default instant for point-in-time snapshots: the end of the first half of 2024.
SNAPSHOT_AT = "2024-06-30 23:59:59"


def _raw(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return raw.bronze_prices(spark, root), raw.bronze_overview(spark, root)


# ------------------------------------------------------------------ models


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid company profile per ticker."""
    return models.latest_profiles(raw.bronze_overview(spark, root))


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Newest typed bar per symbol and trading date."""
    return models.daily_prices(raw.bronze_prices(spark, root))


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of company profiles."""
    return models.company_history(raw.bronze_overview(spark, root))


def price_facts(spark: SparkSession, root: str) -> DataFrame:
    """Each bar with the company profile valid on its date."""
    prices, overview = _raw(spark, root)
    return models.price_facts(prices, overview)


def profile_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every valid profile pull, typed, before deduplication."""
    return models.profile_observations(raw.bronze_overview(spark, root))


def price_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every bar of every price pull, typed, before keeping the newest."""
    return models.price_observations(raw.bronze_prices(spark, root))


def effective_history(spark: SparkSession, root: str) -> DataFrame:
    """Company history with the effective start used to match prices."""
    return models.effective_history(raw.bronze_overview(spark, root))


def price_facts_as_built_at(spark: SparkSession, root: str, at: str = SNAPSHOT_AT) -> DataFrame:
    """The fact table as a build at instant ``at`` would have made it.

    Only raw rows whose pull time is known and at or before ``at`` count.
    """
    prices, overview = _raw(spark, root)
    cut = F.lit(at).cast("timestamp")

    def known_by(df):
        from marketlake.functions import pull_time

        return df.where(pull_time("ingested_at") <= cut)

    return models.price_facts(known_by(prices), known_by(overview))


# ------------------------------------------------------------ the warehouse


def quality_report(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Run the 20 declared assertions over the four models.

    Models are written once under ``location`` and checked there; nothing is
    withheld (see ``warehouse_build`` for the build that withholds).
    """
    return _checked(spark, root, location, [(name, checks.SUITE[name]) for name in checks.MODEL_NAMES])


def _checked(spark: SparkSession, root: str, location: str | None, suite: list) -> DataFrame:
    """Write the models that ``suite`` names once, and run its rules on them as stored."""
    prices, overview = _raw(spark, root)
    stored = build.write_models(spark, prices, overview, location or new_workspace(spark, "quality"), [name for name, _ in suite])
    return functools.reduce(DataFrame.unionByName, [run_checks(stored[name], name, rules) for name, rules in suite])


def warehouse_build(
    spark: SparkSession, root: str, location: str | None = None, database: str = build.DEFAULT_DATABASE
) -> DataFrame:
    """Build, write and check the four models; withhold facts on input errors."""
    prices, overview = _raw(spark, root)
    location = location or new_workspace(spark, "warehouse")
    return build.build_warehouse(spark, prices, overview, location, database)


def quarantined_build(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Build the four models without the raw rows that would make them fail; report what was kept."""
    prices, overview = _raw(spark, root)
    return maintenance.quarantined_build(spark, prices, overview, location or new_workspace(spark, "quarantine"))


def model_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the raw tables and models as SQL views; report their row counts.

    The models are written once, so that neither the report nor later queries build them again.
    """
    prices, overview = _raw(spark, root)
    stored = build.write_models(spark, prices, overview, new_workspace(spark, "views"))
    return build.publish_views(spark, {"overview": overview, "time_series_daily": prices} | stored)


def source_freshness(spark: SparkSession, root: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Grade the age of each raw table's newest load against ``as_of``."""
    prices, overview = _raw(spark, root)
    return audits.source_freshness(overview, prices, as_of)


def freshness_by_symbol(spark: SparkSession, root: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Freshness grade per raw table and symbol."""
    prices, overview = _raw(spark, root)
    return audits.freshness_by_symbol(overview, prices, as_of)


# --------------------------------------------------------------- ingestion


def ingest_responses(
    spark: SparkSession, root: str, landing_root: str | None = None, source: str = "market_api"
) -> DataFrame:
    """Triage every API response and land the accepted ones as envelopes.

    Writes one JSON file per landing path under ``landing_root`` and returns
    each response's outcome, message and landing path.
    """
    prepare(spark)
    triaged = landing.triage_responses(raw.api_responses(spark, root))
    landing_root = landing_root or new_workspace(spark, "landing")
    files = landing.landing_files_from(triaged, source)
    landing.write_landing(files, landing_root).agg(F.count(F.lit(1))).collect()
    return landing.with_landing_paths(triaged).select(
        "request_id", "function", "symbol", "fetched_at", "http_status", "outcome", "message", "landed_path"
    )


def response_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of API responses by function and triage outcome."""
    prepare(spark)
    triaged = landing.triage_responses(raw.api_responses(spark, root))
    return triaged.groupBy(F.to_date("fetched_at").alias("fetch_date"), "function", "outcome").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("symbol").alias("symbols")
    )


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landing file as loadable or not, and why."""
    files = landing.classify_paths(raw.landing_files(spark, root))
    return files.select("path", "folder", "reason", "loadable")


def landing_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Read and validate every eligible landing file with the envelope schema."""
    return landing.read_envelopes(raw.landing_files(spark, root))


def load_bronze_replace(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Replace both raw tables with the eligible landing files; report rows loaded."""
    prepare(spark)
    store = RawStore(spark, location or new_workspace(spark, "bronze"))
    return load_landing(spark, raw.landing_files(spark, root), store, "overwrite")


# ------------------------------------------------------------------ audits


def stamp_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.stamp_parse_audit(overview, prices)


def notice_audit(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.notice_audit(overview, prices)


def load_day_summary(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.load_day_summary(overview, prices)


def approx_symbols_per_load_day(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.approx_symbols_per_load_day(overview, prices)


def approx_heavy_symbols(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.approx_heavy_symbols(overview, prices)


def bronze_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.bronze_duplicate_audit(overview, prices)


def latest_pull_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.latest_pull_per_symbol(overview, prices)


def payload_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.payload_parse_failures(overview, prices)


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.cast_failures(overview, prices)


def symbol_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.symbol_mismatch_audit(raw.bronze_overview(spark, root))


def pull_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.pull_summary(raw.bronze_prices(spark, root))


def exchange_history(spark: SparkSession, root: str) -> DataFrame:
    return audits.exchange_history(raw.bronze_overview(spark, root))


def profile_change_log(spark: SparkSession, root: str) -> DataFrame:
    return audits.profile_change_log(company_history(spark, root))


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    return audits.current_profiles(company_history(spark, root))


def dimension_as_of(spark: SparkSession, root: str, at: str = SNAPSHOT_AT) -> DataFrame:
    return audits.dimension_as_of(company_history(spark, root), at)


def market_cap_ranking_as_of(spark: SparkSession, root: str, at: str = SNAPSHOT_AT) -> DataFrame:
    return audits.market_cap_ranking_as_of(company_history(spark, root), at)


def profile_consistency(spark: SparkSession, root: str) -> DataFrame:
    overview = raw.bronze_overview(spark, root)
    return audits.profile_consistency(
        models.latest_profiles(overview), audits.current_profiles(models.company_history(overview))
    )


def history_integrity(spark: SparkSession, root: str) -> DataFrame:
    return audits.history_integrity(company_history(spark, root))


def daily_market_cap(spark: SparkSession, root: str) -> DataFrame:
    return audits.daily_market_cap(profile_observations(spark, root))


def restated_bars(spark: SparkSession, root: str) -> DataFrame:
    return audits.restated_bars(price_observations(spark, root))


def _matched_facts(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.matched_facts(models.daily_prices(prices), models.effective_history(overview))


def _tickers(overview: DataFrame) -> DataFrame:
    """Tickers that have a profile history: those of the valid profile pulls."""
    return models.profile_observations(overview).select("ticker").distinct()


def unmatched_prices(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    facts = audits.matched_facts(models.daily_prices(prices), models.effective_history(overview))
    return audits.unmatched_prices(facts, _tickers(overview))


def fact_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return audits.fact_key_duplicates(price_facts(spark, root))


def lookahead_facts(spark: SparkSession, root: str) -> DataFrame:
    return audits.lookahead_facts(_matched_facts(spark, root))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    daily = models.daily_prices(prices)
    facts = audits.matched_facts(daily, models.effective_history(overview))
    return audits.symbol_coverage(daily, models.price_observations(prices), _tickers(overview), facts)


def pull_profile_as_of(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.pull_profile_as_of(prices, models.company_history(overview))


def sector_month_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.sector_month_summary(price_facts(spark, root))


def null_field_rows(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    return audits.null_field_rows(models.latest_profiles(overview), models.daily_prices(prices))


def out_of_range_values(spark: SparkSession, root: str) -> DataFrame:
    prices, overview = _raw(spark, root)
    effective = models.effective_history(overview)
    facts = models.facts_from(models.daily_prices(prices), effective)
    return audits.out_of_range_values(effective.select(*models.HISTORY_COLUMNS), facts)


def exchange_violations(spark: SparkSession, root: str) -> DataFrame:
    return audits.exchange_violations(latest_profiles(spark, root))


# ----------------------------------------------------------------- reports


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing inside each symbol's daily prices."""
    return reports.price_gaps(daily_prices(spark, root))


def refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Requests to repeat, because their newest response was rejected or empty."""
    prepare(spark)
    return reports.refetch_queue(raw.api_responses(spark, root))


def payload_schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field the provider has sent, with its type and when it was seen."""
    prices, overview = _raw(spark, root)
    return reports.payload_schema_inventory(audits.both_tables(overview, prices))


def profile_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each profile field was missing, by load day."""
    return reports.profile_field_coverage(raw.bronze_overview(spark, root))


def restated_bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct bar of a symbol and date, with the pull that first carried it."""
    return reports.restated_bar_history(price_observations(spark, root))


def symbol_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """When each symbol began and stopped trading, and the pulls that show it."""
    return reports.symbol_lifecycle(raw.bronze_prices(spark, root))


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly bars per symbol."""
    return reports.period_bars(daily_prices(spark, root))


def sector_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily growth of each sector, weighted by the market caps known before the day."""
    prices, overview = _raw(spark, root)
    return reports.sector_index(models.daily_prices(prices), models.profile_observations(overview))


def fetch_schedule(spark: SparkSession, root: str, start: str = FRESHNESS_AS_OF, per_day: int = 25, pause: int = 13) -> DataFrame:
    """The next API requests for all symbols within the daily quota, the oldest data first."""
    prices, overview = _raw(spark, root)
    return reports.fetch_schedule(audits.both_tables(overview, prices), start, per_day, pause)


def symbol_risk(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, market dependence and deepest fall of each symbol."""
    return reports.symbol_risk(daily_prices(spark, root))


def portfolio_backtest(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """Monthly value of a portfolio of the largest companies, chosen by what was known at the time."""
    prices, overview = _raw(spark, root)
    return reports.portfolio_backtest(models.daily_prices(prices), models.profile_observations(overview), size)


# ------------------------------------------------------------ copies and repair


def publish_fact_changes(
    spark: SparkSession, root: str, earlier: str = SNAPSHOT_AT, later: str = "2024-09-30 23:59:59", location: str | None = None
) -> DataFrame:
    """Write what changed in the facts between two builds, and bring a copy of the earlier one up to date.

    The copy is kept in ``price_facts`` and the changes in ``fact_changes``, both under ``location``.
    """
    location = location or new_workspace(spark, "fact-changes")
    copy, published = (VersionedTable(spark, f"{location}/{name}") for name in ("price_facts", "fact_changes"))
    copy.create(price_facts_as_built_at(spark, root, earlier))
    published.create(changes.fact_changes(copy.read(), price_facts_as_built_at(spark, root, later)))
    changes.apply_changes(copy, published.read())
    return published.read()


def restore_landing_area(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write a lost landing area anew from the raw tables; return the raw rows that a load makes from it.

    The area is ``landing`` under ``location``. Raw rows whose payload is not
    valid JSON can't be restored and are listed in ``unrestored`` there, the
    files written in ``restored``.
    """
    prices, overview = _raw(spark, root)
    location = location or new_workspace(spark, "restore")
    area, listed = f"{location}/landing", f"{location}/restored"
    maintenance.restore_landing(audits.both_tables(overview, prices), area, f"{location}/unrestored", listed)
    store = RawStore(spark, f"{location}/raw")
    load_landing(spark, landing.read_landing(spark, area, spark.read.parquet(listed)), store, "overwrite")
    return audits.both_tables(*(store.read(name) for name in landing.DATASETS)).select("table_name", *raw.BRONZE_COLUMNS)


# --------------------------------------------------------- building blocks
#
# The steps inside the models, each shown over the raw tables, to inspect or
# debug how a model came to its rows.


def response_triage(spark: SparkSession, root: str) -> DataFrame:
    """Every API response with its triage outcome and message (nothing is written)."""
    prepare(spark)
    triaged = landing.triage_responses(raw.api_responses(spark, root))
    return triaged.select("request_id", "function", "symbol", "fetched_at", "http_status", "outcome", "message")


def landing_labels(spark: SparkSession, root: str) -> DataFrame:
    """For each accepted response: its compact UTC stamp, dataset folder and file label."""
    from marketlake.functions import format_compact

    prepare(spark)
    triaged = landing.triage_responses(raw.api_responses(spark, root)).where(F.col("outcome") == "accepted")
    stamp = format_compact("fetched_at")
    return triaged.select(
        "request_id",
        stamp.alias("stamp"),
        F.lower("function").alias("dataset"),
        F.concat_ws("_", F.col("symbol"), stamp).alias("label"),
    )


def envelope_wrap(spark: SparkSession, root: str) -> DataFrame:
    """The landing envelope of each landing path of accepted responses, as ``(path, content)``."""
    prepare(spark)
    return landing.landing_files_from(landing.triage_responses(raw.api_responses(spark, root)))


def landing_write(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Write the envelopes of accepted responses as files; report ``(path, bytes)`` written."""
    prepare(spark)
    files = landing.landing_files_from(landing.triage_responses(raw.api_responses(spark, root)))
    target = landing_root or new_workspace(spark, "landing")
    written = landing.write_landing(files, target).checkpoint(eager=True)
    return written


def bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw row each eligible landing file becomes, with its dataset and path."""
    return landing.envelope_rows(landing.read_envelopes(raw.landing_files(spark, root)))


def valid_payload_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw profile rows whose payload has a non-NULL ``Symbol`` (the rows the profile models use)."""
    from marketlake.functions import read_fields

    overview = raw.bronze_overview(spark, root)
    return overview.where(read_fields("raw_json", "Symbol")["Symbol"].isNotNull())


def unnest_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per date key of each price pull's daily series, with the bar as JSON text."""
    from marketlake.functions import object_entries, require_json

    prices = raw.bronze_prices(spark, root)
    return prices.select(
        "symbol",
        "ingested_at",
        F.explode(object_entries(require_json("raw_json"), models.SERIES_KEY)).alias("date_key", "bar_json"),
    )


def series_keys(spark: SparkSession, root: str) -> DataFrame:
    """The first-level keys of each price pull's daily series, in payload order."""
    from marketlake.functions import is_json

    prices = raw.bronze_prices(spark, root)
    # Unlike a variant, this keeps the keys in the order of the text.
    keys = F.json_object_keys(F.get_json_object(F.when(is_json("raw_json"), F.col("raw_json")), f"$['{models.SERIES_KEY}']"))
    return prices.select("symbol", "ingested_at", keys.alias("date_keys")).where(F.col("date_keys").isNotNull())


def _profile_steps(spark: SparkSession, root: str) -> DataFrame:
    from marketlake.operators import number_runs
    from marketlake.operators.history import neighbors_in_time

    obs = models.profile_observations(raw.bronze_overview(spark, root)).select("ticker", "pulled_at", *models.TRACKED)
    with_prev = neighbors_in_time(
        obs.withColumn("_attrs", F.struct(*models.TRACKED)),
        ["ticker"],
        "pulled_at",
        models.TRACKED,
        "_attrs",
        prev="_prev",
        next=None,
    )
    return with_prev, number_runs(obs, ["ticker"], "pulled_at", models.TRACKED, run="version_id")


def previous_state(spark: SparkSession, root: str) -> DataFrame:
    """Each valid profile pull with the previous pull's tracked attributes (NULL for a first pull)."""
    with_prev, _ = _profile_steps(spark, root)
    prev = F.col("_prev")["v"]
    return with_prev.select(
        "ticker", "pulled_at", *models.TRACKED, *[prev[c].alias(f"previous_{c}") for c in models.TRACKED]
    )


def change_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each valid profile pull flagged 1 when a tracked attribute differs null-safely from the previous pull.

    A first pull is compared with nothing, so it gets 1 unless all its attributes are NULL.
    """
    from marketlake.operators import changed

    with_prev, _ = _profile_steps(spark, root)
    prev = F.col("_prev")["v"]
    flag = changed(prev, F.col("_attrs"), models.TRACKED).cast("int")
    return with_prev.select("ticker", "pulled_at", *models.TRACKED, flag.alias("is_new_version"))


def version_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each valid profile pull with the number of the run of unchanged attributes it belongs to."""
    _, runs = _profile_steps(spark, root)
    return runs.select("ticker", "pulled_at", *models.TRACKED, "version_id")


def collapse_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per run of unchanged attributes with its earliest pull time, before intervals are closed."""
    from marketlake.operators import collapse_runs as collapse

    _, runs = _profile_steps(spark, root)
    return collapse(runs, ["ticker"], "pulled_at", models.TRACKED, run="version_id", valid_from="dbt_valid_from")


def _one_check(spark: SparkSession, root: str, check: str) -> DataFrame:
    """The declared assertions of one kind, over the models that have any."""
    suite = [(name, [rule for rule in checks.SUITE[name] if rule.check == check]) for name in checks.MODEL_NAMES]
    return _checked(spark, root, None, [(name, rules) for name, rules in suite if rules])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """The not-null assertions of the four models."""
    return _one_check(spark, root, "not_null")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """The single-column uniqueness assertion (ticker of the latest profiles)."""
    return _one_check(spark, root, "unique")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """The accepted-exchange assertion of the latest profiles."""
    return _one_check(spark, root, "accepted_values")


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """The (symbol, price_date) key assertions of the daily prices and the facts."""
    return _one_check(spark, root, "unique_combination")


def check_between(spark: SparkSession, root: str) -> DataFrame:
    """The warn-level range assertions (market cap, close, volume)."""
    return _one_check(spark, root, "between")


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The at-least-one-row assertion of the fact table."""
    return _one_check(spark, root, "row_count")
