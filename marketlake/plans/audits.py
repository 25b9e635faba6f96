"""Audits and reports over the raw tables and the models.

Each function takes DataFrames (raw tables or models) and returns a
DataFrame; none of them collects data to the driver. Raw-table audits read
payloads leniently, so that they report problems instead of failing on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import (
    has_key,
    is_date_text,
    is_integer_text,
    is_number_text,
    object_entries,
    object_keys,
    is_json,
    pull_time,
    read_fields,
    stamp_form,
    strict_date,
)
from marketlake.operators import (
    as_of,
    latest_as_of,
    latest_per_key,
    point_in_time_join,
    scd2,
)
from marketlake.operators.history import neighbors_in_time
from marketlake.plans import checks, models
from marketlake.plans.models import BAR, BAR_FIELDS, CAP_KEY, SERIES_KEY, TRACKED, VOLUME_FIELD, series_bars

PROFILE_KEYS = ["ticker", *TRACKED, "dbt_valid_from"]


def both_tables(overview: DataFrame, prices: DataFrame) -> DataFrame:
    """Both raw tables in one frame with a ``table_name`` column."""
    return overview.withColumn("table_name", F.lit("overview")).unionByName(
        prices.withColumn("table_name", F.lit("time_series_daily"))
    )


def lacks_data(table_name: Column, raw_json: Column) -> Column:
    """True for raw rows that carry no data (see ``notice_audit``)."""
    keys = object_keys(raw_json)
    no_symbol = read_fields(raw_json, "Symbol")["Symbol"].isNull()
    symbol_only = F.coalesce((F.size(keys) == 1) & F.array_contains(keys, F.lit("Symbol")), F.lit(False))
    no_series = object_entries(raw_json, SERIES_KEY).isNull()
    return F.when(table_name == "overview", no_symbol | symbol_only).otherwise(no_series)


def _no_data_kind(table_name: Column, raw_json: Column) -> Column:
    keys = object_keys(raw_json)
    symbol_only = (table_name == "overview") & F.coalesce(
        (F.size(keys) == 1) & F.array_contains(keys, F.lit("Symbol")), F.lit(False)
    )
    return (
        F.when(F.coalesce(F.size(keys) == 0, F.lit(False)), F.lit("empty"))
        .when(has_key(raw_json, "Information"), F.lit("information"))
        .when(symbol_only, F.lit("symbol_only"))
        .otherwise(F.lit("no_data"))
    )


# ---------------------------------------------------------------- raw tables


def stamp_parse_audit(overview: DataFrame, prices: DataFrame) -> DataFrame:
    """How every distinct ingestion stamp of both raw tables reads."""
    counted = both_tables(overview, prices).groupBy("table_name", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.select(
        "table_name",
        "ingested_at",
        pull_time("ingested_at").alias("parsed_at"),
        stamp_form("ingested_at").alias("form"),
        "rows",
    )


def notice_audit(overview: DataFrame, prices: DataFrame) -> DataFrame:
    """Raw pulls that carry no data, per table, symbol and kind."""
    tagged = both_tables(overview, prices)
    t, j = F.col("table_name"), F.col("raw_json")
    lacking = tagged.where(lacks_data(t, j)).select(
        "table_name", "symbol", _no_data_kind(t, j).alias("kind"), pull_time("ingested_at").alias("_at")
    )
    return lacking.groupBy("table_name", "symbol", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_at").alias("last_pulled_at")
    )


def load_day_summary(overview: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows, symbols and rows without data per raw table and UTC load day."""
    tagged = both_tables(overview, prices)
    days = tagged.select(
        "table_name",
        F.to_date(pull_time("ingested_at")).alias("load_date"),
        "symbol",
        lacks_data(F.col("table_name"), F.col("raw_json")).alias("_empty"),
    )
    return days.groupBy("table_name", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_if("_empty").alias("no_data_rows"),
    )


def approx_symbols_per_load_day(overview: DataFrame, prices: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows and an approximate distinct-symbol count per raw table and load day.

    The estimate is a HyperLogLog++ sketch with relative standard deviation
    ``rsd``: one small fixed-size buffer per group instead of the set of
    symbols.
    """
    days = both_tables(overview, prices).select(
        "table_name", F.to_date(pull_time("ingested_at")).alias("load_date"), "symbol"
    )
    return days.groupBy("table_name", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_approx"),
    )


def approx_heavy_symbols(overview: DataFrame, prices: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """Symbols whose share of a raw table's rows reaches ``threshold``.

    Counts per symbol are combined map-side, so the shuffle carries one row
    per symbol and task whatever the skew. The table totals (one row per
    table) are joined back by broadcast.
    """
    counts = both_tables(overview, prices).groupBy("table_name", "symbol").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("table_name").agg(F.sum("_n").alias("_total"))
    shares = counts.join(F.broadcast(totals), "table_name").select(
        "table_name", "symbol", (F.col("_n") / F.col("_total")).alias("share_approx")
    )
    return shares.where(F.col("share_approx") >= threshold)


def bronze_duplicate_audit(overview: DataFrame, prices: DataFrame) -> DataFrame:
    """Exact duplicate raw rows per table and symbol."""
    distinct_rows = both_tables(overview, prices).groupBy(
        "table_name", "symbol", "ingested_at", "source", "function", "raw_json"
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_symbol = distinct_rows.groupBy("table_name", "symbol").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_symbol.withColumn("surplus", F.col("rows") - F.col("distinct_rows")).where(
        F.col("surplus") > 0
    )


def bronze_compacted(overview: DataFrame, prices: DataFrame) -> DataFrame:
    """Both raw tables without exact duplicate rows, tagged by table."""
    return both_tables(overview, prices).select(
        "table_name", "ingested_at", "source", "function", "symbol", "raw_json"
    ).distinct()


def latest_pull_per_symbol(overview: DataFrame, prices: DataFrame) -> DataFrame:
    """The newest raw row per table and symbol, whatever it holds."""
    rows = both_tables(overview, prices).select(
        "table_name", "symbol", "ingested_at", pull_time("ingested_at").alias("pulled_at"), "raw_json"
    )
    latest = latest_per_key(rows, ["table_name", "symbol"], "pulled_at", tiebreak=["ingested_at", "raw_json"])
    return latest.select("table_name", "symbol", "ingested_at", "pulled_at", "raw_json")


def payload_parse_failures(overview: DataFrame, prices: DataFrame) -> DataFrame:
    """Raw rows whose payload is not one valid JSON value."""
    tagged = both_tables(overview, prices)
    return tagged.where(~is_json("raw_json")).select(
        "table_name", "symbol", "ingested_at", F.length("raw_json").cast("int").alias("text_length")
    )


def symbol_mismatch_audit(overview: DataFrame) -> DataFrame:
    """Profile pulls whose payload Symbol differs from the requested symbol."""
    pairs = overview.select(
        "symbol", read_fields("raw_json", "Symbol")["Symbol"].alias("payload_symbol")
    ).where(F.col("payload_symbol").isNotNull() & (F.col("symbol") != F.col("payload_symbol")))
    counted = pairs.groupBy("symbol", "payload_symbol").agg(F.count(F.lit(1)).alias("pulls"))
    a, b = F.col("symbol"), F.col("payload_symbol")
    kind = (
        F.when(F.upper(a) == F.upper(b), F.lit("case"))
        .when(_trim_ws(a) == _trim_ws(b), F.lit("space"))
        .when(F.upper(_trim_ws(a)) == F.upper(_trim_ws(b)), F.lit("case_and_space"))
        .otherwise(F.lit("other"))
    )
    return counted.select("symbol", "payload_symbol", kind.alias("kind"), "pulls")


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def cast_failures(overview: DataFrame, prices: DataFrame) -> DataFrame:
    """Raw values that would make the strict casts of the models fail."""
    valid = F.filter(F.array(read_fields("raw_json", "Symbol", CAP_KEY)), lambda p: p["Symbol"].isNotNull())
    caps = overview.select("symbol", "ingested_at", F.explode(valid).alias("_p")).select(
        F.lit("overview").alias("table_name"),
        "symbol",
        "ingested_at",
        F.lit(None).cast("string").alias("price_date"),
        F.lit(CAP_KEY).alias("field"),
        F.col("_p")[CAP_KEY].alias("value"),
    )
    caps = caps.where(F.col("value").isNotNull() & ~is_integer_text(F.col("value")))

    bars = prices.select(
        "symbol",
        "ingested_at",
        F.explode(series_bars("raw_json")).alias("_date", "_bar"),
    )
    fields = [F.struct(F.lit("date").alias("field"), F.col("_date").alias("value"), (~is_date_text("_date")).alias("bad"))]
    for _, key in BAR_FIELDS:
        val = F.col("_bar")[key]
        fields.append(F.struct(F.lit(key).alias("field"), val.alias("value"), (val.isNotNull() & ~is_number_text(val)).alias("bad")))
    vkey = VOLUME_FIELD[1]
    vol = F.col("_bar")[vkey]
    fields.append(F.struct(F.lit(vkey).alias("field"), vol.alias("value"), (vol.isNotNull() & ~is_integer_text(vol)).alias("bad")))
    bad_bars = bars.select("symbol", "ingested_at", "_date", F.inline(F.array(*fields))).where("bad")
    bad_bars = bad_bars.select(
        F.lit("time_series_daily").alias("table_name"),
        "symbol",
        "ingested_at",
        F.col("_date").alias("price_date"),
        "field",
        "value",
    )
    return caps.unionByName(bad_bars)


def pull_summary(prices: DataFrame) -> DataFrame:
    """One line per raw price pull that carries a daily series."""
    with_series = prices.select(
        "symbol",
        "ingested_at",
        pull_time("ingested_at").alias("ingested_at_ts"),
        F.map_keys(object_entries("raw_json", SERIES_KEY)).alias("_keys"),
        object_entries("raw_json", "Meta Data")["4. Output Size"].alias("output_size"),
    ).where(F.col("_keys").isNotNull())
    dates = F.transform("_keys", lambda k: strict_date(k, "series date"))
    return with_series.select(
        "symbol",
        "ingested_at",
        "ingested_at_ts",
        F.size("_keys").cast("int").alias("days"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
        "output_size",
    )


def freshness_by_symbol(overview: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Freshness grade per raw table and symbol."""
    graded = checks.freshness(both_tables(overview, prices), as_of, group_by=["table_name", "symbol"])
    return graded.select("table_name", "symbol", "loaded_at", "age_seconds", "status")


def source_freshness(overview: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Freshness grade per raw table."""
    graded = checks.freshness(both_tables(overview, prices), as_of, group_by=["table_name"])
    return graded.select("table_name", "loaded_at", "age_seconds", "status")


# --------------------------------------------------------------- profiles


def exchange_history(overview: DataFrame) -> DataFrame:
    """Type 2 history of the listing exchange alone, per ticker."""
    obs = models.profile_observations(overview).select("ticker", "pulled_at", "exchange")
    return scd2(obs, ["ticker"], "pulled_at", ["exchange"], "valid_from", "valid_to", "is_current")


def profile_change_log(history: DataFrame) -> DataFrame:
    """Attribute changes from each version's predecessor, one row per attribute."""
    with_prev = neighbors_in_time(
        history.withColumn("_attrs", F.struct(*TRACKED)),
        ["ticker"],
        "dbt_valid_from",
        TRACKED,
        "_attrs",
        prev="_prev",
        next=None,
    ).where(F.col("_prev").isNotNull())
    old = F.col("_prev")["v"]
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("attribute"),
                old[c].cast("string").alias("old_value"),
                F.col(c).cast("string").alias("new_value"),
                (~old[c].eqNullSafe(F.col(c))).alias("_diff"),
            )
            for c in TRACKED
        ]
    )
    return (
        with_prev.select("ticker", F.col("dbt_valid_from").alias("changed_at"), F.inline(changes))
        .where("_diff")
        .drop("_diff")
    )


def current_profiles(history: DataFrame) -> DataFrame:
    """The current version of every ticker's profile."""
    return history.where(F.col("is_current")).select(*PROFILE_KEYS)


def dimension_as_of(history: DataFrame, at) -> DataFrame:
    """Every ticker's profile as it stood at the instant ``at``."""
    return as_of(history, at, "dbt_valid_from", "dbt_valid_to").select(*PROFILE_KEYS)


def profile_consistency(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Tickers where the latest profile and the current history row disagree."""
    a = latest.select("ticker", *[F.col(c).alias(f"_l_{c}") for c in TRACKED], F.lit(True).alias("in_latest"))
    b = current.select(
        F.col("ticker").alias("_h_ticker"), *[F.col(c).alias(f"_h_{c}") for c in TRACKED], F.lit(True).alias("in_history")
    )
    j = a.join(b, a["ticker"] == b["_h_ticker"], "full_outer")
    both = F.col("in_latest").isNotNull() & F.col("in_history").isNotNull()
    differing = F.concat_ws(
        ",", *[F.when(~F.col(f"_l_{c}").eqNullSafe(F.col(f"_h_{c}")), F.lit(c)) for c in TRACKED]
    )
    out = j.select(
        F.coalesce("ticker", "_h_ticker").alias("ticker"),
        F.coalesce("in_latest", F.lit(False)).alias("in_latest"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
        F.when(both, differing).alias("differing"),
    )
    return out.where(~(F.col("in_latest") & F.col("in_history")) | (F.col("differing") != ""))


def history_integrity(history: DataFrame) -> DataFrame:
    """Per ticker, the invariants of the type 2 history."""
    with_next = neighbors_in_time(
        history,
        ["ticker"],
        "dbt_valid_from",
        TRACKED,
        "dbt_valid_from",
        prev=None,
        next="_next",
    )
    gap = F.col("_next").isNotNull() & ~F.col("dbt_valid_to").eqNullSafe(F.col("_next")["v"])
    per = with_next.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("is_current").alias("current_rows"),
        F.count_if(gap).alias("gaps"),
        F.count_if(F.col("dbt_valid_to") == F.col("dbt_valid_from")).alias("zero_length"),
        F.count_if(F.col("dbt_valid_from").isNull()).alias("null_starts"),
    )
    ok = (F.col("current_rows") == 1) & (F.col("gaps") == 0) & (F.col("zero_length") == 0) & (F.col("null_starts") == 0)
    return per.withColumn("ok", ok)


def market_cap_ranking_as_of(history: DataFrame, at, top: int = 10) -> DataFrame:
    """Top companies by market cap within each sector as profiles stood at ``at``."""
    cands = dimension_as_of(history, at).where(F.col("sector").isNotNull() & F.col("market_cap").isNotNull())
    w = Window.partitionBy("sector").orderBy(F.col("market_cap").desc(), F.col("ticker").asc())
    ranked = cands.withColumn("rank_in_sector", F.row_number().over(w)).where(F.col("rank_in_sector") <= top)
    return ranked.select("sector", F.col("rank_in_sector").cast("int"), "ticker", "company_name", "market_cap")


def daily_market_cap(observations: DataFrame) -> DataFrame:
    """Market cap per ticker and UTC day from the day's last valid pull."""
    obs = observations.where(F.col("pulled_at").isNotNull()).withColumn("obs_date", F.to_date("pulled_at"))
    return obs.groupBy("ticker", "obs_date").agg(
        F.max_by("market_cap", "pulled_at").alias("market_cap"),
        F.max("pulled_at").alias("pulled_at"),
        F.count(F.lit(1)).alias("pulls_that_day"),
    )


# ----------------------------------------------------------------- prices


def restated_bars(observations: DataFrame) -> DataFrame:
    """Symbol-dates whose bar differs between pulls, with the spread of closes."""
    per_key = observations.groupBy("symbol", "price_date").agg(
        (F.count_distinct("ingested_at_ts") + F.max(F.col("ingested_at_ts").isNull().cast("int"))).alias("pulls"),
        F.count_distinct(F.struct(*BAR)).alias("distinct_bars"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
    )
    return per_key.where(F.col("distinct_bars") >= 2).select(
        "symbol", "price_date", F.col("pulls").cast("bigint"), "distinct_bars", "min_close", "max_close"
    )


# ------------------------------------------------------------------ facts


def matched_facts(prices: DataFrame, effective: DataFrame) -> DataFrame:
    """Price facts with ``_matched``: whether the bar found a version."""
    bars = prices.select("symbol", "price_date", *BAR)
    dim = effective.select(
        "ticker",
        *models.FACT_PROFILE,
        F.col("dbt_valid_from").alias("company_info_valid_from"),
        F.col("dbt_valid_to").alias("company_info_valid_to"),
        "from_date",
        "to_date",
        F.lit(True).alias("_matched"),
    )
    joined = point_in_time_join(bars, dim, "symbol", "ticker", "price_date", "from_date", "to_date", how="left")
    return joined.select(*models.FACT_COLUMNS, F.coalesce("_matched", F.lit(False)).alias("_matched"))


def unmatched_prices(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Bars that matched no profile version, with a reason.

    ``tickers`` holds the tickers of the history in a ``ticker`` column; every
    valid profile pull's ticker has a version, so the tickers of the valid
    pulls will do.
    """
    normal = tickers.select(F.upper(_trim_ws(F.col("ticker"))).alias("_norm")).distinct()
    tickers = tickers.select(F.col("ticker").alias("_exact")).distinct()
    lost = facts.where(~F.col("_matched")).select("symbol", "price_date", "close_price")
    lost = lost.join(tickers, lost["symbol"] == tickers["_exact"], "left")
    lost = lost.join(normal, F.upper(_trim_ws(lost["symbol"])) == normal["_norm"], "left")
    reason = (
        F.when(F.col("_exact").isNotNull(), F.lit("no_version"))
        .when(F.col("_norm").isNotNull(), F.lit("near_miss"))
        .otherwise(F.lit("no_profile"))
    )
    return lost.select("symbol", "price_date", "close_price", reason.alias("reason"))


def fact_key_duplicates(facts: DataFrame) -> DataFrame:
    """Fact keys held by several rows, with how many have no version start."""
    per_key = facts.groupBy("symbol", "price_date").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("company_info_valid_from").isNull()).alias("null_start_rows"),
    )
    return per_key.where(F.col("fact_rows") > 1)


def lookahead_facts(facts: DataFrame) -> DataFrame:
    """Matched facts whose profile was first observed after the trading day."""
    start = F.to_date("company_info_valid_from")
    ahead = facts.where(F.col("_matched") & (F.col("company_info_valid_from").isNull() | (start > F.col("price_date"))))
    return ahead.select(
        "symbol",
        "price_date",
        "company_info_valid_from",
        F.datediff(start, F.col("price_date")).cast("int").alias("days_ahead"),
    )


def symbol_coverage(prices: DataFrame, observations: DataFrame, tickers: DataFrame, facts: DataFrame) -> DataFrame:
    """Per symbol: its date range, pulls behind it, and how it meets profiles.

    ``tickers`` holds the tickers of the history in a ``ticker`` column.
    """
    span = prices.groupBy("symbol").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    pulls = observations.select("symbol", "ingested_at_ts").distinct().groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pulls")
    )
    tickers = tickers.select(F.col("ticker").alias("_t")).distinct().withColumn("has_profile", F.lit(True))
    fact_counts = facts.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(~F.col("_matched")).alias("unmatched_days")
    )
    out = span.join(pulls, "symbol", "left").join(tickers, span["symbol"] == tickers["_t"], "left")
    out = out.join(fact_counts, "symbol", "left")
    return out.select(
        "symbol",
        "first_date",
        "last_date",
        "trading_days",
        F.coalesce("pulls", F.lit(0)).cast("bigint").alias("pulls"),
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("unmatched_days", F.lit(0)).cast("bigint").alias("unmatched_days"),
    )


def pull_profile_as_of(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Each raw price pull with the profile version current at its exact time.

    History intervals are contiguous and half-open, so once versions of zero
    length (which hold no instant) are left out, the version holding a time is
    the one with the latest start at or before it: an as-of lookup that stays
    linear even for a ticker with a very large number of pulls and versions.
    """
    pulls = prices.select("symbol", pull_time("ingested_at").alias("pulled_at")).where(F.col("pulled_at").isNotNull())
    holding = history.where(
        F.col("dbt_valid_from").isNotNull()
        & (F.col("dbt_valid_to").isNull() | (F.col("dbt_valid_from") < F.col("dbt_valid_to")))
    )
    dim = holding.select(
        "ticker", "company_name", "sector", "exchange", "market_cap", F.col("dbt_valid_from").alias("version_from")
    )
    joined = latest_as_of(pulls, dim, "symbol", "ticker", "pulled_at", "version_from")
    return joined.select("symbol", "pulled_at", "company_name", "sector", "exchange", "market_cap", "version_from")


def sector_month_summary(facts: DataFrame) -> DataFrame:
    """Symbols, bars and volume per sector and calendar month of trading."""
    by_month = facts.withColumn("month", F.trunc("price_date", "month"))
    return by_month.groupBy("sector", "month").agg(
        F.count_distinct("symbol").alias("symbols"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("volume").cast("bigint").alias("total_volume"),
    )


def null_field_rows(profiles: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows of the latest profiles and daily prices that break a not-null rule."""
    p_cols = ["ticker", "company_name", "sector", "exchange", "market_cap"]
    d_cols = ["symbol", "price_date", "close_price"]

    def nulls(cols):
        return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])

    p = profiles.select(
        F.lit(checks.STG_OVERVIEW).alias("model"),
        F.col("ticker").alias("entity"),
        F.lit(None).cast("date").alias("price_date"),
        nulls(p_cols).alias("null_columns"),
    )
    d = prices.select(
        F.lit(checks.STG_DAILY_PRICES).alias("model"),
        F.col("symbol").alias("entity"),
        "price_date",
        nulls(d_cols).alias("null_columns"),
    )
    return p.unionByName(d).where(F.col("null_columns") != "")


def out_of_range_values(history: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows behind the warn-level range rules, with the failing value."""
    dec = "decimal(38,9)"
    caps = history.where((F.col("market_cap") < 0) | (F.col("market_cap") > 10**13)).select(
        F.lit(checks.DIM_HISTORY).alias("model"),
        F.lit("market_cap").alias("column_name"),
        F.col("ticker").alias("entity"),
        F.col("dbt_valid_from").alias("at"),
        F.col("market_cap").cast(dec).alias("value"),
    )
    at = F.col("price_date").cast("timestamp")
    closes = facts.where((F.col("close_price") < 0) | (F.col("close_price") > 100000)).select(
        F.lit(checks.FCT_PRICES).alias("model"), F.lit("close_price").alias("column_name"),
        F.col("symbol").alias("entity"), at.alias("at"), F.col("close_price").cast(dec).alias("value"),
    )
    vols = facts.where((F.col("volume") < 0) | (F.col("volume") > 10**10)).select(
        F.lit(checks.FCT_PRICES).alias("model"), F.lit("volume").alias("column_name"),
        F.col("symbol").alias("entity"), at.alias("at"), F.col("volume").cast(dec).alias("value"),
    )
    return caps.unionByName(closes).unionByName(vols)


def exchange_violations(profiles: DataFrame) -> DataFrame:
    """Exchange values outside the accepted list, with how many tickers carry each."""
    ex = F.col("exchange")
    bad = profiles.where(ex.isNotNull() & ~ex.isin(*checks.ACCEPTED_EXCHANGES))
    return bad.groupBy("exchange").agg(F.count(F.lit(1)).alias("tickers"))

