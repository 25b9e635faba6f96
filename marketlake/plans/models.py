"""The four models, from the raw tables to point-in-time facts.

- ``latest_profiles`` (published as ``stg_overview``): newest valid profile per ticker.
- ``daily_prices`` (``stg_daily_prices``): newest bar per symbol and trading date.
- ``company_history`` (``dim_company_overview_scd2``): type 2 history of profiles.
- ``price_facts`` (``fct_daily_prices``): each bar with the profile valid that day.

Two identifiers meet here: prices use the requested ``symbol`` of the raw
row, profiles use the payload's own ``Symbol`` (the ticker). They are
compared exactly, with no case folding or trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import (
    object_structs,
    pull_time,
    read_fields,
    strict_bigint,
    strict_date,
    strict_decimal,
)
from marketlake.operators import (
    effective_starts,
    latest_per_key,
    point_in_time_join,
    scd2,
)
from marketlake.operators.history import neighbors_in_time

# Profile columns and the payload keys they come from.
PROFILE_FIELDS = [
    ("company_name", "Name"),
    ("sector", "Sector"),
    ("industry", "Industry"),
    ("exchange", "Exchange"),
    ("country", "Country"),
    ("currency", "Currency"),
]
CAP_KEY = "MarketCapitalization"
PROFILE_KEYS = ["Symbol", *[key for _, key in PROFILE_FIELDS], CAP_KEY]
# Attributes whose change opens a new version of a company profile.
TRACKED = ["company_name", "sector", "industry", "exchange", "country", "currency", "market_cap"]
# Profile columns carried onto price facts (currency is not).
FACT_PROFILE = ["company_name", "sector", "industry", "exchange", "country", "market_cap"]

# The daily series key and the bar columns with the payload keys they come from.
SERIES_KEY = "Time Series (Daily)"
BAR_FIELDS = [
    ("open_price", "1. open"),
    ("high_price", "2. high"),
    ("low_price", "3. low"),
    ("close_price", "4. close"),
]
VOLUME_FIELD = ("volume", "5. volume")
BAR = ["open_price", "high_price", "low_price", "close_price", "volume"]

HISTORY_COLUMNS = ["ticker", *TRACKED, "dbt_valid_from", "dbt_valid_to", "is_current"]
FACT_COLUMNS = [
    "symbol",
    "price_date",
    *BAR,
    *FACT_PROFILE,
    "company_info_valid_from",
    "company_info_valid_to",
]


def profile_observations(bronze_overview: DataFrame) -> DataFrame:
    """Every valid profile pull as a typed row, duplicates kept.

    A pull is valid when its payload has a non-NULL ``Symbol``. Payloads that
    are not valid JSON count as having none. A market cap that is not integer
    text fails the job.
    """
    valid = F.filter(F.array(read_fields("raw_json", *PROFILE_KEYS)), lambda p: p["Symbol"].isNotNull())
    # Exploding keeps Spark from reading the payload again for the filter.
    parsed = bronze_overview.select(
        "symbol", "ingested_at", pull_time("ingested_at").alias("pulled_at"), F.explode(valid).alias("_p")
    )
    return parsed.select(
        "symbol",
        "ingested_at",
        "pulled_at",
        F.col("_p")["Symbol"].alias("ticker"),
        *[F.col("_p")[key].alias(name) for name, key in PROFILE_FIELDS],
        strict_bigint(F.col("_p")[CAP_KEY], CAP_KEY).alias("market_cap"),
    )


def latest_profiles(bronze_overview: DataFrame) -> DataFrame:
    """Newest valid profile per ticker (``stg_overview``)."""
    obs = profile_observations(bronze_overview).withColumnRenamed("pulled_at", "ingested_at_ts")
    latest = latest_per_key(
        obs, ["ticker"], "ingested_at_ts", tiebreak=[*TRACKED, "symbol", "ingested_at"]
    )
    return latest.select(
        "symbol",
        "ingested_at",
        "ingested_at_ts",
        "ticker",
        *[name for name, _ in PROFILE_FIELDS],
        "market_cap",
    )


BAR_KEYS = [key for _, key in [*BAR_FIELDS, VOLUME_FIELD]]


def series_bars(raw_json, strict: bool = False) -> Column:
    """The daily series of a payload: a map from date key to the texts of its bar; NULL without a series.

    With ``strict``, a payload that is not valid JSON fails the job.
    """
    return object_structs(raw_json, SERIES_KEY, BAR_KEYS, strict)


def price_observations(bronze_prices: DataFrame) -> DataFrame:
    """Every bar of every price pull, typed, before keeping the newest.

    The payload must be valid JSON, every series key a yyyy-MM-dd date and
    every price or volume a number; anything else fails the job. Payloads
    without a daily series give no bars.

    A date whose value is not an object gives a bar without values.
    """
    # A pull's time is read before its bars are listed, so once and not for each bar.
    pulls = bronze_prices.select("symbol", "ingested_at", pull_time("ingested_at").alias("ingested_at_ts"), "raw_json")
    bars = pulls.select(
        "symbol", "ingested_at", "ingested_at_ts", F.explode(series_bars("raw_json", strict=True)).alias("_date", "_bar")
    )
    vol_name, vol_key = VOLUME_FIELD
    return bars.select(
        "symbol",
        "ingested_at",
        "ingested_at_ts",
        strict_date("_date", "series date").alias("price_date"),
        *[strict_decimal(F.col("_bar")[key], key).alias(name) for name, key in BAR_FIELDS],
        strict_bigint(F.col("_bar")[vol_key], vol_key).alias(vol_name),
    )


def daily_prices(bronze_prices: DataFrame) -> DataFrame:
    """Newest bar per (symbol, price_date) (``stg_daily_prices``).

    The bar of the newest pull wins whole, NULL fields included; a date that
    only an older pull carries survives.
    """
    obs = price_observations(bronze_prices).drop("ingested_at")
    latest = latest_per_key(obs, ["symbol", "price_date"], "ingested_at_ts", tiebreak=BAR)
    return latest.select("symbol", "price_date", "ingested_at_ts", *BAR)


def _history(bronze_overview: DataFrame, with_predecessor: bool) -> DataFrame:
    obs = profile_observations(bronze_overview).select("ticker", "pulled_at", *TRACKED)
    return scd2(
        obs,
        ["ticker"],
        "pulled_at",
        TRACKED,
        valid_from="dbt_valid_from",
        valid_to="dbt_valid_to",
        current="is_current",
        predecessor_from="_pred" if with_predecessor else None,
    )


def company_history(bronze_overview: DataFrame) -> DataFrame:
    """Type 2 history of company profiles (``dim_company_overview_scd2``).

    Every valid pull counts, duplicates included. Validity is observation
    time: when a state was first seen, not when it began.
    """
    return _history(bronze_overview, with_predecessor=False).select(*HISTORY_COLUMNS)


def effective_history(bronze_overview: DataFrame) -> DataFrame:
    """Company history with the start used for matching prices.

    ``effective_from`` is 1970-01-01 for a ticker's first version (or one whose
    predecessor has no start), else ``dbt_valid_from``; ``from_date`` and
    ``to_date`` are the UTC dates of ``effective_from`` and ``dbt_valid_to``.
    """
    hist = effective_starts(_history(bronze_overview, True), "dbt_valid_from", "_pred")
    return hist.select(
        *HISTORY_COLUMNS,
        "effective_from",
        F.to_date("effective_from").alias("from_date"),
        F.to_date("dbt_valid_to").alias("to_date"),
    )


def add_effective(history: DataFrame) -> DataFrame:
    """Add ``effective_from``, ``from_date`` and ``to_date`` to company history rows.

    Used on a stored history; ``effective_history`` computes the same columns
    in the pass that closes the intervals.
    """
    with_pred = neighbors_in_time(
        history, ["ticker"], "dbt_valid_from", TRACKED, "dbt_valid_from", prev="_pred", next=None
    )
    hist = effective_starts(with_pred, "dbt_valid_from", "_pred")
    return hist.select(
        *HISTORY_COLUMNS,
        "effective_from",
        F.to_date("effective_from").alias("from_date"),
        F.to_date("dbt_valid_to").alias("to_date"),
    )


def facts_from(prices: DataFrame, effective: DataFrame, stored: bool = True) -> DataFrame:
    """Join bars to the effective history (see ``price_facts``).

    ``stored`` tells whether ``prices`` is read from a table or computed here.
    """
    bars = prices.select("symbol", "price_date", *BAR)
    dim = effective.select(
        "ticker",
        *FACT_PROFILE,
        F.col("dbt_valid_from").alias("company_info_valid_from"),
        F.col("dbt_valid_to").alias("company_info_valid_to"),
        "from_date",
        "to_date",
    )
    joined = point_in_time_join(
        bars, dim, "symbol", "ticker", "price_date", "from_date", "to_date", how="left", share_facts=not stored
    )
    return joined.select(*FACT_COLUMNS)


def price_facts(bronze_prices: DataFrame, bronze_overview: DataFrame) -> DataFrame:
    """Each bar with the profile version valid on its date (``fct_daily_prices``).

    A bar matches a version of the ticker equal to its symbol when its date is
    on or after the UTC date of the version's effective start and before the
    UTC date of its end. Unmatched bars stay, with NULL profile columns. The
    real ``dbt_valid_from`` and ``dbt_valid_to`` are reported, not the
    effective start.
    """
    return facts_from(daily_prices(bronze_prices), effective_history(bronze_overview), stored=False)
