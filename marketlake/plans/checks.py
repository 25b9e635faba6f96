"""The declared assertions of the four models, and the freshness rules.

Twenty assertions: sixteen at error severity and four warnings (the exchange
list and the three value ranges). Freshness grades how long ago a raw table
was last loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import compact_time
from marketlake.operators.quality import (
    accepted_values,
    between,
    not_null,
    row_count,
    run_checks,
    unique,
    unique_combination,
)

# Listing exchanges accepted for a company profile.
ACCEPTED_EXCHANGES = ["NYSE", "NASDAQ", "BATS", "AMEX"]

# Published model names, in build order.
STG_OVERVIEW = "stg_overview"
STG_DAILY_PRICES = "stg_daily_prices"
DIM_HISTORY = "dim_company_overview_scd2"
FCT_PRICES = "fct_daily_prices"
MODEL_NAMES = [STG_OVERVIEW, STG_DAILY_PRICES, DIM_HISTORY, FCT_PRICES]

SUITE = {
    STG_OVERVIEW: [
        not_null("ticker"),
        unique("ticker"),
        not_null("company_name"),
        not_null("sector"),
        not_null("exchange"),
        accepted_values("exchange", ACCEPTED_EXCHANGES, severity="warn"),
        not_null("market_cap"),
    ],
    STG_DAILY_PRICES: [
        not_null("symbol"),
        not_null("price_date"),
        not_null("close_price"),
        unique_combination(["symbol", "price_date"]),
    ],
    DIM_HISTORY: [
        not_null("ticker"),
        between("market_cap", 0, 10**13, severity="warn"),
    ],
    FCT_PRICES: [
        not_null("symbol"),
        not_null("price_date"),
        not_null("close_price"),
        between("close_price", 0, 100000, severity="warn"),
        between("volume", 0, 10**10, severity="warn"),
        unique_combination(["symbol", "price_date"]),
        row_count(1),
    ],
}

# Freshness thresholds of the raw tables, in seconds.
WARN_AFTER = 2 * 24 * 3600
ERROR_AFTER = 7 * 24 * 3600


def check_model(df: DataFrame, model: str) -> DataFrame:
    """Run the declared assertions of one model."""
    return run_checks(df, model, SUITE[model])


def grade_age(age_seconds) -> F.Column:
    """Freshness status of an age: error above 7 days, warn above 2, else pass.

    An unknown age is an error: a source of unknown age is not fresh.
    """
    age = F.col(age_seconds) if isinstance(age_seconds, str) else age_seconds
    return (
        F.when(age.isNull(), F.lit("error"))
        .when(age > ERROR_AFTER, F.lit("error"))
        .when(age > WARN_AFTER, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


def freshness(df: DataFrame, as_of, group_by: list = ()) -> DataFrame:
    """Age of the newest load of ``df`` against ``as_of``, graded.

    Only stamps in the strict compact form count; notices and duplicates are
    loads like any other. Returns ``group_by`` columns, ``loaded_at``,
    ``age_seconds`` and ``status``.
    """
    as_of = F.lit(as_of).cast("timestamp") if not isinstance(as_of, F.Column) else as_of
    agg = df.groupBy(*group_by) if group_by else df.groupBy()
    out = agg.agg(F.max(compact_time("ingested_at")).alias("loaded_at"))
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("loaded_at"))) / F.lit(1_000_000)
    return out.withColumn("age_seconds", F.floor(age).cast("bigint")).withColumn(
        "status", grade_age("age_seconds")
    )
