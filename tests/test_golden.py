"""A small hand-made scenario covering the rules of the four models.

All companies, symbols and values are invented for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.plans import audits, models
from marketlake.plans.checks import check_model
from tests.conftest import bronze, nsorted, price_row, profile_row

T = dt.datetime


@pytest.fixture(scope="module")
def overview(spark):
    return bronze(
        spark,
        [
            profile_row("20240102T210000Z", "AAA", MarketCapitalization="100"),
            profile_row("20240103T210000Z", "AAA", MarketCapitalization="100"),
            profile_row("20240104T090000Z", "AAA", MarketCapitalization="120"),
            profile_row("20240104T090000Z", "AAA", MarketCapitalization="120"),
            profile_row("20240104T230000Z", "AAA", MarketCapitalization="130"),
            profile_row("2024-01-08T21:00:00Z", "AAA", MarketCapitalization="100"),
            profile_row("20240109T210000Z", "AAA", payload={"Information": "quota"}),
            profile_row("20240102T210000Z", "BBB", MarketCapitalization="50", Sector=..., Exchange="OTC"),
            profile_row("20240105T210000Z", "BBB", MarketCapitalization="50", Sector="ENERGY", Exchange="OTC"),
        ],
    )


@pytest.fixture(scope="module")
def prices(spark):
    return bronze(
        spark,
        [
            price_row("20240104T220000Z", "AAA", {"2023-12-29": "9.5", "2024-01-03": "10", "2024-01-04": "11"}),
            price_row("20240108T220000Z", "AAA", {"2024-01-04": "11.5", "2024-01-05": "12", "2024-01-08": "13"}),
            price_row("20240109T220000Z", "AAA", payload={"Information": "quota"}),
            price_row("20240105T220000Z", "BBB", {"2024-01-04": "20", "2024-01-05": "100000.01"}),
            price_row("20240105T220000Z", "CCC", {"2024-01-05": "100000"}),
        ],
    )


def test_latest_profiles(overview):
    rows = {r.ticker: r for r in models.latest_profiles(overview).collect()}
    assert set(rows) == {"AAA", "BBB"}
    assert rows["AAA"].ingested_at == "2024-01-08T21:00:00Z"
    assert rows["AAA"].market_cap == 100
    assert rows["BBB"].sector == "ENERGY"


def test_company_history(overview):
    got = nsorted(
        (r.ticker, r.sector, r.market_cap, r.dbt_valid_from, r.dbt_valid_to, r.is_current)
        for r in models.company_history(overview).collect()
    )
    assert got == nsorted([
        ("AAA", "TECH", 100, T(2024, 1, 2, 21), T(2024, 1, 4, 9), False),
        ("AAA", "TECH", 100, T(2024, 1, 8, 21), None, True),
        ("AAA", "TECH", 120, T(2024, 1, 4, 9), T(2024, 1, 4, 23), False),
        ("AAA", "TECH", 130, T(2024, 1, 4, 23), T(2024, 1, 8, 21), False),
        ("BBB", None, 50, T(2024, 1, 2, 21), T(2024, 1, 5, 21), False),
        ("BBB", "ENERGY", 50, T(2024, 1, 5, 21), None, True),
    ])


EXPECTED_FACTS = [
    ("AAA", dt.date(2023, 12, 29), Decimal("9.5"), "TECH", 100, T(2024, 1, 2, 21)),
    ("AAA", dt.date(2024, 1, 3), Decimal("10"), "TECH", 100, T(2024, 1, 2, 21)),
    ("AAA", dt.date(2024, 1, 4), Decimal("11.5"), "TECH", 130, T(2024, 1, 4, 23)),
    ("AAA", dt.date(2024, 1, 5), Decimal("12"), "TECH", 130, T(2024, 1, 4, 23)),
    ("AAA", dt.date(2024, 1, 8), Decimal("13"), "TECH", 100, T(2024, 1, 8, 21)),
    ("BBB", dt.date(2024, 1, 4), Decimal("20"), None, 50, T(2024, 1, 2, 21)),
    ("BBB", dt.date(2024, 1, 5), Decimal("100000.01"), "ENERGY", 50, T(2024, 1, 5, 21)),
    ("CCC", dt.date(2024, 1, 5), Decimal("100000"), None, None, None),
]


def test_price_facts(prices, overview):
    got = nsorted(
        (r.symbol, r.price_date, r.close_price.normalize(), r.sector, r.market_cap, r.company_info_valid_from)
        for r in models.price_facts(prices, overview).collect()
    )
    assert got == nsorted((s, d, c.normalize(), sec, m, f) for s, d, c, sec, m, f in EXPECTED_FACTS)


def test_daily_prices_keep_newest_bar(prices):
    rows = {(r.symbol, r.price_date): r for r in models.daily_prices(prices).collect()}
    assert len(rows) == 8
    assert rows[("AAA", dt.date(2024, 1, 4))].close_price == Decimal("11.5")
    assert rows[("AAA", dt.date(2023, 12, 29))].close_price == Decimal("9.5")


def test_quality_report(spark, prices, overview):
    facts = models.price_facts(prices, overview)
    report = (
        check_model(models.latest_profiles(overview), "stg_overview")
        .unionByName(check_model(models.daily_prices(prices), "stg_daily_prices"))
        .unionByName(check_model(models.company_history(overview), "dim_company_overview_scd2"))
        .unionByName(check_model(facts, "fct_daily_prices"))
        .collect()
    )
    assert len(report) == 20
    warned = sorted((r.model, r.check, r.columns, r.failures) for r in report if r.status != "pass")
    assert warned == [
        ("fct_daily_prices", "between", "close_price", 1),
        ("stg_overview", "accepted_values", "exchange", 1),
    ]
    assert all(r.status == "warn" for r in report if r.status != "pass")


@pytest.mark.parametrize(
    "as_of,status",
    [("2024-01-11 21:00:00", "pass"), ("2024-01-11 21:00:01", "warn"), ("2024-01-16 21:00:00", "warn"), ("2024-01-16 21:00:01", "error")],
)
def test_freshness_counts_notices(prices, overview, as_of, status):
    rows = {r.table_name: r for r in audits.source_freshness(overview, prices, as_of).collect()}
    assert rows["overview"].loaded_at == T(2024, 1, 9, 21)
    assert rows["overview"].status == status


def test_freshness_without_readable_stamp_is_error(spark):
    df = bronze(spark, [profile_row("2024-01-08T21:00:00Z", "AAA")])
    row = audits.source_freshness(df, df.limit(0), "2024-01-09 00:00:00").where("table_name = 'overview'").first()
    assert row.loaded_at is None and row.age_seconds is None and row.status == "error"
