"""Archiving, taking back a source and quarantine on a few invented rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from marketlake.plans import maintenance
from tests.conftest import bronze, nsorted, price_row, profile_row

D, T = dt.date, dt.datetime
PRICES = "time_series_daily"


def _counts(df):
    return Counter(tuple(row)[:5] for row in df.collect())


def _pulls():
    old = price_row("20240104T000000Z", "AAA", {"2024-01-02": "1", "2024-01-03": "1"})
    return [
        old,
        old,
        price_row("?", "AAA", {"2024-01-02": "7"}),
        price_row("20240105T000000Z", "AAA", {"2024-01-02": "2", "2024-01-03": "2"}),
        price_row("20240104T000000Z", "BBB", {"2024-01-02": "1", "2024-01-03": "1"}),
        price_row("20240105T000000Z", "BBB", {"2024-01-03": "3"}),
        # Stamped like an archived pull, but without bars.
        price_row("20240104T000000Z", "AAA", payload={"Note": "wait"}),
    ]


def test_broken_rows_are_set_aside_with_a_reason(spark, workdir):
    good = price_row("20240104T000000Z", "AAA", {"2024-01-02": "1"})
    big = price_row("20240104T000000Z", "AAA", {"2024-01-05": "1"}, volume="9" * 30)
    prices = [good, good, big, price_row("20240104T000000Z", "AAA", {"2024-1-5": "1"}), (*good[:4], good[4] + " x")]
    profiles = [profile_row("20240101T000000Z", "AAA"), profile_row("20240102T000000Z", "AAA", MarketCapitalization="None"), ("?", "t", "OVERVIEW", "A", "{")]
    report = maintenance.quarantined_build(spark, bronze(spark, prices), bronze(spark, profiles), workdir, "quarantined")
    assert nsorted(map(tuple, report.collect())) == [("overview", 3, 1, 1, 1, 1), (PRICES, 5, 1, 2, 2, 1)]
    aside = spark.table(f"quarantined.quarantine_{PRICES}")
    assert Counter((row.raw_json, row.reason) for row in aside.collect()) == Counter(
        [(big[4], "bad_value"), (prices[3][4], "bad_value"), (prices[4][4], "invalid_json")]
    )
    assert spark.table("quarantined.fct_daily_prices").count() == 1
    empty = maintenance.quarantined_build(spark, bronze(spark, []), bronze(spark, []), f"{workdir}/empty", "quarantined_empty")
    assert {tuple(row)[1:] for row in empty.collect()} == {(0, 0, 0, 0, 0)}
