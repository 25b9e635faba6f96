"""The reports on a few invented pulls whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.plans import audits, models, reports
from marketlake.sources.raw import RESPONSES_SCHEMA
from tests.conftest import bronze, nsorted, price_row, profile_row

D, T = dt.date, dt.datetime


def _rows(df):
    return nsorted(tuple(row) for row in df.collect())


def _days(first, n):
    return [str(D.fromisoformat(first) + dt.timedelta(i)) for i in range(n)]


def test_price_gaps_follow_the_market_calendar(spark):
    # BBB trades every day but the 6th and 7th, so those are no trading days.
    rows = [
        price_row("20240110T000000Z", "BBB", dict.fromkeys(["2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05", "2024-01-08"], "1")),
        price_row("20240103T000000Z", "AAA", {"2024-01-02": "1"}),
        price_row("20240110T000000Z", "AAA", {"2024-01-08": "1", "2024-01-04": "1"}),
    ]
    found = reports.price_gaps(models.daily_prices(bronze(spark, rows)))
    assert _rows(found) == [("AAA", D(2024, 1, 3), D(2024, 1, 3), 1), ("AAA", D(2024, 1, 5), D(2024, 1, 5), 1)]


def test_refetch_queue_counts_failures_after_the_last_data(spark):
    profile, at = '{"Symbol": "A", "Name": "a"}', [T(2024, 1, day) for day in range(1, 9)]
    rows = [
        (1, "OVERVIEW", "A", at[0], 200, profile),
        (2, "OVERVIEW", "A", at[1], 500, ""),
        (3, "OVERVIEW", "A", at[1], 200, '{"Symbol": "A"}'),
        (4, "OVERVIEW", "B", at[1], 500, ""),
        (5, "OVERVIEW", "B", at[2], 200, profile),
        (6, "TIME_SERIES_DAILY", "A", at[3], 200, '{"Note": "slow"}'),
        (7, "TIME_SERIES_DAILY", "A", at[4], 200, '{"Time Series (Daily)": []}'),
        (8, "TIME_SERIES_DAILY", "B", at[4], 200, '{"Time Series (Daily)": {}}'),
        (9, "OTHER", "A", at[4], 200, "{}"),
    ]
    found = reports.refetch_queue(spark.createDataFrame(rows, RESPONSES_SCHEMA))
    assert _rows(found) == [
        ("OVERVIEW", "A", "no_data", at[1], 2, at[0]),
        ("TIME_SERIES_DAILY", "A", "no_data", at[4], 2, None),
    ]


def test_schema_inventory_names_every_field_and_type(spark):
    series = '{"Meta Data": {"Size": 1.5}, "Time Series (Daily)": {"2024-01-02": {"o": "1", "v": 2}, "2024-01-03": {"o": "3"}, "x": 7}}'
    prices = [("20240103T000000Z", "t", "F", "A", series), ("bad", "t", "F", "A", '{"Meta Data": [true]}'), ("bad", "t", "F", "A", "[1]")]
    twice = '{"a": null, "b": true, "o": {"k": 1, "k": 2}, "s": "{"}'
    found = reports.payload_schema_inventory(audits.both_tables(bronze(spark, [("20240102T000000Z", "t", "F", "A", twice)]), bronze(spark, prices)))
    second, third = T(2024, 1, 2), T(2024, 1, 3)
    daily = "time_series_daily"
    assert {tuple(row) for row in found.collect() if row.field not in ("a", "b")} == {
        ("overview", "payload", "o", "object", 1, second, second),
        ("overview", "payload", "s", "string", 1, second, second),
        (daily, "payload", "Meta Data", "object", 1, third, third),
        (daily, "payload", "Meta Data", "array", 1, None, None),
        (daily, "payload", "Time Series (Daily)", "object", 1, third, third),
        (daily, "meta", "Size", "number", 1, third, third),
        (daily, "bar", "o", "string", 1, third, third),
        (daily, "bar", "v", "number", 1, third, third),
    }


def test_field_coverage_tells_absent_from_null(spark):
    first = profile_row("20240102T010000Z", "AAA", Sector=None, Industry="None", Name=...)
    rows = [first, first, profile_row("20240102T020000Z", "BBB", Sector="none", Exchange={"x": 1}), profile_row("?", "CCC"), profile_row("?", "D", payload={})]
    found = {(r.load_date, r.field): tuple(r)[2:] for r in reports.profile_field_coverage(bronze(spark, rows)).collect()}
    day = D(2024, 1, 2)
    assert len(found) == 16
    assert found[day, "Sector"] == (2, 0, 1, 0, 0.5) and found[day, "Industry"] == (2, 0, 0, 1, 0.5)
    assert found[day, "Name"] == (2, 1, 0, 0, 0.5) and found[day, "Exchange"] == (2, 0, 0, 0, 0.0)
    assert found[None, "MarketCapitalization"] == (1, 1, 0, 0, 1.0)


def test_bars_are_numbered_by_the_pull_that_first_carried_them(spark):
    closes = [("20240103T000000Z", "1"), ("20240104T000000Z", "2"), ("20240105T000000Z", "1.0"), ("?", "3"), ("20240104T000000Z", "4")]
    rows = [price_row(stamp, "AAA", {"2024-01-02": close}) for stamp, close in closes]
    found = reports.restated_bar_history(models.price_observations(bronze(spark, rows)))
    assert nsorted((r.bar_no, int(r.close_price), r.first_pulled_at) for r in found.collect()) == [
        (1, 3, None),
        (2, 1, T(2024, 1, 3)),
        (3, 2, T(2024, 1, 4)),
        (3, 4, T(2024, 1, 4)),
    ]


def test_lifecycle_shows_listings_and_delistings(spark):
    market = dict.fromkeys(_days("2024-01-01", 130), "1")
    rows = [
        price_row("20240601T000000Z", "OLD", market),
        # Cut to the usual length, then whole; gone after the 10th of April.
        price_row("20240410T220000Z", "NEW", dict.fromkeys(_days("2024-01-02", 100), "1")),
        price_row("20240411T220000Z", "NEW", dict.fromkeys(_days("2024-01-02", 99), "1")),
        price_row("20240412T220000Z", "NEW", {"2024-04-10": "1"}),
        price_row("?", "NEW", {"2024-04-10": "1"}),
    ]
    found = {r.symbol: tuple(r)[1:] for r in reports.symbol_lifecycle(bronze(spark, rows)).collect()}
    assert found["OLD"] == (D(2024, 1, 1), D(2024, 5, 9), None, None)
    assert found["NEW"] == (D(2024, 1, 2), D(2024, 4, 10), T(2024, 4, 11, 22), T(2024, 4, 12, 22))


def test_periods_skip_missing_prices_but_count_their_days(spark):
    schema = "symbol string, price_date date, open_price decimal(38,9), high_price decimal(38,9), low_price decimal(38,9), close_price decimal(38,9), volume bigint"
    rows = [
        ("A", D(2024, 1, 31), None, Decimal(5), None, Decimal(2), 10),
        ("A", D(2024, 2, 1), Decimal(3), Decimal(4), None, None, None),
        ("A", D(2024, 2, 5), Decimal(7), None, None, None, 1),
    ]
    found = reports.period_bars(spark.createDataFrame(rows, schema))
    assert _rows(found) == [
        ("A", "month", D(2024, 1, 1), None, 5, None, 2, 10, 1),
        ("A", "month", D(2024, 2, 1), 3, 4, None, None, 1, 2),
        ("A", "week", D(2024, 1, 29), 3, 5, None, 2, 10, 2),
        ("A", "week", D(2024, 2, 5), 7, None, None, None, 1, 1),
    ]


def test_sector_growth_uses_only_what_was_known_before_the_day(spark):
    prices = [
        price_row("20240110T000000Z", "AAA", {"2024-01-02": "10", "2024-01-03": "11", "2024-01-04": "22"}),
        price_row("20240110T000000Z", "BBB", {"2024-01-02": "10", "2024-01-03": "20", "2024-01-05": "20"}),
    ]
    profiles = [
        profile_row("20240102T000000Z", "AAA", Sector="X", MarketCapitalization="300"),
        profile_row("20240102T000000Z", "AAA", Sector="Y", MarketCapitalization=None),
        profile_row("20240102T000000Z", "BBB", Sector="X", MarketCapitalization="100"),
        # At midnight, so known only on the next day.
        profile_row("20240104T000000Z", "AAA", Sector="Z", MarketCapitalization="1"),
    ]
    found = reports.sector_index(models.daily_prices(bronze(spark, prices)), models.profile_observations(bronze(spark, profiles)))
    third, fourth = sorted(found.collect(), key=lambda r: r.price_date)
    assert tuple(third)[:3] == ("X", D(2024, 1, 3), 2) and third.growth == pytest.approx((1.1 * 300 + 2 * 100) / 400)
    assert tuple(fourth)[:3] == ("X", D(2024, 1, 4), 1) and fourth.growth == pytest.approx(2)
