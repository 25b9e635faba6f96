"""Schedules, risk, the portfolio, fact changes and restored files, on invented pulls checked by plain versions."""

from __future__ import annotations

import datetime as dt
import json
import statistics
from pathlib import Path

import pytest

from marketlake.plans import audits, changes, models, reports
from marketlake.sources.landing import LANDING_SCHEMA, read_landing, write_landing
from marketlake.sources.tables import VersionedTable
from tests.conftest import bronze, nsorted, price_row, profile_row

D, T = dt.date, dt.datetime


def test_fetch_schedule_starts_with_the_oldest_data(spark):
    overview = [
        profile_row("20240105T000000Z", "B"),
        profile_row("20240109T000000Z", "B", payload={"Information": "made-up notice"}),
        profile_row("20240103T000000Z", "A"),
    ]
    prices = [price_row("20240103T000000Z", "A", {"2024-01-02": "1"}), price_row("20240103T000000Z", "C", payload={})]
    tagged = audits.both_tables(bronze(spark, overview), bronze(spark, prices))
    found = reports.fetch_schedule(tagged, "2025-01-02 00:00:00", per_day=4, pause=13).orderBy("request_no").collect()
    daily, profile, old, start = "TIME_SERIES_DAILY", "OVERVIEW", T(2024, 1, 3), T(2025, 1, 2)
    order = [(daily, "B", None), (daily, "C", None), (profile, "C", None), (daily, "A", old), (profile, "A", old), (profile, "B", T(2024, 1, 5))]
    assert [tuple(row) for row in found] == [
        (*request, n + 1, start + dt.timedelta(days=n // 4, seconds=13 * (n % 4))) for n, request in enumerate(order)
    ]


def test_symbol_risk_against_plain_python(spark):
    days = [f"2024-01-0{n}" for n in range(1, 8)]
    closes = {
        "A": dict(zip(days, [10, 12, 9, 9, 15, 6, 7])),
        "B": {days[0]: 5, days[1]: 6, days[3]: 3, days[4]: 4, days[5]: 5},
        "C": {days[2]: 8},
    }
    rows = [price_row("20240110T000000Z", s, {d: str(c) for d, c in own.items()}) for s, own in closes.items()]
    growth = {
        s: {d: own[d] / own[before] for before, d in zip(days, days[1:]) if d in own and before in own} for s, own in closes.items()
    }
    market = {d: statistics.mean(g[d] for g in growth.values() if d in g) for d in days[1:]}
    found = {row.symbol: row for row in reports.symbol_risk(models.daily_prices(bronze(spark, rows))).collect()}
    assert found.keys() == closes.keys()
    assert tuple(found["C"])[1:] == (0, None, None, 0.0)
    for symbol in ("A", "B"):
        own, series = growth[symbol], list(closes[symbol].values())
        beta = statistics.linear_regression([market[d] for d in own], list(own.values())).slope
        drop = max(1 - b / a for i, a in enumerate(series) for b in series[i:])
        assert tuple(found[symbol])[1:] == pytest.approx((len(own), statistics.stdev(own.values()), beta, drop))


def test_portfolio_uses_only_what_was_known_before_the_month(spark):
    prices = [
        price_row("20240410T000000Z", "A", {"2024-01-30": "10", "2024-02-20": "20", "2024-03-01": "30"}),
        price_row("20240410T000000Z", "B", {"2024-01-31": "10", "2024-03-04": "5"}),
        price_row("20240410T000000Z", "C", {"2024-01-31": "10", "2024-02-28": "40"}),
    ]
    overview = [
        profile_row("20240110T000000Z", "A", MarketCapitalization="300"),
        profile_row("20240110T000000Z", "B", MarketCapitalization="200"),
        profile_row("20240110T000000Z", "C", MarketCapitalization="100"),
        # Too late for February.
        profile_row("20240201T000000Z", "C", MarketCapitalization="900"),
    ]
    daily, profiles = models.daily_prices(bronze(spark, prices)), models.profile_observations(bronze(spark, overview))
    found = reports.portfolio_backtest(daily, profiles, size=2).orderBy("month").collect()
    # February: A doubles, B has no bar. March: C has no bar, A grows by half.
    assert [tuple(row) for row in found] == [(D(2024, 2, 1), 2, 1.5, 1.5), (D(2024, 3, 1), 2, 1.25, 1.875)]


def test_fact_changes_bring_a_copy_up_to_date(spark, workdir):
    old = [price_row("20240103T000000Z", "A", {"2024-01-01": "1", "2024-01-02": "2"})]
    new = [*old, price_row("20240104T000000Z", "A", {"2024-01-02": "3", "2024-01-03": "4"})]
    profiles = [profile_row("20240101T000000Z", "A")]
    earlier, later = (models.price_facts(bronze(spark, rows), bronze(spark, profiles)) for rows in (old, new))
    copy = VersionedTable(spark, f"{workdir}/facts")
    copy.create(earlier)
    found = changes.fact_changes(copy.read(), later)
    assert {(row.price_date, row.change) for row in found.collect()} == {(D(2024, 1, 2), "updated"), (D(2024, 1, 3), "inserted")}
    published = VersionedTable(spark, f"{workdir}/changes")
    published.create(found)
    for _ in range(2):
        changes.apply_changes(copy, published.read())
        assert nsorted(map(tuple, copy.read().collect())) == nsorted(map(tuple, later.collect()))


def test_hidden_files_of_other_writers_are_read(spark, workdir):
    folder = Path(workdir, "landing", "overview")
    folder.mkdir(parents=True)
    for name in ("A_1.json", "_B_1.json", ".C 1.json"):
        Path(folder, name).write_text(f'"{name} é"', encoding="utf-8")
    found = {(row.path, row.content) for row in read_landing(spark, f"{workdir}/landing").collect()}
    assert found == {(f"overview/{name}", f'"{name} é"') for name in ("A_1.json", "_B_1.json", ".C 1.json")}


def test_written_files_are_read_by_name(spark, workdir):
    # Invented files; the names include ones that Spark does not list and one that looks encoded.
    names = ["overview/A_1.json", "overview/_B.json", "time_series_daily/.C.json", "overview/50%25.json", "overview/a b+c.json"]
    files = spark.createDataFrame([(name, f"text of {name}, ü") for name in names], LANDING_SCHEMA)
    write_landing(files, f"{workdir}/area").write.parquet(f"{workdir}/written")
    spark.createDataFrame([("overview/later.json", "{}")], LANDING_SCHEMA).transform(write_landing, f"{workdir}/area").collect()
    got = read_landing(spark, f"{workdir}/area", spark.read.parquet(f"{workdir}/written"))
    assert sorted(got.collect()) == sorted(files.collect())
