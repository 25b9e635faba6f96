"""Single edge cases of the models, each on a few invented rows."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.plans import audits, models
from marketlake.plans.checks import check_model
from marketlake.sources import landing
from marketlake.sources import raw as raw_tables
from tests.conftest import JOB_FAILURES, bronze, price_row, profile_row

T = dt.datetime


def _facts(spark, price_rows, profile_rows):
    return models.price_facts(bronze(spark, price_rows), bronze(spark, profile_rows))


def test_bad_market_cap_fails_the_job(spark):
    df = models.latest_profiles(bronze(spark, [profile_row("20240102T210000Z", "AAA", MarketCapitalization="None")]))
    with pytest.raises(JOB_FAILURES):
        df.write.format("noop").mode("overwrite").save()


def test_bad_series_date_fails_the_job(spark):
    df = models.daily_prices(bronze(spark, [price_row("20240102T210000Z", "AAA", {"2024-13-01": "1"})]))
    with pytest.raises(JOB_FAILURES):
        df.write.format("noop").mode("overwrite").save()


def test_invalid_price_payload_fails_the_job(spark):
    df = models.daily_prices(bronze(spark, [("20240102T210000Z", "t", "TIME_SERIES_DAILY", "AAA", '{"Time')]))
    with pytest.raises(JOB_FAILURES):
        df.write.format("noop").mode("overwrite").save()


def test_newest_bar_wins_whole_even_with_null_close(spark):
    old = price_row("20240102T210000Z", "AAA", {"2024-01-02": "10"})
    new = price_row(
        "20240103T210000Z",
        "AAA",
        payload={"Time Series (Daily)": {"2024-01-02": {"1. open": "9", "2. high": "9", "3. low": "9", "5. volume": "5"}}},
    )
    rows = models.daily_prices(bronze(spark, [old, new])).collect()
    assert len(rows) == 1 and rows[0].close_price is None and rows[0].volume == 5
    report = {r.columns: r.status for r in check_model(models.daily_prices(bronze(spark, [old, new])), "stg_daily_prices").collect()}
    assert report["close_price"] == "error"


def test_symbol_only_profile_is_one_all_null_version(spark):
    df = bronze(spark, [profile_row("20240102T210000Z", "AAA", payload={"Symbol": "AAA"})])
    rows = models.company_history(df).collect()
    assert len(rows) == 1
    assert rows[0].company_name is None and rows[0].market_cap is None and rows[0].is_current


def test_unreadable_stamp_doubles_earlier_prices(spark):
    profiles = [
        profile_row("junk", "AAA", MarketCapitalization="1"),
        profile_row("20240105T210000Z", "AAA", MarketCapitalization="2"),
    ]
    facts = _facts(spark, [price_row("20240106T210000Z", "AAA", {"2024-01-02": "1"})], profiles).collect()
    assert len(facts) == 2
    dup = audits.fact_key_duplicates(_facts(spark, [price_row("20240106T210000Z", "AAA", {"2024-01-02": "1"})], profiles)).collect()
    assert [(r.fact_rows, r.null_start_rows) for r in dup] == [(2, 1)]


def test_two_profiles_in_one_second_give_a_zero_length_version(spark):
    profiles = [
        profile_row("20240105T210000Z", "AAA", MarketCapitalization="1"),
        profile_row("20240105T210000Z", "AAA", MarketCapitalization="2"),
    ]
    rows = models.company_history(bronze(spark, profiles)).collect()
    assert len(rows) == 2
    assert sum(r.dbt_valid_from == r.dbt_valid_to for r in rows) == 1
    assert sum(r.is_current for r in rows) == 1


def test_price_before_epoch_has_no_profile(spark):
    facts = _facts(spark, [price_row("20240106T210000Z", "AAA", {"1969-12-31": "1"})], [profile_row("20240105T210000Z", "AAA")]).collect()
    assert len(facts) == 1 and facts[0].company_name is None


def test_symbols_compare_exactly(spark):
    facts = _facts(spark, [price_row("20240106T210000Z", "aaa", {"2024-01-02": "1"})], [profile_row("20240105T210000Z", "AAA")])
    assert facts.collect()[0].company_name is None
    reasons = audits.unmatched_prices(audits.matched_facts(
        models.daily_prices(bronze(spark, [price_row("20240106T210000Z", "aaa", {"2024-01-02": "1"})])),
        models.effective_history(bronze(spark, [profile_row("20240105T210000Z", "AAA")])),
    ), models.company_history(bronze(spark, [profile_row("20240105T210000Z", "AAA")])).select("ticker")).collect()
    assert [r.reason for r in reasons] == ["near_miss"]


def test_no_prices_fails_the_row_count_rule(spark):
    facts = _facts(spark, [price_row("20240106T210000Z", "AAA", payload={})], [profile_row("20240105T210000Z", "AAA")])
    report = {r.check: r for r in check_model(facts, "fct_daily_prices").collect()}
    assert report["row_count"].failures == 1 and report["row_count"].status == "error"


def test_return_to_earlier_state_is_a_new_version(spark):
    profiles = [
        profile_row("20240101T000000Z", "AAA", Sector="A"),
        profile_row("20240102T000000Z", "AAA", Sector="B"),
        profile_row("20240103T000000Z", "AAA", Sector="A"),
    ]
    rows = sorted((r.dbt_valid_from, r.sector) for r in models.company_history(bronze(spark, profiles)).collect())
    assert [s for _, s in rows] == ["A", "B", "A"]


def test_run_started_by_unreadable_stamp_starts_at_first_readable_time(spark):
    profiles = [
        profile_row("N/A", "AAA", Sector="A"),
        profile_row("20240102T000000Z", "AAA", Sector="A"),
        profile_row("20240103T000000Z", "AAA", Sector="B"),
    ]
    rows = sorted((r.dbt_valid_from, r.sector) for r in models.company_history(bronze(spark, profiles)).collect())
    assert rows == [(T(2024, 1, 2), "A"), (T(2024, 1, 3), "B")]


def _odd_payloads():
    """Made-up price payloads with single odd values among good ones."""
    good = '"2024-01-02": {"1. open": "1", "4. close": "2", "5. volume": "3"}'
    series = [
        f'{good}, "2024-01-03": "oops"',
        f'{good}, "2024-01-03": null',
        f'{good}, "2024-01-03": {{"1. open": {{"x": 1}}, "4. close": [1], "5. volume": 7}}',
        f'{good}, "2024-01-03": {{"1. open": "9"}}',
    ]
    return ['{"Note": 1, "Note": 2, "Time Series (Daily)": {%s}}' % days for days in series]


def test_one_odd_day_loses_no_other_bar(spark):
    rows = [("20240104T000000Z", "test", "TIME_SERIES_DAILY", f"S{i}", text) for i, text in enumerate(_odd_payloads())]
    raw = bronze(spark, rows)
    found = {(r.symbol, r.price_date.day): (r.open_price, r.close_price, r.volume) for r in models.daily_prices(raw).collect()}
    assert {key: value for key, value in found.items() if key[1] == 2} == {(f"S{i}", 2): (1, 2, 3) for i in range(4)}
    assert [found[f"S{i}", 3] for i in range(4)] == [(None,) * 3, (None,) * 3, (None, None, 7), (9, None, None)]
    assert audits.cast_failures(bronze(spark, []), raw).count() == 0


def test_text_in_a_price_fails_the_build_and_is_listed(spark):
    payload = '{"Time Series (Daily)": {"2024-01-02": {"1. open": "{1}"}, "2024-01-03": "oops", "x": {"5. volume": "1.5"}}}'
    raw = bronze(spark, [("20240104T000000Z", "test", "TIME_SERIES_DAILY", "S", payload)])
    with pytest.raises(JOB_FAILURES):
        models.daily_prices(raw).collect()
    found = audits.cast_failures(bronze(spark, []), raw)
    assert sorted((r.field, r.value) for r in found.collect()) == [("1. open", "{1}"), ("5. volume", "1.5"), ("date", "x")]


def test_a_repeated_key_does_not_hide_a_profile(spark):
    payload = '{"Symbol": "AAA", "EPS": "1", "EPS": "2", "Name": "A", "MarketCapitalization": %s}'
    raw = bronze(spark, [("20240104T000000Z", "test", "OVERVIEW", "AAA", payload % "123")])
    assert [(r.ticker, r.company_name, r.market_cap) for r in models.latest_profiles(raw).collect()] == [("AAA", "A", 123)]
    assert audits.payload_parse_failures(raw, bronze(spark, [])).count() == 0
    broken = bronze(spark, [("20240104T000000Z", "test", "OVERVIEW", "AAA", payload % "123.0")])
    with pytest.raises(JOB_FAILURES):
        models.latest_profiles(broken).collect()
    assert [r.value for r in audits.cast_failures(broken, bronze(spark, [])).collect()] == ["123.0"]


def test_a_repeated_key_in_a_body_stops_no_response(spark):
    bodies = ['{"Symbol": "AAA", "EPS": 1, "EPS": 2}', ' {\n "Symbol": "BBB"}\n', "[]", '"text"']
    rows = [(i, "OVERVIEW", f"S{i}", dt.datetime(2024, 1, 2), 200, body) for i, body in enumerate(bodies)]
    triaged = landing.triage_responses(spark.createDataFrame(rows, raw_tables.RESPONSES_SCHEMA))
    read = {r.symbol: r for r in landing.read_envelopes(landing.landing_files_from(triaged)).collect()}
    assert {r.status for r in read.values()} == {"ok"}
    assert [read[f"S{i}"].data_json for i in range(4)] == ['{"Symbol":"AAA","EPS":1,"EPS":2}', '{"Symbol":"BBB"}', "[]", '"text"']
