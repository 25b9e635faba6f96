"""Merging batches into stored models ends equal to a full rebuild."""

from __future__ import annotations

from pathlib import Path

import pytest

from marketlake.plans import incremental, models
from marketlake.plans.incremental import ModelStore
from tests import compare
from tests.conftest import bronze, price_row, profile_row

# Invented pulls; the second batch holds late pulls older than stored ones.
OLD_PROFILES = [
    profile_row("20240101T000000Z", "AAA", Sector="A"),
    profile_row("20240110T000000Z", "AAA", Sector="A"),
    profile_row("20240101T000000Z", "BBB", Sector="X"),
]
NEW_PROFILES = [
    profile_row("20240105T000000Z", "AAA", Sector="B"),
    profile_row("junk", "BBB", Sector="Y"),
    profile_row("20240102T000000Z", "CCC", Sector="Z"),
]
OLD_PRICES = [price_row("20240110T000000Z", "AAA", {"2024-01-02": "1", "2024-01-03": "2"})]
NEW_PRICES = [
    price_row("20240104T000000Z", "AAA", {"2024-01-03": "9"}),
    price_row("20240111T000000Z", "AAA", {"2024-01-03": "3", "2024-02-01": "4"}),
    price_row("20240111T000000Z", "CCC", {"2024-01-03": "5"}),
]


def test_merges_equal_full_rebuild(spark, workdir):
    store = ModelStore(spark, workdir)
    store.build(bronze(spark, OLD_PRICES), bronze(spark, OLD_PROFILES))
    for _ in range(2):
        store.apply(bronze(spark, NEW_PRICES), bronze(spark, NEW_PROFILES))
    prices = bronze(spark, OLD_PRICES + NEW_PRICES)
    overview = bronze(spark, OLD_PROFILES + NEW_PROFILES)
    pairs = [
        (store.prices.read(), models.daily_prices(prices)),
        (store.history.read().select(*models.HISTORY_COLUMNS), models.company_history(overview)),
        (store.profiles.read(), models.latest_profiles(overview)),
        (store.facts.read().select(*models.FACT_COLUMNS), models.price_facts(prices, overview)),
    ]
    for got, want in pairs:
        a, b = compare.spark_rows(got), compare.spark_rows(want.select(*got.columns))
        assert a == b, compare.diff(a, b)


def test_merged_prices_are_written_once(spark, workdir, monkeypatch):
    copies = []
    monkeypatch.setattr(incremental, "materialize", lambda df, purpose: copies.append(purpose) or df)
    store = ModelStore(spark, workdir)
    for batch in (OLD_PRICES, NEW_PRICES):
        touched = store.merge_prices(bronze(spark, batch))
        assert {row.symbol for row in touched.collect()} == {row[3] for row in batch}
    assert compare.spark_rows(store.prices.read()) == compare.spark_rows(models.daily_prices(bronze(spark, OLD_PRICES + NEW_PRICES)))
    assert copies == []


def test_a_write_that_stopped_half_way_changes_nothing(spark, workdir):
    store = ModelStore(spark, workdir)
    # What a first write leaves behind when it stops before its version is current.
    Path(store.prices.path, "v-stopped", "_temporary").mkdir(parents=True)
    assert not store.prices.exists()
    store.merge_prices(bronze(spark, OLD_PRICES))
    before = compare.spark_rows(store.prices.read())
    folder = Path(store.prices.path, "v-stopped-too")
    folder.mkdir()
    (folder / "part-0.parquet").write_bytes(b"half a file, made up for the test")
    Path(store.prices.path, "current", "_temporary").mkdir()
    assert compare.spark_rows(store.prices.read()) == before
    with pytest.raises(FileExistsError):
        store.prices.create(models.daily_prices(bronze(spark, NEW_PRICES)))
    store.merge_prices(bronze(spark, NEW_PRICES))
    assert compare.spark_rows(store.prices.read()) == compare.spark_rows(models.daily_prices(bronze(spark, OLD_PRICES + NEW_PRICES)))


def test_a_table_without_rows_can_be_stored(spark, workdir):
    store = ModelStore(spark, workdir)
    store.build(bronze(spark, []), bronze(spark, []))
    assert store.prices.exists() and store.facts.read().count() == 0
    store.apply(bronze(spark, OLD_PRICES), bronze(spark, OLD_PROFILES))
    assert store.facts.read().count() == 2
