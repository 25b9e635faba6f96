"""Physical plans: no Python on the data path, no nested-loop joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from marketlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir.rstrip('/')}/sf0.001"


@pytest.mark.parametrize(
    "name",
    ["latest_profiles", "daily_prices", "company_history", "price_facts", "restated_bars", "pull_profile_as_of"],
)
def test_no_python_and_no_nested_loops(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"


def test_newest_row_is_limited_before_the_shuffle(spark, root):
    plan = _plan(jobs.daily_prices(spark, root))
    assert plan.count("WindowGroupLimit") >= 2


def _read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(df))


def test_scans_read_only_needed_columns(spark, root):
    assert _read_schemas(jobs.stamp_parse_audit(spark, root)) == ["struct<ingested_at:string>"] * 2
    assert _read_schemas(jobs.daily_prices(spark, root)) == ["struct<ingested_at:string,symbol:string,raw_json:string>"]


def test_filters_reach_the_scan(spark, root):
    from pyspark.sql import functions as F

    from marketlake.plans import models
    from marketlake.sources import raw

    df = models.daily_prices(raw.bronze_prices(spark, root).where(F.col("symbol") == "ZQX"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,ZQX)]" in df._jdf.queryExecution().executedPlan().toString()


def test_facts_read_each_raw_table_once(spark, root):
    facts = jobs.price_facts(spark, root)
    facts.collect()
    final = _plan(facts).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 2


def test_pull_times_are_read_once_per_pull(spark, root):
    plan = _plan(jobs.price_observations(spark, root))
    above, below = plan.split("Generate explode", 1)
    assert "timestamp(" in below and "timestamp(" not in above
