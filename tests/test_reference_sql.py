"""Each job equals its DuckDB reference SQL on the samples."""

from __future__ import annotations

import pytest

from marketlake import jobs
from marketlake.plans import reference_sql as R
from tests import compare

CASES = {
    "latest_profiles": R.LATEST_PROFILES,
    "daily_prices": R.DAILY_PRICES,
    "company_history": R.COMPANY_HISTORY,
    "price_facts": R.PRICE_FACTS,
    "profile_observations": R.PROFILE_OBSERVATIONS,
    "price_observations": R.PRICE_OBSERVATIONS,
    "effective_history": R.EFFECTIVE_HISTORY,
    "stamp_parse_audit": R.STAMP_PARSE_AUDIT,
    "notice_audit": R.NOTICE_AUDIT,
    "load_day_summary": R.LOAD_DAY_SUMMARY,
    "bronze_duplicate_audit": R.BRONZE_DUPLICATE_AUDIT,
    "payload_parse_failures": R.PAYLOAD_PARSE_FAILURES,
    "symbol_mismatch_audit": R.SYMBOL_MISMATCH_AUDIT,
    "pull_summary": R.PULL_SUMMARY,
    "source_freshness": R.SOURCE_FRESHNESS,
    "freshness_by_symbol": R.FRESHNESS_BY_SYMBOL,
    "exchange_history": R.EXCHANGE_HISTORY,
    "profile_change_log": R.PROFILE_CHANGE_LOG,
    "current_profiles": R.CURRENT_PROFILES,
    "dimension_as_of": R.DIMENSION_AS_OF,
    "market_cap_ranking_as_of": R.MARKET_CAP_RANKING_AS_OF,
    "history_integrity": R.HISTORY_INTEGRITY,
    "daily_market_cap": R.DAILY_MARKET_CAP,
    "exchange_violations": R.EXCHANGE_VIOLATIONS,
    "restated_bars": R.RESTATED_BARS,
    "unmatched_prices": R.UNMATCHED_PRICES,
    "fact_key_duplicates": R.FACT_KEY_DUPLICATES,
    "lookahead_facts": R.LOOKAHEAD_FACTS,
    "symbol_coverage": R.SYMBOL_COVERAGE,
    "pull_profile_as_of": R.PULL_PROFILE_AS_OF,
    "sector_month_summary": R.SECTOR_MONTH_SUMMARY,
    "null_field_rows": R.NULL_FIELD_ROWS,
    "out_of_range_values": R.OUT_OF_RANGE_VALUES,
    "price_facts_as_built_at": R.PRICE_FACTS_AS_BUILT_AT,
    "response_outcome_summary": R.RESPONSE_OUTCOME_SUMMARY,
    "landing_inventory": R.LANDING_INVENTORY,
    "quality_report": R.QUALITY_REPORT,
    "check_not_null": R.CHECK_NOT_NULL,
    "check_unique": R.CHECK_UNIQUE,
    "check_accepted_values": R.CHECK_ACCEPTED_VALUES,
    "check_unique_combination": R.CHECK_UNIQUE_COMBINATION,
    "check_between": R.CHECK_BETWEEN,
    "check_row_count": R.CHECK_ROW_COUNT,
    "valid_payload_filter": R.VALID_PAYLOAD_FILTER,
    "landing_labels": R.LANDING_LABELS,
    "change_flag": R.CHANGE_FLAG,
    "previous_state": R.PREVIOUS_STATE,
    "version_numbers": R.VERSION_NUMBERS,
    "collapse_runs": R.COLLAPSE_RUNS,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    root = f"{data_dir.rstrip('/')}/{request.param}"
    return root, compare.duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, sample, name):
    root, con = sample
    got = compare.spark_rows(getattr(jobs, name)(spark, root))
    want = compare.duck_rows(con, CASES[name])
    assert got == want, compare.diff(got, want)
