"""Every quality rule passes on clean rows and counts failures as declared."""

from __future__ import annotations

from marketlake.operators.quality import (
    accepted_values,
    between,
    not_null,
    row_count,
    run_checks,
    unique,
    unique_combination,
)

ROWS = [
    ("a", 1, "NYSE", 5),
    ("a", 1, "nasdaq", 5),
    ("b", None, " NYSE", 20),
    (None, 2, None, -1),
    (None, 2, "OTC", None),
]


def _report(spark, rules, rows=ROWS):
    df = spark.createDataFrame(rows, "k string, n int, ex string, v int")
    return {(r.check, r.columns): r for r in run_checks(df, "m", rules).collect()}


def test_rule_failures(spark):
    rules = [
        not_null("k"),
        unique("k"),
        accepted_values("ex", ["NYSE", "NASDAQ"], severity="warn"),
        unique_combination(["k", "n"]),
        between("v", 0, 10, severity="warn"),
        row_count(1),
    ]
    r = _report(spark, rules)
    assert r[("not_null", "k")].failures == 2 and r[("not_null", "k")].status == "error"
    # 'a' twice; NULLs are not values.
    assert r[("unique", "k")].failures == 1
    # nasdaq, ' NYSE', OTC; NULL passes.
    assert r[("accepted_values", "ex")].failures == 3 and r[("accepted_values", "ex")].status == "warn"
    # (a, 1) twice and (NULL, 2) twice: NULLs group together.
    assert r[("unique_combination", "k,n")].failures == 2
    # 20 and -1; NULL passes.
    assert r[("between", "v")].failures == 2
    assert r[("row_count", "")].failures == 0 and r[("row_count", "")].status == "pass"


def test_rules_pass_on_clean_rows(spark):
    rows = [("a", 1, "NYSE", 0), ("b", 2, "NASDAQ", 10)]
    rules = [not_null("k"), unique("k"), accepted_values("ex", ["NYSE", "NASDAQ"]), unique_combination(["k", "n"]), between("v", 0, 10), row_count(1)]
    assert {r.status for r in _report(spark, rules, rows).values()} == {"pass"}


def test_row_count_on_empty(spark):
    r = _report(spark, [row_count(1)], [])
    assert r[("row_count", "")].failures == 1 and r[("row_count", "")].status == "error"
