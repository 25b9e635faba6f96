"""Data-quality rules and their evaluation.

A rule names a check, the columns it applies to and a severity (``error`` by
default, or ``warn``). ``run_checks`` evaluates a list of rules over one
model and reports one row per rule: how many failures it found and its
status, ``pass`` when there are none and otherwise its severity.

Row-level rules of a model are evaluated together in one aggregation; each
key rule (uniqueness, accepted values) is one grouped aggregation, whose
partial aggregation keeps a frequent key from reaching one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "model string, check string, columns string, severity string, failures bigint, status string"


@dataclass(frozen=True)
class Rule:
    check: str
    columns: tuple[str, ...]
    severity: str = "error"
    values: tuple = field(default=())
    low: object = None
    high: object = None

    @property
    def label(self) -> str:
        return ",".join(self.columns)


def not_null(column: str, severity: str = "error") -> Rule:
    """Fails once per row where ``column`` is NULL."""
    return Rule("not_null", (column,), severity)


def unique(column: str, severity: str = "error") -> Rule:
    """Fails once per non-NULL value that occurs more than once."""
    return Rule("unique", (column,), severity)


def accepted_values(column: str, values: Sequence[str], severity: str = "error") -> Rule:
    """Fails once per distinct non-NULL value outside ``values`` (exact text)."""
    return Rule("accepted_values", (column,), severity, values=tuple(values))


def unique_combination(columns: Sequence[str], severity: str = "error") -> Rule:
    """Fails once per combination of ``columns`` held by several rows; NULLs group together."""
    return Rule("unique_combination", tuple(columns), severity)


def between(column: str, low, high, severity: str = "error") -> Rule:
    """Fails once per row outside ``[low, high]``; NULL passes."""
    return Rule("between", (column,), severity, low=low, high=high)


def row_count(low: int = 1, high: int | None = None, severity: str = "error") -> Rule:
    """Fails once when the row count is outside ``[low, high]``."""
    return Rule("row_count", (), severity, low=low, high=high)


def _row_failures(rule: Rule) -> Column:
    if rule.check == "not_null":
        return F.count_if(F.col(rule.columns[0]).isNull())
    if rule.check == "between":
        c = F.col(rule.columns[0])
        return F.count_if((c < F.lit(rule.low)) | (c > F.lit(rule.high)))
    if rule.check == "row_count":
        n = F.count(F.lit(1))
        bad = n < F.lit(rule.low) if rule.low is not None else F.lit(False)
        if rule.high is not None:
            bad = bad | (n > F.lit(rule.high))
        return F.when(bad, F.lit(1)).otherwise(F.lit(0))
    raise ValueError(f"not a row-level rule: {rule.check}")


def _key_failures(df: DataFrame, rule: Rule) -> DataFrame:
    cols = list(rule.columns)
    if rule.check == "unique":
        dup = df.where(F.col(cols[0]).isNotNull()).groupBy(*cols).count().where(F.col("count") > 1)
        return dup.agg(F.count(F.lit(1)).alias("failures"))
    if rule.check == "unique_combination":
        dup = df.groupBy(*cols).count().where(F.col("count") > 1)
        return dup.agg(F.count(F.lit(1)).alias("failures"))
    if rule.check == "accepted_values":
        c = F.col(cols[0])
        bad = df.where(c.isNotNull() & ~c.isin(*rule.values)).select(c.alias("_value")).distinct()
        return bad.agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(f"unknown rule: {rule.check}")


def _meta(model: str, rule: Rule) -> list[Column]:
    return [
        F.lit(model).alias("model"),
        F.lit(rule.check).alias("check"),
        F.lit(rule.label).alias("columns"),
        F.lit(rule.severity).alias("severity"),
    ]


def _with_status(report: DataFrame) -> DataFrame:
    return report.withColumn(
        "status",
        F.when(F.col("failures").isNull(), F.lit("skipped"))
        .when(F.col("failures") == 0, F.lit("pass"))
        .otherwise(F.col("severity")),
    )


def run_checks(df: DataFrame, model: str, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` over ``df`` and report one row per rule."""
    parts: list[DataFrame] = []
    row_rules = [r for r in rules if r.check in ("not_null", "between", "row_count")]
    if row_rules:
        counts = df.agg(*[_row_failures(r).cast("bigint").alias(f"_f{i}") for i, r in enumerate(row_rules)])
        rows = F.array(
            *[
                F.struct(*_meta(model, r), F.col(f"_f{i}").alias("failures"))
                for i, r in enumerate(row_rules)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    for r in rules:
        if r in row_rules:
            continue
        parts.append(
            _key_failures(df, r).select(*_meta(model, r), F.col("failures").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _with_status(out)


def skipped(spark, model: str, rules: Sequence[Rule]) -> DataFrame:
    """Report rows for rules that did not run: NULL failures, status ``skipped``."""
    rows = [(model, r.check, r.label, r.severity, None) for r in rules]
    df = spark.createDataFrame(rows, "model string, check string, columns string, severity string, failures bigint")
    return _with_status(df)


def has_errors(report: DataFrame) -> bool:
    """True when an error-severity rule failed or was skipped."""
    bad = report.where((F.col("severity") == "error") & (F.col("status") != "pass"))
    return not bad.isEmpty()
