"""Column functions: stamps, payload fields and strict casts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import JOB_FAILURES
from marketlake.functions import (
    read_fields,
    pull_time,
    stamp_form,
    strict_bigint,
    strict_date,
    strict_decimal,
)

STAMPS = [
    ("20240102T210000Z", dt.datetime(2024, 1, 2, 21, 0, 0), "compact"),
    ("2024-01-08T21:00:00Z", dt.datetime(2024, 1, 8, 21, 0, 0), "fallback"),
    ("2024-01-08 21:00:00", dt.datetime(2024, 1, 8, 21, 0, 0), "fallback"),
    ("2024-01-08T21:00:00+00:00", dt.datetime(2024, 1, 8, 21, 0, 0), "fallback"),
    ("2024-01-08T21:00:00.5+01:00", dt.datetime(2024, 1, 8, 20, 0, 0, 500000), "fallback"),
    ("2024-01-08", dt.datetime(2024, 1, 8), "fallback"),
    ("20240102T250000Z", None, "unreadable"),
    ("20240231T210000Z", None, "unreadable"),
    ("20240102T210000", None, "unreadable"),
    ("", None, "unreadable"),
    ("unknown", None, "unreadable"),
    ("N/A", None, "unreadable"),
    ("2024", None, "unreadable"),
    ("10:15:00", None, "unreadable"),
    (" 20240102T210000Z", None, "unreadable"),
]


def test_pull_time_and_form(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in STAMPS], "s string")
    got = {r.s: (r.t, r.f) for r in df.select("s", pull_time("s").alias("t"), stamp_form("s").alias("f")).collect()}
    for s, t, f in STAMPS:
        assert got[s] == (t, f), s


def test_fields_read_as_text(spark):
    # Made-up payloads covering every value kind; a key that occurs twice hides nothing.
    text = '{"s": " Mixed Case ", "n": 12, "b": true, "z": null, "o": {"x": 1, "x": 2}, "a": [1], "u": "caf\\u00e9", "f": 123.0, "t": "[1]"}'
    keys = ["s", "n", "b", "z", "o", "a", "u", "missing", "f", "t"]
    df = spark.createDataFrame([(text,), ("{not json",), ("[1]",), (text + " x",)], "j string").select(read_fields("j", *keys).alias("r"))
    rows = [tuple(row) for row in df.select("r.*").collect()]
    assert rows[0] == (" Mixed Case ", "12", "true", None, None, None, "café", None, "123.0", "[1]")
    assert rows[1:] == [(None,) * 10] * 3


@pytest.mark.parametrize(
    "fn,good,value",
    [
        (strict_bigint, "-42", -42),
        (strict_decimal, "10.5", None),
        (strict_date, "2024-02-29", dt.date(2024, 2, 29)),
    ],
)
def test_strict_casts_accept(spark, fn, good, value):
    got = spark.createDataFrame([(good,), (None,)], "s string").select(fn("s").alias("v")).collect()
    if value is not None:
        assert got[0].v == value
    assert got[1].v is None


@pytest.mark.parametrize(
    "fn,bad",
    [
        (strict_bigint, "None"),
        (strict_bigint, "1.5"),
        (strict_bigint, "99999999999999999999"),
        (strict_decimal, "1e5"),
        (strict_decimal, " 12"),
        (strict_date, "2024-01"),
        (strict_date, "2024-02-30"),
        (strict_date, "2024-01-05 10:00"),
    ],
)
def test_strict_casts_fail(spark, fn, bad):
    df = spark.createDataFrame([(bad,)], "s string").select(fn("s").alias("v"))
    with pytest.raises(JOB_FAILURES):
        df.write.format("noop").mode("overwrite").save()


def test_strict_cast_is_not_pruned_away(spark):
    # A failing cast in a column that is written must fail the write.
    df = spark.createDataFrame([("x",)], "s string").select(strict_bigint(F.col("s")).alias("v"))
    with pytest.raises(JOB_FAILURES):
        df.write.format("noop").mode("overwrite").save()


def test_strict_casts_read_their_text_once(spark):
    texts = spark.range(1).select(F.concat(F.lit("1"), F.col("id").cast("string")).alias("c"))
    for cast in (strict_decimal, strict_bigint, strict_date):
        plan = texts.select(cast("c").alias("v"))._jdf.queryExecution().analyzed().toString()
        assert plan.count("try_cast(c#") == 1 and "try_to_date" not in plan
