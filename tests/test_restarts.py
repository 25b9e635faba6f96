"""Raw tables that outlive a process, and strict reading of JSON."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from marketlake.functions import is_json
from marketlake.plans import models
from marketlake.sources.landing import read_envelopes, read_landing, write_landing
from marketlake.sources.raw import RESPONSES_SCHEMA
from tests.conftest import JOB_FAILURES, bronze, price_row

LOAD = """
import sys
from pyspark.sql import SparkSession
from marketlake.sources.bronze import RawStore
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate()
rows = spark.createDataFrame([("20240102T210000Z", "test", "OVERVIEW", "A", "{}")], sys.argv[3])
RawStore(spark, sys.argv[1]).append("overview", rows, "first")
"""


VALID = ["null", "1", '"x"', ' {"a": 1, "a": 2} ', "[]"]
INVALID = ["", " ", '{"a":1} x', "{'a':1}", '{"a":', "1,2", '{"a":1}]', '{"a":NaN}', None]


def test_is_json(spark):
    table = spark.createDataFrame([(text,) for text in VALID + INVALID], "text string")
    assert [row[0] for row in table.coalesce(1).select(is_json("text")).collect()] == [True] * len(VALID) + [False] * len(INVALID)


@pytest.mark.parametrize("text", INVALID[:-1])
def test_prices_fail_on_invalid_json(spark, text):
    row = (*price_row("20240102T210000Z", "A", {"2024-01-02": "1.0"})[:4], text)
    with pytest.raises(JOB_FAILURES):
        models.daily_prices(bronze(spark, [row])).collect()


@pytest.mark.parametrize("text", [*VALID, '{"Time Series (Daily)": "none"}', '{"Time Series (Daily)": []}'])
def test_payloads_without_a_series_give_no_bars(spark, text):
    row = (*price_row("20240102T210000Z", "A", {"2024-01-02": "1.0"})[:4], text)
    assert models.daily_prices(bronze(spark, [row])).count() == 0


def test_envelope_data_stays_json_text(spark):
    body = '{"_ingested_at": "x", "_source": "s", "_function": "OVERVIEW", "_symbol": "A", "data": %s}'
    files = [(f"overview/{i}.json", body % data) for i, data in enumerate(['"hello"', "null", '{"a":1}'])]
    rows = read_envelopes(spark.createDataFrame(files, "path string, content string")).orderBy("path").collect()
    assert [row.data_json for row in rows] == ['"hello"', "null", '{"a":1}']
