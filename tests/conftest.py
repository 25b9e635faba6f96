"""Shared fixtures: one local Spark session and the sample data folder.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` samples.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from marketlake.session import prepare


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marketlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-tests-"))
    prepare(session)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="marketlake-test-")


# What a failed Spark job raises in Python.
JOB_FAILURES = (PySparkException, Py4JJavaError)

BRONZE = "ingested_at string, source string, function string, symbol string, raw_json string"

# Profile fields of the hand-made test company; invented for the tests.
SAMPLE_PROFILE = {
    "Name": "Alder Works",
    "Sector": "TECH",
    "Industry": "TOOLS",
    "Exchange": "NYSE",
    "Country": "USA",
    "Currency": "USD",
}


def profile_row(stamp, symbol, payload=None, **fields):
    """A raw profile row; ``payload`` replaces the whole payload when given."""
    if payload is None:
        body = {"Symbol": symbol, **SAMPLE_PROFILE}
        for k, v in fields.items():
            if v is ...:
                body.pop(k, None)
            else:
                body[k] = v
    else:
        body = payload
    return (stamp, "test", "OVERVIEW", symbol, json.dumps(body))


def price_row(stamp, symbol, closes=None, payload=None, volume="1000"):
    """A raw price row whose bars have open = high = low = close."""
    if payload is None:
        series = {
            d: {"1. open": c, "2. high": c, "3. low": c, "4. close": c, "5. volume": volume}
            for d, c in (closes or {}).items()
        }
        payload = {"Meta Data": {"2. Symbol": symbol}, "Time Series (Daily)": series}
    return (stamp, "test", "TIME_SERIES_DAILY", symbol, json.dumps(payload))


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def nsorted(rows):
    """Sort tuples that may hold None (None first)."""
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))
