"""Triage, landing files, envelopes and raw-table loads."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from marketlake.sources import landing
from marketlake.sources.tables import small_table

RESP = "request_id bigint, function string, symbol string, fetched_at timestamp, http_status int, body string"
T0 = dt.datetime(2024, 1, 2, 21, 0, 0, 123456)


def _responses(spark):
    # Invented API responses, one per triage outcome and then some.
    rows = [
        (1, "OVERVIEW", "AAA", T0, 200, json.dumps({"Symbol": "AAA", "Name": "Ålder"})),
        (2, "OVERVIEW", "BBB", T0, 200, json.dumps({"Error Message": "bad", "Note": "x"})),
        (3, "OVERVIEW", "CCC", T0, 200, json.dumps({"Note": None})),
        (4, "TIME_SERIES_DAILY", "DDD", T0, 200, "{}"),
        (5, "TIME_SERIES_DAILY", "EEE", T0, 200, '{"Meta Data": {"1. Inf'),
        (6, "OVERVIEW", "FFF", T0, 500, "<html>down</html>"),
        (7, "OVERVIEW", "GGG", T0, 200, json.dumps({"note": "lower-case key is data"})),
        (8, "OVERVIEW", "AAA", T0 + dt.timedelta(microseconds=1), 200, json.dumps({"Symbol": "AAA", "Name": "newer"})),
    ]
    return spark.createDataFrame(rows, RESP)


def test_triage_outcomes(spark):
    got = {r.request_id: r.outcome for r in landing.triage_responses(_responses(spark)).collect()}
    assert got == {
        1: "accepted",
        2: "api_error",
        3: "rate_limited",
        4: "accepted",
        5: "invalid_json",
        6: "http_error",
        7: "accepted",
        8: "accepted",
    }


def test_landing_round_trip(spark, workdir):
    triaged = landing.triage_responses(_responses(spark))
    paths = {r.request_id: r.landed_path for r in landing.with_landing_paths(triaged).collect()}
    assert paths[1] == paths[8] == "overview/AAA_20240102T210000Z.json"
    assert paths[2] is None and paths[6] is None

    root = f"{workdir}/landing"
    written = landing.write_landing(landing.landing_files_from(triaged), root).collect()
    assert len(written) == 3
    assert not [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".tmp")]

    files = landing.read_landing(spark, root)
    env = {r.path: r for r in landing.read_envelopes(files).collect()}
    assert set(env) == {
        "overview/AAA_20240102T210000Z.json",
        "time_series_daily/DDD_20240102T210000Z.json",
        "overview/GGG_20240102T210000Z.json",
    }
    aaa = env["overview/AAA_20240102T210000Z.json"]
    assert aaa.status == "ok" and aaa.ingested_at == "20240102T210000Z" and aaa.function == "OVERVIEW"
    assert json.loads(aaa.data_json) == {"Symbol": "AAA", "Name": "newer"}


def test_missing_landing_folder_reads_empty(spark, workdir):
    assert landing.read_landing(spark, f"{workdir}/nowhere").count() == 0


# Made-up landing files: valid, escaped unicode, nested, temporary, wrong folder, broken.
LANDING = [
    ("overview/AAA_1.json", '{\n "_ingested_at": "20240102T210000Z", "_source": "s", "_function": "OVERVIEW",\n "_symbol": "AAA", "data": {"Symbol": "AAA", "Name": "Z\\u00fcrich"}}'),
    ("overview/BBB_1.json", '{"_ingested_at": "20240102T210000Z", "_source": "s", "_function": "OVERVIEW", "_symbol": "BBB", "data": {"Symbol": "BBB", "Name": "Zürich"}}'),
    ("overview/archive/CCC_1.json", "{}"),
    ("overview/DDD_1.json.tmp", "{}"),
    ("time_series_intraday/EEE_1.json", "{}"),
    ("overview/notes_1.txt", "not json"),
    ("notes.json", "{}"),
]


def test_inventory_and_envelopes(spark):
    df = spark.createDataFrame(LANDING, "path string, content string")
    reasons = {r.path: r.reason for r in landing.classify_paths(df).collect()}
    assert reasons == {
        "overview/AAA_1.json": "eligible",
        "overview/BBB_1.json": "eligible",
        "overview/archive/CCC_1.json": "nested",
        "overview/DDD_1.json.tmp": "wrong_extension",
        "time_series_intraday/EEE_1.json": "unknown_folder",
        "overview/notes_1.txt": "wrong_extension",
        "notes.json": "unknown_folder",
    }
    env = {r.path: r for r in landing.read_envelopes(df).collect()}
    assert set(env) == {"overview/AAA_1.json", "overview/BBB_1.json"}
    assert json.loads(env["overview/AAA_1.json"].data_json)["Name"] == json.loads(env["overview/BBB_1.json"].data_json)["Name"]


@pytest.mark.parametrize(
    "content,status",
    [
        ('{"_ingested_at": "x", "_source": "s", "_function": "OVERVIEW", "_symbol": null, "data": {}}', "ok"),
        ('{"_ingested_at": "x", "_source": "s", "_function": "OVERVIEW", "data": {}}', "missing_key"),
        ('{"_ingested_at": "x", "_source"', "invalid_json"),
    ],
)
def test_envelope_status(spark, content, status):
    df = spark.createDataFrame([("overview/A.json", content)], "path string, content string")
    assert landing.read_envelopes(df).first().status == status


def test_many_small_landing_files_share_a_few_tasks(spark, workdir):
    names = [f"overview/A_{n}.json" for n in range(60)] + ["overview/_B.json"]
    landing.write_landing(spark.createDataFrame([(name, "{}") for name in names], landing.LANDING_SCHEMA), workdir).collect()
    # A name that Spark's readers pass over, as another program may write it.
    with open(f"{workdir}/overview/.C.json", "w") as file:
        file.write("{}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        files = landing.read_landing(spark, workdir)
        assert sorted(row.path for row in files.collect()) == sorted([*names, "overview/.C.json"])
        assert files.rdd.getNumPartitions() < len(names) / 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_small_table_needs_no_job(spark):
    rows = [(1, "a", None), (None, "b", 2)]
    spark.sparkContext.setJobGroup("small-table", "reading a small table")
    try:
        got = small_table(spark, rows, "n bigint, text string, m int")
        assert got.dtypes == [("n", "bigint"), ("text", "string"), ("m", "int")]
        assert list(map(tuple, got.collect())) == rows
        assert small_table(spark, [], "n bigint").collect() == []
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("small-table")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
