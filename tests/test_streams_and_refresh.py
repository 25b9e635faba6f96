"""Streaming loads and the resumable refresh, on small invented inputs."""

from __future__ import annotations

import datetime as dt
import json

from marketlake.plans import models
from marketlake.plans.incremental import ModelStore
from marketlake.streaming import jobs as streams
from tests import compare
from tests.conftest import BRONZE, bronze, price_row, profile_row

RESP = "request_id bigint, function string, symbol string, fetched_at timestamp, http_status int, body string"


def _envelope(path, symbol, stamp):
    # Invented landing file.
    body = {"_ingested_at": stamp, "_source": "test", "_function": "OVERVIEW", "_symbol": symbol, "data": {"Symbol": symbol}}
    return (path, json.dumps(body))


def test_model_stream_equals_rebuild(spark, workdir):
    prices = [
        price_row("20240110T000000Z", "AAA", {"2024-01-02": "1", "2024-01-03": "2"}),
        price_row("20240104T000000Z", "AAA", {"2024-01-03": "9"}),
    ]
    profiles = [
        profile_row("20240101T000000Z", "AAA", Sector="A"),
        profile_row("20240105T000000Z", "AAA", Sector="B"),
        profile_row("20240103T000000Z", "AAA", Sector="C"),
    ]
    store = ModelStore(spark, f"{workdir}/models")
    # Newest rows arrive first; older ones come later.
    for p, o in ((prices[:1], profiles[1:2]), (prices[1:], [profiles[0], profiles[2]])):
        spark.createDataFrame(p, BRONZE).write.mode("append").parquet(f"{workdir}/src/prices")
        spark.createDataFrame(o, BRONZE).write.mode("append").parquet(f"{workdir}/src/overview")
        streams.start_model_maintenance(
            spark, store, f"{workdir}/ck", f"{workdir}/src/prices", f"{workdir}/src/overview", f"{workdir}/monitor"
        ).awaitTermination()
    want = models.price_facts(bronze(spark, prices), bronze(spark, profiles))
    got = store.facts.read().select(*models.FACT_COLUMNS)
    assert compare.spark_rows(got) == compare.spark_rows(want)
    assert streams.monitor_report(spark, f"{workdir}/monitor").select("batch_id").distinct().count() == 2
