"""Streams over the landing area, the API responses and the raw tables."""

from __future__ import annotations

import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators import latest_per_key
from marketlake.operators.quality import REPORT_SCHEMA
from marketlake.plans import checks
from marketlake.plans.incremental import ModelStore
from marketlake.session import prepare
from marketlake.sources import landing
from marketlake.sources.bronze import RawStore, load_landing
from marketlake.sources.raw import BRONZE_SCHEMA, RESPONSES_SCHEMA
from marketlake.sources.tables import VersionedTable, materialize, small_table

log = logging.getLogger(__name__)


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------- landing files


def landing_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    """New ``*.json`` files of the landing area as ``(path, content)``, paths relative."""
    base = re.escape(re.sub(r"^file:(//)?", "", landing_root.rstrip("/")))
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("ignoreMissingFiles", "true")
        .load(landing_root)
    )
    # The path comes URL-encoded, but for plus signs.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return files.select(
        landing.landed_name(F.regexp_extract(file_path, f"{base}/(.*)$", 1)).alias("path"),
        F.col("value").alias("content"),
    )


def start_landing_load(
    spark: SparkSession, landing_root: str, store: RawStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each new eligible landing file to its raw table exactly once.

    The stream's checkpoint records which files each batch took; a batch's
    rows go to a load folder named by the checkpoint and the batch id, so a
    replayed batch replaces its own rows instead of adding them again, and
    streams that load into one store do not touch each other's rows.
    """
    prepare(spark)
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_landing(spark, batch, store, "append", load_id=f"stream-{stream}-{batch_id}")

    return _start(landing_stream(spark, landing_root), handle, checkpoint, available_now)


# ------------------------------------------------------------- API responses


def start_response_landing(
    spark: SparkSession,
    responses_source: str,
    landing_root: str,
    state_location: str,
    checkpoint: str,
    source: str = "market_api",
    available_now: bool = True,
) -> StreamingQuery:
    """Triage responses as they arrive and land the accepted ones.

    ``responses_source`` is a folder of Parquet files with the API response
    schema. Outcomes are appended per batch under ``state_location/report``.
    A landed path remembers the response it holds (``state_location/landed``),
    so a later-arriving but older response for the same path never replaces
    a newer one, whatever the arrival order.
    """
    prepare(spark)
    loc = state_location.rstrip("/")
    landed = VersionedTable(spark, f"{loc}/landed")
    stream = spark.readStream.schema(RESPONSES_SCHEMA).parquet(responses_source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        triaged = landing.with_landing_paths(landing.triage_responses(batch))
        # Newest accepted response per path in this batch.
        accepted = triaged.where(F.col("outcome") == "accepted").select(
            F.col("landed_path").alias("path"), "fetched_at", "request_id"
        )
        candidates = latest_per_key(accepted, ["path"], "fetched_at", tiebreak=["request_id"])
        held = landed.read() if landed.exists() else None
        if held is not None:
            j = candidates.alias("c").join(held.alias("h"), "path", "left")
            newer = F.col("h.fetched_at").isNull() | (
                F.struct("c.fetched_at", "c.request_id") > F.struct("h.fetched_at", "h.request_id")
            )
            winners = j.where(newer).select("path", F.col("c.request_id").alias("request_id"))
        else:
            winners = candidates.select("path", "request_id")
        winners = winners.checkpoint(eager=True)
        to_land = triaged.join(winners, "request_id", "left_semi")
        landing.write_landing(landing.landing_files_from(to_land, source), landing_root).agg(
            F.count(F.lit(1))
        ).collect()
        state = candidates.join(winners.select("path"), "path", "left_semi")
        if held is not None:
            state = latest_per_key(held.unionByName(state), ["path"], "fetched_at", tiebreak=["request_id"])
        if winners.take(1):
            landed.replace(state)
        report = triaged.select(
            "request_id", "function", "symbol", "fetched_at", "http_status", "outcome", "message", "landed_path"
        )
        report.write.mode("overwrite").parquet(f"{loc}/report/batch={batch_id}")

    return _start(stream, handle, checkpoint, available_now)


def response_report(spark: SparkSession, state_location: str) -> DataFrame:
    """Outcomes of every response the stream has processed."""
    return spark.read.parquet(f"{state_location.rstrip('/')}/report").drop("batch")


# ---------------------------------------------------------------- raw tables


def raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended to a raw table folder (Parquet files), as a stream."""
    return spark.readStream.schema(BRONZE_SCHEMA).parquet(folder)


def start_model_maintenance(
    spark: SparkSession,
    store: ModelStore,
    checkpoint: str,
    prices_source: str | None = None,
    overview_source: str | None = None,
    monitor_location: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the stored models current as raw rows stream in, in any order.

    Each batch is merged into the stored models (see ``ModelStore.apply``):
    newer bars replace older ones, late profile pulls split or re-close
    history versions, and the facts of every touched symbol are recomputed.
    With ``monitor_location``, the 20 assertions run after every batch and
    their report is appended there with the batch id.
    """
    prepare(spark)
    parts = []
    if prices_source:
        parts.append(raw_stream(spark, prices_source).withColumn("_table", F.lit("time_series_daily")))
    if overview_source:
        parts.append(raw_stream(spark, overview_source).withColumn("_table", F.lit("overview")))
    if not parts:
        raise ValueError("give at least one raw table to follow")
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def rows(table: str) -> DataFrame:
            return batch.where(F.col("_table") == table).drop("_table")

        prices = rows("time_series_daily") if prices_source else None
        # Several models need the profiles, so these are set aside; the far larger prices are parsed once, from the source.
        overview = materialize(rows("overview"), "new-profiles") if overview_source else None
        if prices is not None and prices.isEmpty():
            prices = None
        if overview is not None and overview.isEmpty():
            overview = None
        if prices is None and overview is None:
            return
        if prices_source and overview_source:
            store.apply(prices, overview)
        elif prices is not None:
            store.merge_prices(prices)
        else:
            store.merge_profiles(overview)
            store.merge_history(overview)
        if monitor_location:
            monitor_batch(spark, store, monitor_location, batch_id)

    return _start(stream, handle, checkpoint, available_now)


def monitor_batch(spark: SparkSession, store: ModelStore, location: str, batch_id: int) -> None:
    """Run the 20 assertions over the stored models and append the report."""
    frames = {
        checks.STG_OVERVIEW: store.profiles,
        checks.STG_DAILY_PRICES: store.prices,
        checks.DIM_HISTORY: store.history,
        checks.FCT_PRICES: store.facts,
    }
    rows = []
    for name, table in frames.items():
        if table.exists():
            rows.extend(checks.check_model(table.read(), name).collect())
    if not rows:
        return
    for r in rows:
        if r["status"] == "error":
            log.error("batch %s: %s %s(%s) failed %s rows", batch_id, r["model"], r["check"], r["columns"], r["failures"])
        elif r["status"] == "warn":
            log.warning("batch %s: %s %s(%s) warns on %s rows", batch_id, r["model"], r["check"], r["columns"], r["failures"])
    report = small_table(spark, rows, REPORT_SCHEMA).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    report.write.mode("overwrite").parquet(f"{location.rstrip('/')}/batch={batch_id}")


def monitor_report(spark: SparkSession, location: str) -> DataFrame:
    """Every assertion report the monitor has written, one row per batch and rule."""
    return spark.read.parquet(location).drop("batch")


__all__ = [
    "landing_stream",
    "start_landing_load",
    "start_response_landing",
    "response_report",
    "raw_stream",
    "start_model_maintenance",
    "monitor_batch",
    "monitor_report",
]
