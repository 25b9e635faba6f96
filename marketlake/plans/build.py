"""Build, check and publish the four models.

Models are built in dependency order, those without one side by side. Each is written as a new version of
its table and its assertions run on the written table, so that checks read
the stored result instead of recomputing the model. An error-level failure
(or a failed build) of the daily prices or the company history withholds the
fact table, whose assertions are then reported as skipped; warnings never
withhold anything.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from marketlake.operators.quality import REPORT_SCHEMA, has_errors, skipped
from marketlake.plans import checks, models
from marketlake.sources import tables

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "marketlake"


def _build(spark, build_fn, database, name, folder):
    """Publish one model; None when building it fails."""
    try:
        return tables.publish(spark, build_fn(), database, name, folder)
    except (PySparkException, Py4JJavaError) as err:
        log.error("building %s failed: %s", name, err)
        return None


def _check(spark, df: DataFrame | None, name: str) -> DataFrame:
    if df is None:
        return skipped(spark, name, checks.SUITE[name])
    rows = checks.check_model(df, name).collect()
    return tables.small_table(spark, rows, REPORT_SCHEMA)


def build_warehouse(
    spark: SparkSession,
    bronze_prices: DataFrame,
    bronze_overview: DataFrame,
    location: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Build, publish and check the four models; return the 20-row report.

    Tables are written under ``location`` and published as
    ``database.stg_overview``, ``stg_daily_prices``,
    ``dim_company_overview_scd2`` and ``fct_daily_prices``.
    """
    tables.ensure_namespace(spark, database, f"{location}/{database}.db")
    folder = f"{location}/tables"

    def checked(name, build_fn):
        table = _build(spark, build_fn, database, name, folder)
        return table, _check(spark, table, name)

    # These three need nothing of each other, so none waits while another is planned or ends.
    sources = {
        checks.STG_OVERVIEW: lambda: models.latest_profiles(bronze_overview),
        checks.STG_DAILY_PRICES: lambda: models.daily_prices(bronze_prices),
        checks.DIM_HISTORY: lambda: models.company_history(bronze_overview),
    }
    with ThreadPoolExecutor(len(sources)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(checked), *model) for model in sources.items()]
    (_, profiles_report), (prices, prices_report), (history, history_report) = [job.result() for job in started]
    reports = [profiles_report, prices_report, history_report]

    withhold = prices is None or history is None or has_errors(prices_report) or has_errors(history_report)
    facts = None
    if not withhold:
        facts = _build(
            spark,
            lambda: models.facts_from(prices, models.add_effective(history)),
            database,
            checks.FCT_PRICES,
            folder,
        )
    else:
        log.warning("price facts withheld: an input failed an error-level assertion")
    reports.append(_check(spark, facts, checks.FCT_PRICES))

    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.coalesce(1)


def build_failed(report: DataFrame) -> bool:
    """Whether a model of the report could not be built, which a later attempt may mend.

    Facts withheld because an input failed an assertion do not count.
    """
    rows = report.collect()
    withheld = any(r["status"] == "error" and r["model"] in (checks.STG_DAILY_PRICES, checks.DIM_HISTORY) for r in rows)
    return any(r["status"] == "skipped" and not (withheld and r["model"] == checks.FCT_PRICES) for r in rows)


def write_models(
    spark: SparkSession,
    bronze_prices: DataFrame,
    bronze_overview: DataFrame,
    location: str,
    names: Iterable[str] = tuple(checks.MODEL_NAMES),
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Write models once each and return them as stored; nothing is checked or withheld.

    Only the models in ``names`` and those they need are built. With a
    ``database`` they are also published there under their names.
    """
    if database:
        tables.ensure_namespace(spark, database, f"{location}/{database}.db")
    needed = {*names} | ({checks.STG_DAILY_PRICES, checks.DIM_HISTORY} if checks.FCT_PRICES in names else set())
    stored: dict[str, DataFrame] = {}
    plans = {
        checks.STG_OVERVIEW: lambda: models.latest_profiles(bronze_overview),
        checks.STG_DAILY_PRICES: lambda: models.daily_prices(bronze_prices),
        checks.DIM_HISTORY: lambda: models.company_history(bronze_overview),
        checks.FCT_PRICES: lambda: models.facts_from(
            stored[checks.STG_DAILY_PRICES], models.add_effective(stored[checks.DIM_HISTORY])
        ),
    }
    for name in checks.MODEL_NAMES:
        if name not in needed:
            continue
        if database:
            stored[name] = tables.publish(spark, plans[name](), database, name, f"{location}/tables")
        else:
            stored[name] = spark.read.parquet(tables.write_version(plans[name](), f"{location}/tables/{name}"))
    return stored


def publish_views(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Register each frame as a view SQL can query; report row counts per name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    counts = [
        spark.sql(f"SELECT '{name}' AS name, count(*) AS row_count FROM `{name}`")
        for name in frames
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("name", F.col("row_count").cast("bigint"))
