"""The raw tables as stored: Parquet with fixed schemas.

A raw ("bronze") table holds one row per loaded file: four metadata strings
and the payload as JSON text. Reads always give an explicit schema, so that
nothing is inferred and columns that are not used are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import prepare

BRONZE_SCHEMA = "ingested_at string, source string, function string, symbol string, raw_json string"
BRONZE_COLUMNS = ["ingested_at", "source", "function", "symbol", "raw_json"]

RESPONSES_SCHEMA = (
    "request_id bigint, function string, symbol string, fetched_at timestamp, "
    "http_status int, body string"
)
LANDING_SCHEMA = "path string, content string"

SCHEMAS = {
    "bronze_overview": BRONZE_SCHEMA,
    "bronze_time_series_daily": BRONZE_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "landing_files": LANDING_SCHEMA,
}

# Raw table names of the two datasets, as the models and reports call them.
DATASETS = {"overview": "bronze_overview", "time_series_daily": "bronze_time_series_daily"}


def row_digest() -> Column:
    """A digest that rows share only if all raw columns are the same, so that payloads need not be compared."""
    lengths = [F.coalesce(F.length(c), F.lit(-1)).cast("string") for c in BRONZE_COLUMNS]
    return F.sha2(F.concat_ws(" ", *lengths, *[F.coalesce(c, F.lit("")) for c in BRONZE_COLUMNS]), 256)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    prepare(spark)
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return spread(reader.parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than cores.

    Raw payloads are parsed right after the scan, and Parquet splits no finer
    than a row group, so a few large files would leave most cores idle during
    the parse. On a cluster reading many files this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if splits < cores else df


def bronze_overview(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_overview")


def bronze_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_time_series_daily")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files")
