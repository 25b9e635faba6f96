"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_workspace


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among ``ids`` (doc_id); rows without an id stay."""
    ids = ids.select(F.col("doc_id").alias("gone")).where("gone IS NOT NULL").distinct()
    # An anti join returns the columns of docs alone, as they are, whatever their names.
    return docs.join(ids, docs["doc_id"] == ids["gone"], "left_anti")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table into the cluster's shared folder and read it back.

    What follows then starts from files that outlive any executor, and the
    steps before are not run again.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
