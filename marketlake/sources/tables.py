"""Published tables: each version written whole, then the name repointed.

A model is written to a new folder under its table folder. Spark's file
commit makes the folder's files visible only when the write job succeeds, and
the catalog name is moved to the new folder only after that, so a reader sees
either the previous complete version or the new one, never a half-written
table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.session import new_workspace


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, database: str, location: str) -> None:
    """Create the namespace ``database`` at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A few rows as a table that is part of its plan, so that neither a job nor a Python worker has to deliver them."""
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [()] * len(kinds)
    return spark.createDataFrame(pa.table([pa.array(c, kind.type) for c, kind in zip(columns, kinds)], schema=kinds), schema)


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as Parquet to a new version folder under ``folder``."""
    path = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def point_table(
    spark: SparkSession, name: str, path: str, schema=None, recursive: bool = False
) -> None:
    """Make the catalog table ``name`` read the Parquet folder ``path``.

    With ``recursive``, files in subfolders of ``path`` are read too; the
    schema must then be given.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    elif recursive:
        spark.catalog.createTable(
            name, path=path, source="parquet", schema=schema, recursiveFileLookup="true"
        )
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def publish(spark: SparkSession, df: DataFrame, database: str, name: str, folder: str) -> DataFrame:
    """Write ``df`` as a new version of ``database.name`` and return the table."""
    path = write_version(df, f"{folder.rstrip('/')}/{name}")
    full = f"{database}.{name}"
    point_table(spark, full, path)
    return spark.table(full)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, for results that are used more than once."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A Parquet table that changes only as a whole.

    A change is a complete new version, written by Spark, and one small file
    that makes it the current one. A write that stops before that changes nothing
    and can be made again. Earlier versions stay on disk for readers that still
    use them.
    """

    _POINTER = "number bigint, version string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _current(self) -> Row | None:
        try:
            return self.spark.read.schema(self._POINTER).parquet(f"{self.path}/current").orderBy(F.desc("number")).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.parquet(current.version)

    def create(self, df: DataFrame) -> None:
        """Write the first version; an existing table is never written over."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path}")
        self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Make ``df``, which may read this table, its whole content."""
        version, current = write_version(df, self.path), self._current()
        number = current.number + 1 if current else 1
        small_table(self.spark, [(number, version)], self._POINTER).coalesce(1).write.mode("append").parquet(f"{self.path}/current")
