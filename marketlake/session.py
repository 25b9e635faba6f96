"""Session settings and shared working folders.

All jobs read and write times in UTC. Folders that jobs write to live under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that any
executor can read them and they survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every stamp rule assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, where there is no cluster to share with, an unset folder
    is replaced by a fresh temporary one. On a cluster an unset folder is an
    error, because a machine-local folder would not be seen by executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    root = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/marketlake/{purpose}-{uuid.uuid4().hex[:12]}"
