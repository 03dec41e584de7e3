"""Session-level helpers: the shared work folder and run-scoped output paths.

Jobs that stage intermediate tables, cut lineage or write curated output put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is read from the session and never invented here, so the same
code runs unchanged on a laptop and on a cluster whose checkpoint folder is a
shared file system.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that stage data")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root.

    Each run gets its own folder so a rerun never overwrites files that a
    lazily evaluated result of an earlier run may still be reading.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/credence/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
