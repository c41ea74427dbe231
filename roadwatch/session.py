"""Session settings and shared folders used by the jobs.

Event times in the feeds are wall-clock readings without a zone; the jobs
store them as timestamps of that reading in UTC, so the session zone must be
UTC for hour, weekday and date functions to return the written fields.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on; returns the same session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # One record with a repeated key must not make the rest of its file unreadable.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint folder (``spark.checkpoint.dir``).
    A local session that names none gets a fresh local folder. On a cluster
    that would lose data, since each executor has its own disk, so there the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadwatch-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")
