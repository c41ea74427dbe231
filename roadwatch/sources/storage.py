"""Parquet storage of the clean table and the result tables."""

from __future__ import annotations

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadwatch.schema import RESULT_SCHEMAS
from roadwatch.session import work_dir

log = logging.getLogger(__name__)

CLEAN_TABLE = "cleaned_traffic_violations"
CLEANING_REPORT = "cleaning_report"
STANDARD_DIR = "traffic_analysis_results"
ADVANCED_DIR = "advanced_traffic_analysis"


def result_path(base: str, name: str) -> str:
    """Location of result table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def top_locations_name(top_n: int) -> str:
    """Stored name of the top-locations table for ``top_n``."""
    return f"top_{top_n}_locations"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from that table: nothing is computed twice, and
    a lost executor costs no more than its own tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table that jobs append to; none before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def landed_tables_stream(
    spark: SparkSession, folder: str, glob: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet tables in ``folder`` whose names match ``glob``.

    A table may be one file or, as Spark writes it, a folder of part files,
    which partition columns may divide further.
    """
    # Raises if there is no such folder; a pattern that matches nothing would not.
    # The tables there need not share their partition columns, so none are looked for.
    spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    reader = spark.readStream.schema(schema).option("basePath", folder)  # partition columns are read from the path below it
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def new_run(base: str) -> str:
    """A new folder under ``base`` for the tables of one run."""
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex}"


def publish_run(spark: SparkSession, base: str, run: str) -> None:
    """Makes ``run`` the one whose tables readers of ``base`` see."""
    entry = spark.range(1).select(F.lit(run.rsplit("/", 1)[-1]).alias("Run"), F.current_timestamp().alias("Published_At"))
    entry.write.mode("append").parquet(f"{base.rstrip('/')}/published_runs")


def current_run(spark: SparkSession, base: str) -> str:
    """The folder of the run published last under ``base``; raises if there is none."""
    runs = spark.read.parquet(f"{base.rstrip('/')}/published_runs")
    return f"{base.rstrip('/')}/{runs.agg(F.max_by('Run', 'Published_At')).first()[0]}"


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Scans the clean table; raises if it is missing or unreadable."""
    return spark.read.parquet(path)


def write_clean(df: DataFrame, path: str) -> None:
    """Replaces the clean table at ``path``; unpartitioned."""
    df.write.mode("overwrite").parquet(path)


def write_result(df: DataFrame, base: str, name: str) -> str:
    """Replaces ``<base>/<name>.parquet`` with ``df``; returns the path."""
    path = result_path(base, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_results(tables: dict[str, DataFrame], base: str) -> dict[str, str]:
    """Writes each named table under ``base``, replacing older copies."""
    return {name: write_result(df, base, name) for name, df in tables.items()}


def load_result(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """Reads a stored result table; a missing or unreadable one gives None.

    The schema is read eagerly so that an unreadable table is found here,
    not in a later action.
    """
    path = result_path(base, name)
    try:
        df = spark.read.parquet(path)
        _ = df.schema
        return df
    except (PySparkException, Py4JJavaError) as exc:
        log.warning("result table %s not available: %s", path, exc)
        return None


def load_result_or_empty(spark: SparkSession, base: str, name: str, schema_key: str | None = None) -> DataFrame:
    """A stored result table, or an empty one with its schema when unavailable."""
    df = load_result(spark, base, name)
    if df is not None:
        return df
    return spark.createDataFrame([], RESULT_SCHEMAS[schema_key or name])
