"""Ingesting landed JSON files into the raw record store.

Only a file that is one complete JSON array is ingested; every other file
is quarantined with its reason. The batch job handles a set of files at
once. The incremental job is a Structured Streaming query run with an
available-now trigger: each run picks up the files not yet processed and
writes their rows into a folder per batch. A batch that was interrupted is
redone and replaces its own folder, so every file's rows appear exactly once
however often a run is stopped and restarted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.schema import RAW_FIELDS
from roadwatch.sources.raw_json import split_tagged, tag_payloads
from roadwatch.sources.storage import landed_tables_stream, stored_rows

LANDING_SCHEMA = "file_name string, received_at timestamp, payload string"
ROW_COLUMNS = ["file_name", "received_at"] + RAW_FIELDS


def ingest_landing_files(landing: DataFrame, raw_store: str, quarantine: str) -> DataFrame:
    """Appends the records of well-formed files to ``raw_store`` and bad files to ``quarantine``.

    Payloads are parsed once: the tagged, parsed files are kept (memory,
    then disk) while both outputs are written. Returns the ingested rows.
    """
    spark = landing.sparkSession
    tagged = tag_payloads(landing, keep=["received_at"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = split_tagged(tagged, keep=["received_at"])
        good.write.mode("append").parquet(raw_store)
        bad.write.mode("append").parquet(quarantine)
    finally:
        tagged.unpersist()
    return spark.read.parquet(raw_store).select(ROW_COLUMNS)


def landing_table_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> Callable[[], DataFrame]:
    """A factory of streams over the landing_files table(s) in ``data_dir``."""

    def make() -> DataFrame:
        return landed_tables_stream(spark, data_dir, "landing_files*.parquet", LANDING_SCHEMA, max_files_per_trigger)

    return make


def json_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed JSON files in ``folder``, one row per whole file."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )


def start_ingest(landing_stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Starts the streaming query of one ingest: every file is parsed once, for both the records and the quarantine."""
    base = out_dir.rstrip("/")

    def store(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_payloads(batch, keep=["received_at"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, rows in zip(("rows", "quarantine"), split_tagged(tagged, keep=["received_at"])):
                rows.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")
        finally:
            tagged.unpersist()

    writer = landing_stream.writeStream.option("checkpointLocation", f"{base}/_checkpoints/landing").foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def run_incremental_ingest(landing_stream: DataFrame, out_dir: str) -> None:
    """One run: ingests every file not yet processed, then stops."""
    start_ingest(landing_stream, out_dir).awaitTermination()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored records, each file's rows once, with the file's received_at."""
    columns = ", ".join(f"{c} string" for c in RAW_FIELDS)
    return stored_rows(spark, f"{out_dir.rstrip('/')}/rows", f"file_name string, received_at timestamp, {columns}").select(ROW_COLUMNS)


def quarantined_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined files with their reasons."""
    schema = "file_name string, received_at timestamp, Reason string"
    return stored_rows(spark, f"{out_dir.rstrip('/')}/quarantine", schema).select("file_name", "received_at", "Reason")
