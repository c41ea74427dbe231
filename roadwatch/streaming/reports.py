"""Streaming jobs run to completion over a folder of input tables.

Each function streams the table of its name from ``data_dir`` (the whole
table is available, so an available-now run processes it and stops),
keeps checkpoints and outputs in a fresh folder under the session's
checkpoint folder, and returns the final published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.plans import landing
from roadwatch.schema import CLEAN_COLUMNS
from roadwatch.session import configure_session, table_path, work_dir
from roadwatch.sources.storage import result_path
from roadwatch.streaming import jobs

IDLE_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return jobs.feed_stream(spark, data_dir)


def stream_clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed cleaned as a stream, each row appended once."""
    out = work_dir(spark, "stream-clean")
    jobs.await_all(jobs.stream_clean_violations(_feed(spark, data_dir), out))
    return spark.read.parquet(f"{out}/clean").select(CLEAN_COLUMNS + ["batch_file", "received_at"])


def _published(spark: SparkSession, data_dir: str, job, name: str) -> DataFrame:
    out = work_dir(spark, f"stream-{name}")
    jobs.await_all(job(_feed(spark, data_dir), out))
    return spark.read.parquet(result_path(out, name))


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-hour counts of the streamed feed."""
    return _published(spark, data_dir, jobs.stream_hourly_counts, "hourly_counts")


def stream_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-type counts of the streamed feed."""
    return _published(spark, data_dir, jobs.stream_type_counts, "type_counts")


def stream_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-location counts with the current top-ten rank."""
    return _published(spark, data_dir, jobs.stream_location_counts, "location_counts")


def stream_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-grid-cell counts of the streamed geocoded rows."""
    out = work_dir(spark, "stream-geo_grid_counts")
    jobs.await_all(jobs.stream_grid_counts(_feed(spark, data_dir), out))
    return jobs.current_counts(spark, result_path(out, "geo_grid_counts"), "Geo_Grid_Cell")


def stream_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotspot cells re-evaluated after each streamed batch."""
    return _published(spark, data_dir, jobs.stream_hotspots, "significant_hotspots")


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per one-hour event-time window, late rows included."""
    return _published(spark, data_dir, jobs.stream_hourly_windows, "hourly_windows")


def stream_hourly_windows_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per one-hour window of the feed in weekly deliveries, rows behind the watermark discarded; open windows are marked."""
    configure_session(spark)
    out = work_dir(spark, "stream-windows-watermarked")
    feed = spark.read.parquet(table_path(data_dir, "violation_records"))
    # The stream takes up one delivery, of any number of files, before the next one lands. Batches without
    # data would let the watermark discard rows one delivery earlier than in a stream that never stops.
    idle_batches = spark.conf.get(IDLE_BATCHES_KEY)
    spark.conf.set(IDLE_BATCHES_KEY, "false")
    try:
        for _ in jobs.land_in_arrival_order(feed, f"{out}/feed"):
            jobs.await_all(jobs.stream_hourly_windows_watermarked(jobs.feed_stream(spark, f"{out}/feed"), out))
    finally:
        spark.conf.set(IDLE_BATCHES_KEY, idle_batches)
    return jobs.watermarked_windows(spark, out)


def stream_dedupe_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each violation id passed on once, with its first version."""
    out = work_dir(spark, "stream-dedupe")
    jobs.await_all(jobs.stream_dedupe_ids(_feed(spark, data_dir), out))
    return jobs.first_versions(spark, out)


def stream_image_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle types of each streamed frame, second copies dropped."""
    configure_session(spark)
    out = work_dir(spark, "stream-frames")
    jobs.await_all(jobs.stream_image_vehicle_types(jobs.detections_stream(spark, data_dir), out))
    return jobs.frame_vehicle_types(spark, out)


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files parsed as they arrive, each file once."""
    configure_session(spark)
    out = work_dir(spark, "stream-landing")
    landing.run_incremental_ingest(landing.landing_table_stream(spark, data_dir)(), out)
    return landing.ingested_rows(spark, out)
