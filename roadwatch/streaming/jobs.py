"""Structured Streaming versions of the cleaning and counting jobs.

Sources are folders of Parquet files that grow as feed batches land; each
new file is read once, in arrival order. Every query keeps its progress and
state in a checkpoint folder, so stopping a query and starting it again
with the same checkpoint neither loses nor repeats a row:

* row outputs go to Parquet file sinks, whose commit log makes each
  micro-batch appear exactly once;
* running counts are stateful aggregations; after every micro-batch the
  complete current result replaces the published table, which a replayed
  batch simply writes again;
* per-id first versions and per-frame values are stateful aggregations
  that also keep the first micro-batch an id appeared in, so each batch
  publishes only the ids that are new in it.

``available_now=True`` processes everything present and stops, which turns
each query into an incremental batch job; with ``False`` it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions import grid_key, hour_of_day
from roadwatch.operators import cleaning, detections, hotspots, summaries
from roadwatch.operators.records import VERSION_ORDER
from roadwatch.schema import CLEAN_COLUMNS, COUNT, DETECTIONS_SCHEMA, FEED_SCHEMA
from roadwatch.sources.storage import landed_tables_stream, result_path

WATERMARK_DELAY = "6 hours"


# Sources ------------------------------------------------------------------------


def feed_stream(
    spark: SparkSession, folder: str, glob: str = "violation_records*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw feed rows from the Parquet tables in ``folder``, each one a file or a folder of part files."""
    return landed_tables_stream(spark, folder, glob, FEED_SCHEMA, max_files_per_trigger)


def detections_stream(
    spark: SparkSession, folder: str, glob: str = "detections*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of detector output rows from the Parquet tables in ``folder``, each one a file or a folder of part files."""
    return landed_tables_stream(spark, folder, glob, DETECTIONS_SCHEMA, max_files_per_trigger)


def cleaned(feed: DataFrame) -> DataFrame:
    """Each feed row cleaned on its own, with batch_file and received_at."""
    return cleaning.clean(feed, keep=["batch_file", "received_at"])


# Sinks ----------------------------------------------------------------------------


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def append_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends the stream's rows to Parquet files at ``path``, exactly once."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).outputMode("append").start()


def publish_complete(
    df: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Runs a stateful aggregation in complete mode, handing each result to ``publish``."""
    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now).start()


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """A publisher that replaces the table at ``path`` with each complete result."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return publish


# Jobs ------------------------------------------------------------------------------


def stream_clean_violations(feed: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Cleans rows as they arrive and appends them to ``<out>/clean``."""
    return append_to_files(cleaned(feed), f"{out}/clean", f"{out}/_checkpoints/clean", available_now)


def stream_counts(
    feed: DataFrame, keys: Sequence, out: str, name: str, geocoded_only: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Running counts of clean rows per ``keys`` (column expressions), published to ``<out>/<name>``."""
    rows = cleaned(feed)
    if geocoded_only:
        rows = cleaning.filter_geocoded(rows)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))
    return publish_complete(counts, replace_table(result_path(out, name)), f"{out}/_checkpoints/{name}", available_now)


def stream_hourly_counts(feed: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    return stream_counts(feed, [hour_of_day(F.col("Timestamp")).alias("Violation_Hour")], out, "hourly_counts", available_now=available_now)


def stream_type_counts(feed: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    return stream_counts(feed, ["Violation_Type"], out, "type_counts", available_now=available_now)


def stream_grid_counts(
    feed: DataFrame,
    out: str,
    precision: int = 3,
    available_now: bool = True,
    name: str = "geo_grid_counts",
    then: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Running per-cell counts, written as the cells each micro-batch changed.

    A grid can hold very many cells, so the aggregation runs in update mode.
    Each batch writes only its changed cells, with their new totals, into
    its own ``batch=<id>`` folder, which a replayed batch rewrites. Counts
    only grow, so :func:`current_counts` reads the current table as the
    largest total per cell. After each batch ``then`` gets that table.
    """
    key = grid_key(F.col("Latitude"), F.col("Longitude"), precision).alias("Geo_Grid_Cell")
    counts = cleaning.filter_geocoded(cleaned(feed)).groupBy(key).agg(F.count(F.lit(1)).alias(COUNT))
    table = result_path(out, name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        if then:
            then(current_counts(batch.sparkSession, table, "Geo_Grid_Cell"))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoints/{name}").foreachBatch(publish)
    return _trigger(writer, available_now).start()


def current_counts(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The current totals of a table written batch by batch in update mode.

    Before the first batch has run there are no counts.
    """
    try:
        written = spark.read.parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], f"{key} string, {COUNT} bigint")
    return written.groupBy(key).agg(F.max(COUNT).alias(COUNT))


def stream_location_counts(feed: DataFrame, out: str, top_n: int = 10, available_now: bool = True) -> StreamingQuery:
    """Running location counts, published with each location's current top-``top_n`` rank."""
    counts = cleaned(feed).groupBy("Location").agg(F.count(F.lit(1)).alias(COUNT))
    path = result_path(out, "location_counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ranked_locations(batch, top_n).write.mode("overwrite").parquet(path)
        finally:
            batch.unpersist()

    return publish_complete(counts, publish, f"{out}/_checkpoints/location_counts", available_now)


def ranked_locations(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Location counts with Top_Rank 1..top_n for the top locations, null for the rest.

    The ranks are numbered on the ``top_n`` rows of a distributed top-k only,
    then joined back as a broadcast bounded by ``top_n``.
    """
    order = Window.orderBy(F.desc(COUNT), F.asc("Location"))
    ranks = summaries.top_locations(counts, top_n).select("Location", F.row_number().over(order).alias("Top_Rank"))
    return counts.join(F.broadcast(ranks), "Location", "left").select("Location", COUNT, "Top_Rank")


def stream_hotspots(
    feed: DataFrame, out: str, precision: int = 3, multiplier: float = 3.0, available_now: bool = True
) -> StreamingQuery:
    """Running grid counts; after each update the current hotspot set is published.

    The stream hands over only the cells that a batch changed; the rule is
    applied to the stored counts.
    """
    path = result_path(out, "significant_hotspots")

    def publish(counts: DataFrame) -> None:
        hotspots.significant_hotspots(counts, multiplier).write.mode("overwrite").parquet(path)

    return stream_grid_counts(feed, out, precision, available_now, "hotspot_grid_counts", publish)


def _window_columns(counts: DataFrame, *more: str) -> DataFrame:
    return counts.select(F.col("window.start").alias("Window_Start"), F.col("window.end").alias("Window_End"), COUNT, *more)


def stream_hourly_windows(feed: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Counts per one-hour event-time window; late rows still update old windows."""
    counts = cleaned(feed).groupBy(F.window("Timestamp", "1 hour")).agg(F.count(F.lit(1)).alias(COUNT))
    path = result_path(out, "hourly_windows")

    def publish(batch: DataFrame, batch_id: int) -> None:
        _window_columns(batch).write.mode("overwrite").parquet(path)

    return publish_complete(counts, publish, f"{out}/_checkpoints/hourly_windows", available_now)


def land_in_arrival_order(feed: DataFrame, folder: str, every: str = "WEEK") -> Iterator[str]:
    """Writes the feed as one table per calendar period of arrival, oldest first; yields each path once its table has landed."""
    period = F.date_trunc(every, "received_at")
    for (start,) in sorted(feed.select(period).distinct().collect()):
        table = f"{folder}/violation_records_{start:%Y%m%d}.parquet"
        feed.where(period == F.lit(start)).write.parquet(table)
        yield table


def stream_hourly_windows_watermarked(
    feed: DataFrame, out: str, delay: str = WATERMARK_DELAY, available_now: bool = True
) -> StreamingQuery:
    """Counts per one-hour window, dropping rows older than the watermark.

    The watermark is the newest event time so far minus ``delay``. After each
    batch the state of windows that it has passed is freed, and from the next
    but one batch on (or after a restart) their rows are discarded. Each batch writes the windows that it changed into its own
    folder; :func:`watermarked_windows` reads the current counts.
    """
    rows = cleaned(feed).withColumn("Newest", F.col("Timestamp")).withWatermark("Timestamp", delay)
    counts = rows.groupBy(F.window("Timestamp", "1 hour")).agg(F.count(F.lit(1)).alias(COUNT), F.max("Newest").alias("Newest"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _window_columns(batch, "Newest").write.mode("overwrite").parquet(f"{out}/hourly_windows_watermarked/batch={batch_id}")

    checkpoint = f"{out}/_checkpoints/hourly_windows_watermarked"
    return _trigger(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish), available_now).start()


def watermarked_windows(spark: SparkSession, out: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The windows counted so far by :func:`stream_hourly_windows_watermarked`.

    ``Is_Final`` tells whether the watermark has passed a window's end. Once a
    run has ended, the counts of such windows no longer change.
    """
    written = spark.read.parquet(f"{out}/hourly_windows_watermarked")
    newest = written.agg((F.max("Newest") - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    counts = written.groupBy("Window_Start", "Window_End").agg(F.max(COUNT).alias(COUNT))
    return counts.withColumn("Is_Final", F.col("Window_End") <= newest.scalar())


FIRST_VERSION_COLUMNS = CLEAN_COLUMNS + ["received_at"]


def stream_dedupe_ids(feed: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Passes each violation id on once: the first clean version to arrive.

    A stateful aggregation per id keeps the least version seen (arrival
    time, batch file, then the clean columns, nulls lowest) and the first
    and last micro-batch time the id appeared in; Spark pre-combines it per
    task and keeps it in the state store, so each batch costs in proportion
    to its own rows. In update mode every batch hands over the ids it
    touched; those whose first and last batch times are equal are new, and
    their least version (the least of this batch's rows) is written into
    the batch's own ``batch=<id>`` folder. A replayed batch reuses its
    recorded batch time and state version, and rewrites only its folder.
    No id expires.
    """
    table = f"{out}/first_versions"
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    rows = cleaned(feed).withColumn("_batch_time", F.current_timestamp())
    per_id = rows.groupBy("Violation_ID").agg(
        F.min(version).alias("v"), F.min("_batch_time").alias("first_seen"), F.max("_batch_time").alias("last_seen")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("first_seen") == F.col("last_seen"))
        firsts = new.select("Violation_ID", *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER]).select(FIRST_VERSION_COLUMNS)
        firsts.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = per_id.writeStream.outputMode("update").option(
        "checkpointLocation", f"{out}/_checkpoints/first_versions"
    ).foreachBatch(publish)
    return _trigger(writer, available_now).start()


def first_versions(spark: SparkSession, out: str) -> DataFrame:
    """The ids passed on so far by :func:`stream_dedupe_ids`, with their first version."""
    return spark.read.parquet(f"{out}/first_versions").select(FIRST_VERSION_COLUMNS)


def stream_image_vehicle_types(frames: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Vehicle types of each frame on arrival; a second copy of a frame is dropped.

    The per-frame values are computed on each row; a stateful aggregation
    per frame (pre-combined per task, so the copies of one frame never
    gather in one place) keeps them with the first and last micro-batch
    time the frame appeared in. Frames whose first and last times are equal
    are new in the batch and are written into its own ``batch=<id>``
    folder, which a replayed batch rewrites.
    """
    table = f"{out}/image_vehicle_types"
    per_row = detections.image_vehicle_types_per_row(frames).withColumn("_batch_time", F.current_timestamp())
    per_frame = per_row.groupBy("image_id").agg(
        F.min(F.struct("Vehicle_Types", "Vehicle_Boxes")).alias("v"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("first_seen") == F.col("last_seen"))
        new.select("image_id", "v.Vehicle_Types", "v.Vehicle_Boxes").write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = per_frame.writeStream.outputMode("update").option(
        "checkpointLocation", f"{out}/_checkpoints/image_vehicle_types"
    ).foreachBatch(publish)
    return _trigger(writer, available_now).start()


def frame_vehicle_types(spark: SparkSession, out: str) -> DataFrame:
    """The frames published so far by :func:`stream_image_vehicle_types`."""
    return spark.read.parquet(f"{out}/image_vehicle_types").select("image_id", "Vehicle_Types", "Vehicle_Boxes")


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Waits until every query has stopped, raising the first failure."""
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        q.awaitTermination()
