"""Ready-to-run reports over a folder of input tables.

Each function takes a session and a folder holding ``<name>.parquet``
tables (``violation_records``, ``landing_files``, ``detections``,
``sites``) and returns one result DataFrame. Jobs that store tables or
models write them into a fresh folder under the session's checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import approx, cleaning, clustering, detections, features, hotspots, kpis, patterns, records, site_matching, sites, summaries, trends, zones
from roadwatch.functions import parse_coordinate, parse_event_time, parse_int
from roadwatch.plans import daily_summary, history, jobs, landing, upsert
from roadwatch.schema import CLEAN_COLUMNS, RAW_FIELDS
from roadwatch.session import configure_session, table_path, work_dir
from roadwatch.sources import raw_json, storage


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads input table ``name`` from ``data_dir`` (and pins the session zone)."""
    configure_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed table."""
    return read_input(spark, data_dir, "violation_records")


def clean_records(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The clean violation rows of the raw feed, optionally with extra raw columns."""
    return cleaning.clean(raw_records(spark, data_dir), keep)


def geocoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows with a usable coordinate pair."""
    return cleaning.filter_geocoded(clean_records(spark, data_dir))


# Cleaning steps -----------------------------------------------------------


def normalize_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight raw fields space-trimmed, blanks as null."""
    return cleaning.normalize_blanks(raw_records(spark, data_dir).select(RAW_FIELDS))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's trimmed event-time text and its parsed timestamp."""
    text = normalize_blanks(spark, data_dir).select(F.col("Timestamp").alias("Timestamp_Text"))
    return text.withColumn("Timestamp", parse_event_time(F.col("Timestamp_Text")))


def cast_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's trimmed severity text and its integer value."""
    text = normalize_blanks(spark, data_dir).select(F.col("Severity").alias("Severity_Text"))
    return text.withColumn("Severity", parse_int(F.col("Severity_Text")))


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's trimmed coordinate texts and their double values."""
    text = normalize_blanks(spark, data_dir).select(
        F.col("Latitude").alias("Latitude_Text"), F.col("Longitude").alias("Longitude_Text")
    )
    return text.withColumns(
        {
            "Latitude": parse_coordinate(F.col("Latitude_Text")),
            "Longitude": parse_coordinate(F.col("Longitude_Text")),
        }
    )


def clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the feed into a stored clean table, with a report of its row counts beside it, and returns that table."""
    out = work_dir(spark, "clean")
    path = storage.result_path(out, storage.CLEAN_TABLE)
    report = jobs.clean_job(raw_records(spark, data_dir), path)
    storage.write_result(jobs.quality_frame(spark, report), out, storage.CLEANING_REPORT)
    return storage.read_clean(spark, path)


def filter_geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows with a usable coordinate pair."""
    return geocoded_records(spark, data_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept, dropped and kept geocoded."""
    return cleaning.quality_report(raw_records(spark, data_dir))


def quality_by_batch_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts per feed batch file."""
    return cleaning.quality_by_batch_file(raw_records(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rejected raw rows to a quarantine table and returns it."""
    path = f"{work_dir(spark, 'quarantine')}/rejected_rows.parquet"
    cleaning.quarantine_rejected_rows(raw_records(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Features -------------------------------------------------------------------


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows with hour, weekday, 3-hour bucket and day type."""
    return features.time_features(clean_records(spark, data_dir))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geocoded rows with their rounded coordinates and grid cell."""
    return features.grid_cells(clean_records(spark, data_dir))


# Counts ---------------------------------------------------------------------


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations per hour of day."""
    return summaries.hourly_counts(clean_records(spark, data_dir))


def dayofweek_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations per weekday."""
    return summaries.dayofweek_counts(clean_records(spark, data_dir))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations per type, largest first."""
    return summaries.type_counts(clean_records(spark, data_dir))


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations per location."""
    return summaries.location_counts(clean_records(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest locations, ties by name."""
    return summaries.top_locations(location_counts(spark, data_dir))


def type_3hr_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations by type and 3-hour bucket."""
    return summaries.type_3hr_crosstab(clean_records(spark, data_dir))


def type_daytype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations by type and weekday or weekend."""
    return summaries.type_daytype_counts(clean_records(spark, data_dir))


def location_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations by location and hour."""
    return summaries.location_hour_counts(clean_records(spark, data_dir))


def type_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations by type and hour."""
    return summaries.type_hour_counts(clean_records(spark, data_dir))


def vehicle_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations per recorded vehicle type."""
    return summaries.vehicle_type_counts(clean_records(spark, data_dir))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations per severity value."""
    return summaries.severity_counts(clean_records(spark, data_dir))


# Dashboard figures ------------------------------------------------------------


def total_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total of the per-type counts."""
    return kpis.total_violations(type_counts(spark, data_dir))


def most_common_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type with the most clean violations."""
    return kpis.most_common_violation(type_counts(spark, data_dir))


def busiest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location with the most clean violations."""
    return kpis.busiest_location(top_locations(spark, data_dir))


def weekday_counts_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday counts with their calendar position."""
    return kpis.weekday_counts_ordered(dayofweek_counts(spark, data_dir))


def peak_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest count of each dashboard summary."""
    return jobs.summary_peaks(clean_records(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the standard analysis, then reads the figures from its stored tables."""
    out = work_dir(spark, "dashboard")
    clean_path = storage.result_path(out, storage.CLEAN_TABLE)
    jobs.clean_job(raw_records(spark, data_dir), clean_path)
    standard_dir = f"{out}/{storage.STANDARD_DIR}"
    jobs.standard_analysis(spark, clean_path, standard_dir)
    return jobs.dashboard_kpis(spark, standard_dir)


def read_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the standard tables, then loads type_counts back by name."""
    out = work_dir(spark, "results")
    clean_path = storage.result_path(out, storage.CLEAN_TABLE)
    jobs.clean_job(raw_records(spark, data_dir), clean_path)
    standard_dir = f"{out}/{storage.STANDARD_DIR}"
    jobs.standard_analysis(spark, clean_path, standard_dir)
    return storage.load_result_or_empty(spark, standard_dir, "type_counts")


# Map grid and hotspots -----------------------------------------------------------


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded violations per grid cell."""
    return hotspots.geo_grid_counts(geocoded_records(spark, data_dir))


def hotspot_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busy-cell threshold and its statistics."""
    return hotspots.hotspot_threshold(geo_grid_counts(spark, data_dir))


def significant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid cells that reach the threshold."""
    return hotspots.significant_hotspots(geo_grid_counts(spark, data_dir))


def hotspots_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspot cells at four grid sizes."""
    return hotspots.hotspots_at_precision(geocoded_records(spark, data_dir))


def grid_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded violations per grid cell and type."""
    return hotspots.grid_counts_by_type(geocoded_records(spark, data_dir))


def hotspot_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day counts of each hotspot cell."""
    return hotspots.hotspot_hour_profile(geocoded_records(spark, data_dir))


def monthly_hotspot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotspot cells of each month that are new, lasting or ended since the month before."""
    return hotspots.monthly_hotspot_changes(geocoded_records(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touching hotspot cells joined to zones."""
    return zones.hotspot_zones(significant_hotspots(spark, data_dir))


def neighbourhood_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose surroundings as a whole are unusually busy."""
    return zones.neighbourhood_hotspots(geo_grid_counts(spark, data_dir))


# Clustering ---------------------------------------------------------------------


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded rows labelled with their k-means cluster."""
    return clustering.assign_clusters(clean_records(spark, data_dir))


def kmeans_cluster_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per k-means cluster, largest first."""
    return clustering.kmeans_cluster_density(assign_clusters(spark, data_dir))


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and stores the model under the checkpoint folder; reports its clusters."""
    model_path = f"{work_dir(spark, 'kmeans')}/model"
    return clustering.fit_and_store(clean_records(spark, data_dir), model_path)


def kmeans_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and stores the model, then scores the rows by loading it back."""
    model_path = f"{work_dir(spark, 'kmeans')}/model"
    clean = clean_records(spark, data_dir)
    geocoded = cleaning.filter_geocoded(clean).select(CLEAN_COLUMNS)
    if not clustering.has_at_least(geocoded, clustering.K):
        return clustering.score_records(geocoded, [(0.0, 0.0)]).limit(0)
    clustering.fit_and_store(clean, model_path)
    return clustering.score_with_model(geocoded, model_path)


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-means cost for k from 2 to 10."""
    return clustering.kmeans_cost_by_k(clean_records(spark, data_dir))


# Estimates ---------------------------------------------------------------------


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct locations."""
    return approx.approx_distinct_locations(clean_records(spark, data_dir))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct violation ids."""
    return approx.approx_distinct_ids(clean_records(spark, data_dir))


def approx_location_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with at least one percent of the rows, estimated."""
    return approx.approx_location_heavy_hitters(clean_records(spark, data_dir))


def approx_cell_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the per-cell counts."""
    return approx.approx_cell_count_quantiles(geo_grid_counts(spark, data_dir))


def approx_hourly_counts_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour counts estimated from a one-percent sample."""
    return approx.approx_hourly_counts_sampled(raw_records(spark, data_dir))


# Versions and arrival --------------------------------------------------------------


def duplicate_violation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on several clean rows, with copies and versions."""
    return records.duplicate_violation_ids(clean_records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, how late the records arrived."""
    return records.late_arrival_report(clean_records(spark, data_dir, ["received_at"]))


def in_two_deliveries(raw: DataFrame) -> list[DataFrame]:
    """The earlier and the later arrivals, and the later ones again."""
    arrival = F.unix_micros("received_at")
    middle = raw.agg(F.avg(arrival)).first()[0] or 0
    return [raw.where(delivery) for delivery in (arrival < middle, arrival >= middle, arrival >= middle)]


def upsert_clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed into a stored keyed table in two deliveries, the later one twice, and returns its rows.

    The repeated merge stands for a delivery that is loaded again after a failure.
    """
    table = f"{work_dir(spark, 'upsert')}/clean_by_id"
    for delivery in in_two_deliveries(raw_records(spark, data_dir)):
        upsert.merge_into(delivery, table)
    return upsert.current_rows(spark, table)


def violation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the feed into a stored history in two deliveries, the later one twice, and returns its periods."""
    table = f"{work_dir(spark, 'history')}/versions"
    for delivery in in_two_deliveries(raw_records(spark, data_dir)):
        history.load_delivery(delivery, table)
    return history.violation_history(spark, table)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the feed into a stored daily summary, one delivery per week of arrival, and returns the summary."""
    raw = raw_records(spark, data_dir)
    base = work_dir(spark, "daily-summary")
    week = F.date_trunc("week", "received_at")
    for (start,) in raw.select(F.unix_seconds(week).alias("week")).distinct().orderBy("week").collect():
        arrived = F.col("received_at").between(F.timestamp_seconds(F.lit(start)), F.timestamp_micros(F.lit((start + 7 * 86_400) * 1_000_000 - 1)))
        daily_summary.load_delivery(raw.where(arrived), base)
    return daily_summary.daily_summary(spark, base)


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every violation in the feed."""
    return records.latest_per_id(clean_records(spark, data_dir, ["received_at", "batch_file"]))


def repeat_locations_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places that record the same vehicle type again within ten minutes."""
    return records.repeat_locations_by_vehicle(current_records(spark, data_dir))


def violation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places, times and vehicles with which a violation type is clearly more common than usual."""
    return patterns.violation_patterns(current_records(spark, data_dir))


def location_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a place's share of all violations changed for a week or more."""
    return trends.location_change_points(current_records(spark, data_dir))


# Site register ------------------------------------------------------------------


def sites_without_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sites that no clean row names."""
    return sites.sites_without_violations(read_input(spark, data_dir, "sites"), clean_records(spark, data_dir))


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record locations missing from the site register."""
    return sites.unmatched_locations(location_counts(spark, data_dir), read_input(spark, data_dir, "sites"))


def match_violations_to_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its registered site, by name or else by position."""
    return site_matching.match_violations_to_sites(clean_records(spark, data_dir), read_input(spark, data_dir, "sites"))


def site_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered names that unmatched locations probably mean."""
    return site_matching.site_name_suggestions(unmatched_locations(spark, data_dir), read_input(spark, data_dir, "sites"))


# Detector output -----------------------------------------------------------------


def _detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "detections")


def flatten_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per detected box of each distinct frame."""
    return detections.flatten_detections(_detections(spark, data_dir))


def label_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle boxes with their vehicle type."""
    return detections.label_vehicles(flatten_detections(spark, data_dir))


def distinct_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct vehicle types of each frame."""
    return detections.distinct_vehicle_types(label_vehicles(spark, data_dir))


def image_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame with a vehicle: its sorted vehicle types and vehicle-box count."""
    return detections.image_vehicle_types(_detections(spark, data_dir))


def detected_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle boxes and frames per vehicle type."""
    return detections.detected_vehicle_counts(label_vehicles(spark, data_dir))


def camera_vehicle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle boxes per camera and type."""
    flat = detections.flatten_detections(_detections(spark, data_dir), extra=["camera_id"])
    return detections.camera_vehicle_mix(detections.label_vehicles(flat))


def images_without_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames without a vehicle, with the reason."""
    return detections.images_without_vehicles(_detections(spark, data_dir))


# JSON sources and sinks --------------------------------------------------------------


def read_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the landed files, read whole as the JSON reader does."""
    return raw_json.parse_whole_files(read_input(spark, data_dir, "landing_files"))


def landing_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys and value types that the records of landed files carry."""
    return raw_json.key_profile(read_input(spark, data_dir, "landing_files"))


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests every landed file into a raw store (quarantining bad files) and returns the store."""
    out = work_dir(spark, "landing")
    result = landing.ingest_landing_files(read_input(spark, data_dir, "landing_files"), f"{out}/raw", f"{out}/quarantine")
    return result.select(["file_name"] + RAW_FIELDS)


def resume_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the incremental ingest twice over one checkpoint; the second run adds nothing."""
    out = work_dir(spark, "landing-incremental")
    source = landing.landing_table_stream(spark, data_dir)
    for _ in range(2):
        landing.run_incremental_ingest(source(), out)
    return landing.ingested_rows(spark, out)


def export_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw fields as JSON Lines and reads them back in line mode."""
    path = f"{work_dir(spark, 'export')}/raw_json"
    raw_json.write_raw_json(raw_records(spark, data_dir), path)
    return raw_json.read_raw_json(spark, path, multi_line=False).select(RAW_FIELDS)


# Whole jobs ----------------------------------------------------------------------


def standard_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the feed, writes the standard tables and reports their sizes."""
    out = work_dir(spark, "standard")
    clean_path = storage.result_path(out, storage.CLEAN_TABLE)
    jobs.clean_job(raw_records(spark, data_dir), clean_path)
    return jobs.standard_analysis(spark, clean_path, f"{out}/{storage.STANDARD_DIR}")


def advanced_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the feed, writes the advanced tables and reports their sizes."""
    out = work_dir(spark, "advanced")
    clean_path = storage.result_path(out, storage.CLEAN_TABLE)
    jobs.clean_job(raw_records(spark, data_dir), clean_path)
    return jobs.advanced_analysis(spark, clean_path, f"{out}/{storage.ADVANCED_DIR}")


def run_full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job over the feed; one row per table written."""
    return jobs.run_full_analysis(spark, raw_records(spark, data_dir), work_dir(spark, "full"))


def run_landing_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from the landed JSON files; one row per table written."""
    return jobs.run_landing_analysis(spark, read_input(spark, data_dir, "landing_files"), work_dir(spark, "landing-analysis"))


# Further reports ------------------------------------------------------------------


def type_trend_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations per type and calendar week."""
    return summaries.type_trend_by_week(clean_records(spark, data_dir))


def severity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations per type and severity."""
    return summaries.severity_by_type(clean_records(spark, data_dir))


def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations per district of the site register."""
    return sites.district_counts(location_counts(spark, data_dir), read_input(spark, data_dir, "sites"))


def site_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each surveyed site and its violations' mean point."""
    return sites.site_coordinate_drift(clean_records(spark, data_dir), read_input(spark, data_dir, "sites"))


def camera_hourly_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and vehicle boxes per camera and capture hour."""
    return detections.camera_hourly_frames(_detections(spark, data_dir))


def camera_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of a day or more in which a camera delivered no frames."""
    return detections.camera_outages(_detections(spark, data_dir))
