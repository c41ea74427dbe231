"""Every query that SQL can state is compared with DuckDB over the same tables."""

import os

import pytest

from roadwatch.operators import cleaning, detections, features, hotspots, kpis, patterns, records, sites, summaries, zones
from roadwatch.plans import daily_summary, history, jobs, reports
from roadwatch.sources import raw_json
from roadwatch.streaming import reports as stream_reports

from .conftest import duck
from .helpers import rows_of, sql_rows

CASES = {
    "normalize_blanks": (reports.normalize_blanks, cleaning.NORMALIZE_BLANKS_SQL),
    "parse_timestamps": (reports.parse_timestamps, cleaning.PARSE_TIMESTAMPS_SQL),
    "cast_severity": (reports.cast_severity, cleaning.CAST_SEVERITY_SQL),
    "cast_coordinates": (reports.cast_coordinates, cleaning.CAST_COORDINATES_SQL),
    "clean_violations": (reports.clean_violations, cleaning.CLEAN_VIOLATIONS_SQL),
    "filter_geocoded": (reports.filter_geocoded, cleaning.FILTER_GEOCODED_SQL),
    "quality_report": (reports.quality_report, cleaning.QUALITY_REPORT_SQL),
    "quality_by_batch_file": (reports.quality_by_batch_file, cleaning.QUALITY_BY_BATCH_FILE_SQL),
    "quarantine_rejected_rows": (reports.quarantine_rejected_rows, cleaning.QUARANTINE_REJECTED_ROWS_SQL),
    "time_features": (reports.time_features, features.TIME_FEATURES_SQL),
    "grid_cells": (reports.grid_cells, features.GRID_CELLS_SQL),
    "hourly_counts": (reports.hourly_counts, summaries.HOURLY_COUNTS_SQL),
    "dayofweek_counts": (reports.dayofweek_counts, summaries.DAYOFWEEK_COUNTS_SQL),
    "type_counts": (reports.type_counts, summaries.TYPE_COUNTS_SQL),
    "location_counts": (reports.location_counts, summaries.LOCATION_COUNTS_SQL),
    "top_locations": (reports.top_locations, summaries.TOP_LOCATIONS_SQL),
    "type_3hr_crosstab": (reports.type_3hr_crosstab, summaries.TYPE_3HR_CROSSTAB_SQL),
    "type_daytype_counts": (reports.type_daytype_counts, summaries.TYPE_DAYTYPE_COUNTS_SQL),
    "location_hour_counts": (reports.location_hour_counts, summaries.LOCATION_HOUR_COUNTS_SQL),
    "type_hour_counts": (reports.type_hour_counts, summaries.TYPE_HOUR_COUNTS_SQL),
    "vehicle_type_counts": (reports.vehicle_type_counts, summaries.VEHICLE_TYPE_COUNTS_SQL),
    "severity_counts": (reports.severity_counts, summaries.SEVERITY_COUNTS_SQL),
    "total_violations": (reports.total_violations, kpis.TOTAL_VIOLATIONS_SQL),
    "most_common_violation": (reports.most_common_violation, kpis.MOST_COMMON_VIOLATION_SQL),
    "busiest_location": (reports.busiest_location, kpis.BUSIEST_LOCATION_SQL),
    "weekday_counts_ordered": (reports.weekday_counts_ordered, kpis.WEEKDAY_COUNTS_ORDERED_SQL),
    "peak_counts": (reports.peak_counts, kpis.PEAK_COUNTS_SQL),
    "dashboard_kpis": (reports.dashboard_kpis, kpis.DASHBOARD_KPIS_SQL),
    "read_result_table": (reports.read_result_table, summaries.TYPE_COUNTS_SQL),
    "geo_grid_counts": (reports.geo_grid_counts, hotspots.GEO_GRID_COUNTS_SQL),
    "hotspot_threshold": (reports.hotspot_threshold, hotspots.HOTSPOT_THRESHOLD_SQL),
    "significant_hotspots": (reports.significant_hotspots, hotspots.SIGNIFICANT_HOTSPOTS_SQL),
    "hotspots_at_precision": (reports.hotspots_at_precision, hotspots.HOTSPOTS_AT_PRECISION_SQL),
    "grid_counts_by_type": (reports.grid_counts_by_type, hotspots.GRID_COUNTS_BY_TYPE_SQL),
    "hotspot_hour_profile": (reports.hotspot_hour_profile, hotspots.HOTSPOT_HOUR_PROFILE_SQL),
    "monthly_hotspot_changes": (reports.monthly_hotspot_changes, hotspots.MONTHLY_HOTSPOT_CHANGES_SQL),
    "repeat_locations_by_vehicle": (reports.repeat_locations_by_vehicle, records.REPEAT_LOCATIONS_BY_VEHICLE_SQL),
    "duplicate_violation_ids": (reports.duplicate_violation_ids, records.DUPLICATE_VIOLATION_IDS_SQL),
    "late_arrival_report": (reports.late_arrival_report, records.LATE_ARRIVAL_REPORT_SQL),
    "upsert_clean_violations": (reports.upsert_clean_violations, records.UPSERT_CLEAN_VIOLATIONS_SQL),
    "sites_without_violations": (reports.sites_without_violations, sites.SITES_WITHOUT_VIOLATIONS_SQL),
    "unmatched_locations": (reports.unmatched_locations, sites.UNMATCHED_LOCATIONS_SQL),
    "flatten_detections": (reports.flatten_detections, detections.FLATTEN_DETECTIONS_SQL),
    "label_vehicles": (reports.label_vehicles, detections.LABEL_VEHICLES_SQL),
    "distinct_vehicle_types": (reports.distinct_vehicle_types, detections.DISTINCT_VEHICLE_TYPES_SQL),
    "image_vehicle_types": (reports.image_vehicle_types, detections.IMAGE_VEHICLE_TYPES_SQL),
    "detected_vehicle_counts": (reports.detected_vehicle_counts, detections.DETECTED_VEHICLE_COUNTS_SQL),
    "camera_vehicle_mix": (reports.camera_vehicle_mix, detections.CAMERA_VEHICLE_MIX_SQL),
    "images_without_vehicles": (reports.images_without_vehicles, detections.IMAGES_WITHOUT_VEHICLES_SQL),
    "export_raw_json": (reports.export_raw_json, raw_json.EXPORT_RAW_JSON_SQL),
    "standard_analysis": (reports.standard_analysis, jobs.STANDARD_ANALYSIS_SQL),
    "advanced_analysis": (reports.advanced_analysis, jobs.ADVANCED_ANALYSIS_SQL),
    "run_full_analysis": (reports.run_full_analysis, jobs.RUN_FULL_ANALYSIS_SQL),
    "severity_by_type": (reports.severity_by_type, summaries.SEVERITY_BY_TYPE_SQL),
    "type_trend_by_week": (reports.type_trend_by_week, summaries.TYPE_TREND_BY_WEEK_SQL),
    "district_counts": (reports.district_counts, sites.DISTRICT_COUNTS_SQL),
    "site_coordinate_drift": (reports.site_coordinate_drift, sites.SITE_COORDINATE_DRIFT_SQL),
    "camera_hourly_frames": (reports.camera_hourly_frames, detections.CAMERA_HOURLY_FRAMES_SQL),
    "hotspot_zones": (reports.hotspot_zones, zones.HOTSPOT_ZONES_SQL),
    "neighbourhood_hotspots": (reports.neighbourhood_hotspots, zones.NEIGHBOURHOOD_HOTSPOTS_SQL),
    "violation_history": (reports.violation_history, history.VIOLATION_HISTORY_SQL),
    "camera_outages": (reports.camera_outages, detections.CAMERA_OUTAGES_SQL),
    "violation_patterns": (reports.violation_patterns, patterns.VIOLATION_PATTERNS_SQL),
    "refresh_daily_summary": (reports.refresh_daily_summary, daily_summary.DAILY_SUMMARY_SQL),
    "stream_hourly_counts": (stream_reports.stream_hourly_counts, summaries.HOURLY_COUNTS_SQL),
    "stream_type_counts": (stream_reports.stream_type_counts, summaries.TYPE_COUNTS_SQL),
    "stream_grid_counts": (stream_reports.stream_grid_counts, hotspots.GEO_GRID_COUNTS_SQL),
    "stream_hotspots": (stream_reports.stream_hotspots, hotspots.SIGNIFICANT_HOTSPOTS_SQL),
    "stream_location_counts": (stream_reports.stream_location_counts, summaries.STREAM_LOCATION_COUNTS_SQL),
    "stream_hourly_windows": (stream_reports.stream_hourly_windows, summaries.HOURLY_WINDOWS_SQL),
    "stream_dedupe_ids": (stream_reports.stream_dedupe_ids, records.FIRST_PER_ID_SQL),
    "stream_image_vehicle_types": (stream_reports.stream_image_vehicle_types, detections.IMAGE_VEHICLE_TYPES_SQL),
    "stream_clean_violations": (stream_reports.stream_clean_violations, cleaning.STREAM_CLEAN_VIOLATIONS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    query, sql = CASES[name]
    assert rows_of(query(spark, path)) == sql_rows(con, sql)
