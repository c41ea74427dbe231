"""Schemas of the raw feed, the clean table and the stored result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight raw fields of a violation record, in feed order.
RAW_FIELDS = [
    "Violation_ID",
    "Timestamp",
    "Location",
    "Violation_Type",
    "Vehicle_Type",
    "Severity",
    "Latitude",
    "Longitude",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("Violation_ID", T.StringType(), True),
        T.StructField("Timestamp", T.TimestampType(), True),
        T.StructField("Location", T.StringType(), True),
        T.StructField("Violation_Type", T.StringType(), True),
        T.StructField("Vehicle_Type", T.StringType(), True),
        T.StructField("Severity", T.IntegerType(), True),
        T.StructField("Latitude", T.DoubleType(), True),
        T.StructField("Longitude", T.DoubleType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Columns that must be present for a record to be kept.
REQUIRED_COLUMNS = ["Violation_ID", "Violation_Type", "Timestamp"]

# Start hours of the eight 3-hour buckets of the day, as stored column names.
THREE_HOUR_BUCKETS = ["0", "3", "6", "9", "12", "15", "18", "21"]

# English three-letter weekday names, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

COUNT = "Total_Violations"

RESULT_SCHEMAS = {
    "hourly_counts": "Violation_Hour int, Total_Violations bigint",
    "dayofweek_counts": "Violation_DayOfWeek string, Total_Violations bigint",
    "type_counts": "Violation_Type string, Total_Violations bigint",
    "top_locations": "Location string, Total_Violations bigint",
    "type_3hr_crosstab": "Violation_Type_Time_Window_3Hr string, "
    + ", ".join(f"`{b}` bigint" for b in THREE_HOUR_BUCKETS),
    "type_daytype_counts": "Violation_Type string, Day_Type string, Total_Violations bigint",
    "geo_grid_counts": "Geo_Grid_Cell string, Total_Violations bigint",
    "significant_hotspots": "Geo_Grid_Cell string, Total_Violations bigint",
    "kmeans_cluster_density": "prediction int, Violation_Count bigint",
}

# The raw feed table: the eight fields plus its delivery columns.
FEED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("batch_file", T.StringType(), True), T.StructField("received_at", T.TimestampType(), True)]
)

BOX_SCHEMA = T.StructType(
    [
        T.StructField("box_id", T.LongType(), True),
        T.StructField("class_id", T.IntegerType(), True),
        T.StructField("confidence", T.DoubleType(), True),
        T.StructField("x_min", T.FloatType(), True),
        T.StructField("y_min", T.FloatType(), True),
        T.StructField("x_max", T.FloatType(), True),
        T.StructField("y_max", T.FloatType(), True),
    ]
)

DETECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.LongType(), True),
        T.StructField("camera_id", T.StringType(), True),
        T.StructField("captured_at", T.TimestampType(), True),
        T.StructField("image_path", T.StringType(), True),
        T.StructField("boxes", T.ArrayType(BOX_SCHEMA), True),
    ]
)
