"""Object-detector output per camera frame, turned into vehicle tables.

A frame uploaded twice appears as identical rows. Per-frame work is done
with higher-order array functions on each row, so the boxes are never
shuffled to deduplicate frames: copies are removed afterwards on a few
narrow columns, with map-side pre-aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import VEHICLE_CLASSES, is_vehicle_class, vehicle_name


# Only the class ids (and box ids where needed) of the boxes are read, as
# arrays of the struct fields, so the Parquet scan skips confidence and
# geometry.
def _class_ids():
    return F.col("boxes.class_id")


def _box_ids():
    return F.col("boxes.box_id")


def _vehicle_classes(class_ids):
    return F.filter(class_ids, lambda c: is_vehicle_class(c))


def flatten_detections(detections: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per box of each distinct frame: image_id, box_id, class_id.

    Copies of a frame are identical rows, so removing equal rows keyed by the
    box position drops the second upload while two equal boxes of one frame
    both stay. All columns are grouping keys, so the dedupe is a hash
    aggregate with a map-side pass.
    """
    cols = list(extra or [])
    pairs = F.arrays_zip(_box_ids().alias("box_id"), _class_ids().alias("class_id"))
    boxes = detections.select("image_id", *cols, F.posexplode(pairs).alias("pos", "box"))
    flat = boxes.select(
        "image_id", *cols, "pos", F.col("box.box_id").alias("box_id"), F.col("box.class_id").alias("class_id")
    )
    return flat.distinct().select("image_id", *cols, "box_id", "class_id")


def label_vehicles(boxes: DataFrame, classes: dict[int, str] = VEHICLE_CLASSES) -> DataFrame:
    """Keeps vehicle boxes (by default classes 2, 3, 5, 7) and names their type."""
    return boxes.filter(is_vehicle_class(F.col("class_id"), classes)).withColumn(
        "Vehicle_Type", vehicle_name(F.col("class_id"), classes)
    )


def distinct_vehicle_types(labelled: DataFrame) -> DataFrame:
    """One row per (image_id, Vehicle_Type) seen; frames without vehicles give none."""
    return labelled.select("image_id", "Vehicle_Type").distinct()


def image_vehicle_types_per_row(detections: DataFrame) -> DataFrame:
    """Vehicle names and vehicle-box count of each frame row that shows a vehicle.

    Computed on the row's own array, so it needs no shuffle; copies of a
    frame give equal rows.
    """
    vehicles = _vehicle_classes(_class_ids())
    per_frame = detections.select(
        "image_id",
        F.array_sort(F.array_distinct(F.transform(vehicles, lambda c: vehicle_name(c)))).alias("Vehicle_Types"),
        F.size(vehicles).cast("bigint").alias("Vehicle_Boxes"),
    )
    return per_frame.filter(F.col("Vehicle_Boxes") > 0)


def image_vehicle_types(detections: DataFrame) -> DataFrame:
    """Per frame with a vehicle: the sorted distinct vehicle names and the vehicle-box count."""
    return image_vehicle_types_per_row(detections).distinct()


def detected_vehicle_counts(labelled: DataFrame) -> DataFrame:
    """Per vehicle type: its boxes and the distinct frames showing it."""
    per_frame = labelled.groupBy("Vehicle_Type", "image_id").agg(F.count(F.lit(1)).alias("n"))
    return per_frame.groupBy("Vehicle_Type").agg(
        F.sum("n").cast("bigint").alias("Boxes"), F.count(F.lit(1)).alias("Frames")
    )


def camera_vehicle_mix(labelled_with_camera: DataFrame) -> DataFrame:
    """Vehicle boxes per camera and type; a busy camera is pre-combined per task."""
    return labelled_with_camera.groupBy("camera_id", "Vehicle_Type").agg(F.count(F.lit(1)).alias("Boxes"))


def camera_hourly_frames(detections: DataFrame) -> DataFrame:
    """Frames and vehicle boxes per camera and hour of each day (null hour without a clock), so that silent hours show.

    Each frame row yields its own values; copies are removed with a
    pre-aggregated distinct before counting, so a busy camera or a much
    copied frame is combined per task.
    """
    vehicles = F.coalesce(F.size(_vehicle_classes(_class_ids())), F.lit(0))
    per_frame = detections.select(
        "image_id",
        "camera_id",
        F.date_trunc("hour", "captured_at").alias("Capture_Hour"),
        F.greatest(vehicles, F.lit(0)).cast("bigint").alias("n"),
    ).distinct()
    return per_frame.groupBy("camera_id", "Capture_Hour").agg(
        F.count(F.lit(1)).alias("Frames"), F.sum("n").cast("bigint").alias("Vehicle_Boxes")
    )


def images_without_vehicles(detections: DataFrame) -> DataFrame:
    """Frames that yield no vehicle, with the reason: failed, empty or no_vehicle."""
    reason = (
        F.when(F.col("boxes").isNull(), F.lit("failed"))
        .when(F.size("boxes") == 0, F.lit("empty"))
        .otherwise(F.lit("no_vehicle"))
    )
    has_vehicle = F.coalesce(F.exists(_class_ids(), lambda c: is_vehicle_class(c)), F.lit(False))
    frames = detections.filter(~has_vehicle).select("image_id", "camera_id", reason.alias("Reason"))
    return frames.distinct()


def camera_outages(detections: DataFrame, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` whole hours (UTC) in which a camera that had delivered frames delivered none.

    A run that still lasts ends with the newest capture hour of all cameras
    and has no Outage_End. Frames are reduced to the hours in which each
    camera was up before any comparison.
    """
    up = detections.where("captured_at IS NOT NULL").select("camera_id", F.floor(F.unix_micros("captured_at") / 3_600_000_000).cast("bigint").alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy("camera_id").orderBy("hour"))
    newest = detections.agg(F.floor(F.unix_micros(F.max("captured_at")) / 3_600_000_000).cast("bigint")).scalar()
    runs = up.select("camera_id", "hour", following.alias("again"))
    runs = runs.withColumn("Hours", F.coalesce(F.col("again"), newest + 1) - F.col("hour") - 1).where(F.col("Hours") >= min_hours)
    start, end = (F.timestamp_seconds(hour * 3600) for hour in (F.col("hour") + 1, F.col("again")))
    return runs.select("camera_id", start.alias("Outage_Start"), end.alias("Outage_End"), "Hours")


# Reference SQL (DuckDB dialect) over ``detections``.

_FRAMES_SQL = "SELECT DISTINCT image_id, camera_id, boxes FROM detections"
_BOXES_SQL = (
    "SELECT image_id, camera_id, b.box_id AS box_id, b.class_id AS class_id FROM ("
    "SELECT image_id, camera_id, unnest(boxes) AS b FROM (SELECT DISTINCT image_id, camera_id, boxes FROM detections) AS f) AS u"
)
_NAME_SQL = "CASE class_id WHEN 2 THEN 'Car' WHEN 3 THEN 'Motorcycle' WHEN 5 THEN 'Bus' WHEN 7 THEN 'Truck' END"
_LABELLED_SQL = f"SELECT image_id, camera_id, box_id, class_id, {_NAME_SQL} AS Vehicle_Type FROM ({_BOXES_SQL}) AS x WHERE class_id IN (2, 3, 5, 7)"

FLATTEN_DETECTIONS_SQL = f"SELECT image_id, box_id, class_id FROM ({_BOXES_SQL}) AS x"
LABEL_VEHICLES_SQL = f"SELECT image_id, box_id, class_id, Vehicle_Type FROM ({_LABELLED_SQL}) AS x"
DISTINCT_VEHICLE_TYPES_SQL = f"SELECT DISTINCT image_id, Vehicle_Type FROM ({_LABELLED_SQL}) AS x"
DETECTED_VEHICLE_COUNTS_SQL = (
    f"SELECT Vehicle_Type, count(*) AS Boxes, count(DISTINCT image_id) AS Frames FROM ({_LABELLED_SQL}) AS x GROUP BY 1"
)
CAMERA_VEHICLE_MIX_SQL = f"SELECT camera_id, Vehicle_Type, count(*) AS Boxes FROM ({_LABELLED_SQL}) AS x GROUP BY 1, 2"
IMAGE_VEHICLE_TYPES_SQL = (
    "SELECT image_id, list_sort(list_distinct(list(Vehicle_Type))) AS Vehicle_Types, count(*) AS Vehicle_Boxes "
    f"FROM ({_LABELLED_SQL}) AS x GROUP BY 1"
)
IMAGES_WITHOUT_VEHICLES_SQL = (
    "SELECT image_id, camera_id, CASE WHEN boxes IS NULL THEN 'failed' WHEN len(boxes) = 0 THEN 'empty' "
    f"ELSE 'no_vehicle' END AS Reason FROM ({_FRAMES_SQL}) AS f "
    "WHERE boxes IS NULL OR NOT list_bool_or([COALESCE(b.class_id IN (2, 3, 5, 7), false) FOR b IN boxes]) OR len(boxes) = 0"
)
CAMERA_HOURLY_FRAMES_SQL = (
    "SELECT camera_id, date_trunc('hour', CAST(captured_at AS TIMESTAMP)) AS Capture_Hour, count(*) AS Frames, "
    "CAST(sum(n) AS BIGINT) AS Vehicle_Boxes FROM (SELECT DISTINCT image_id, camera_id, captured_at, "
    "COALESCE(len(list_filter(boxes, lambda b: b.class_id IN (2, 3, 5, 7))), 0) AS n FROM detections) AS f GROUP BY 1, 2"
)
CAMERA_OUTAGES_SQL = """
SELECT camera_id, hour + INTERVAL 1 HOUR AS Outage_Start, again AS Outage_End,
       date_diff('hour', hour, COALESCE(again, newest + INTERVAL 1 HOUR)) - 1 AS Hours
FROM (SELECT *, lead(hour) OVER (PARTITION BY camera_id ORDER BY hour) AS again, max(hour) OVER () AS newest
      FROM (SELECT DISTINCT camera_id, date_trunc('hour', CAST(captured_at AS TIMESTAMP)) AS hour FROM detections WHERE captured_at IS NOT NULL) AS up) AS runs
WHERE date_diff('hour', hour, COALESCE(again, newest + INTERVAL 1 HOUR)) > 24
"""
