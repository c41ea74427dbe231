from roadwatch.operators import detections
from roadwatch.schema import DETECTIONS_SCHEMA


def frames(spark, rows):
    """Made-up detector output for the test: (image_id, camera, class ids of its boxes)."""
    full = []
    for image_id, camera, boxes in rows:
        box_rows = None if boxes is None else [(image_id * 100 + i, c, 0.9, 0.0, 0.0, 1.0, 1.0) for i, c in enumerate(boxes)]
        full.append((image_id, camera, None, f"/frames/{image_id}.jpg", box_rows))
    return spark.createDataFrame(full, DETECTIONS_SCHEMA)


ROWS = [
    (1, "CAM1", [2, 2, 3, 0]),
    (1, "CAM1", [2, 2, 3, 0]),
    (2, "CAM1", [0, 9, None, -1, 80]),
    (3, "CAM2", []),
    (4, "CAM2", None),
    (5, "CAM2", [7, 5, 5]),
]


def test_flatten_counts_each_distinct_frame_once(spark):
    flat = detections.flatten_detections(frames(spark, ROWS))
    assert flat.count() == 4 + 5 + 3
    assert flat.filter("class_id IS NULL").count() == 1


def test_vehicle_labels_and_types(spark):
    labelled = detections.label_vehicles(detections.flatten_detections(frames(spark, ROWS)))
    assert sorted(r.Vehicle_Type for r in labelled.collect()) == ["Bus", "Bus", "Car", "Car", "Motorcycle", "Truck"]
    per_frame = {r.image_id: (r.Vehicle_Types, r.Vehicle_Boxes) for r in detections.image_vehicle_types(frames(spark, ROWS)).collect()}
    assert per_frame == {1: (["Car", "Motorcycle"], 3), 5: (["Bus", "Truck"], 3)}
    distinct = sorted(tuple(r) for r in detections.distinct_vehicle_types(labelled).collect())
    assert distinct == [(1, "Car"), (1, "Motorcycle"), (5, "Bus"), (5, "Truck")]


def test_frames_without_vehicles_have_reasons(spark):
    got = sorted(tuple(r) for r in detections.images_without_vehicles(frames(spark, ROWS)).collect())
    assert got == [(2, "CAM1", "no_vehicle"), (3, "CAM2", "empty"), (4, "CAM2", "failed")]


def test_counts_per_type_and_camera(spark):
    df = frames(spark, ROWS)
    labelled = detections.label_vehicles(detections.flatten_detections(df))
    counts = {r.Vehicle_Type: (r.Boxes, r.Frames) for r in detections.detected_vehicle_counts(labelled).collect()}
    assert counts == {"Car": (2, 1), "Motorcycle": (1, 1), "Bus": (2, 1), "Truck": (1, 1)}
    mix = detections.camera_vehicle_mix(detections.label_vehicles(detections.flatten_detections(df, extra=["camera_id"])))
    assert sorted(tuple(r) for r in mix.collect()) == [("CAM1", "Car", 2), ("CAM1", "Motorcycle", 1), ("CAM2", "Bus", 2), ("CAM2", "Truck", 1)]
