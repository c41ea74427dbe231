"""Vehicle classes of the object detector's class numbering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector class ids that are vehicles, and their names.
VEHICLE_CLASSES = {2: "Car", 3: "Motorcycle", 5: "Bus", 7: "Truck"}


def is_vehicle_class(class_id: Column, classes: dict[int, str] = VEHICLE_CLASSES) -> Column:
    """True when the class id is one of the vehicle classes; null ids are not."""
    return F.coalesce(class_id.isin(*classes), F.lit(False))


def vehicle_name(class_id: Column, classes: dict[int, str] = VEHICLE_CLASSES) -> Column:
    """Vehicle name of a class id, null for any other id."""
    branches = [(class_id == F.lit(k), F.lit(v)) for k, v in classes.items()]
    first_cond, first_val = branches[0]
    return reduce(lambda acc, b: acc.when(b[0], b[1]), branches[1:], F.when(first_cond, first_val))
