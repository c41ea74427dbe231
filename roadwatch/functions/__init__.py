"""Column expressions built from Spark's built-in functions.

Everything here stays inside the JVM and whole-stage code generation; no
expression calls back into Python.
"""

from roadwatch.functions.calendar import day_type, hour_of_day, three_hour_bucket, weekday_name, weekday_position
from roadwatch.functions.geo import grid_key, is_finite, rounded_coordinate
from roadwatch.functions.parsing import blank_to_null, parse_coordinate, parse_event_time, parse_int, space_trim
from roadwatch.functions.vehicles import VEHICLE_CLASSES, is_vehicle_class, vehicle_name

__all__ = [
    "VEHICLE_CLASSES",
    "blank_to_null",
    "day_type",
    "grid_key",
    "hour_of_day",
    "is_finite",
    "is_vehicle_class",
    "parse_coordinate",
    "parse_event_time",
    "parse_int",
    "rounded_coordinate",
    "space_trim",
    "three_hour_bucket",
    "vehicle_name",
    "weekday_name",
    "weekday_position",
]
