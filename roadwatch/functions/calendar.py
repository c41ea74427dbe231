"""Time-of-day and day-of-week labels of an event timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schema import WEEKDAYS


def hour_of_day(ts: Column) -> Column:
    """Hour 0 to 23 of the timestamp's wall clock."""
    return F.hour(ts)


def weekday_name(ts: Column) -> Column:
    """English three-letter weekday, 'Mon' to 'Sun'."""
    return F.date_format(ts, "E")


def weekday_position(name: Column) -> Column:
    """Calendar position of a weekday name: 1 for Mon up to 7 for Sun."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), name).cast("int")


def three_hour_bucket(hour: Column) -> Column:
    """First hour of the 3-hour bucket of an hour, as unpadded text ('0'..'21').

    The bucket ignores the date, so it is a label rather than an event-time
    window.
    """
    return (F.floor(hour / 3) * 3).cast("int").cast("string")


def day_type(ts: Column) -> Column:
    """'Weekend' on Saturday and Sunday, otherwise 'Weekday'."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
