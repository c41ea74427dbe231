"""Parsing of the raw text fields: blanks, event times, integers, coordinates.

Each parser checks the exact shape of the text with a regular expression
before converting it, so the result does not depend on how lenient Spark's
casts are (they also accept tabs, hexadecimal floats or type suffixes) nor
on whether ANSI mode is on: anything that is not of the accepted shape
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All shapes end in \z: '$' would also accept a final line break.
# Accepted event-time shapes: 'yyyy-MM-dd HH:mm:ss' and 'yyyy-MM-ddTHH:mm:ssZ'
# (T and Z in either case). The calendar check is left to the timestamp builder.
EVENT_TIME_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}|[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}[Zz])\z"
)

# An optionally signed run of decimal digits.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"

# Plain decimal text, optionally signed and with an exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Names of the non-finite values, any case, optionally signed.
NAN_SHAPE = r"^(?i)[+-]?nan\z"
POSITIVE_INFINITY_SHAPE = r"^(?i)[+]?inf(inity)?\z"
NEGATIVE_INFINITY_SHAPE = r"^(?i)-inf(inity)?\z"


def space_trim(c: Column) -> Column:
    """Removes leading and trailing U+0020 spaces only; tabs and others stay."""
    return F.btrim(c, F.lit(" "))


def blank_to_null(c: Column) -> Column:
    """Space-trims the text and turns an empty result into null."""
    return F.nullif(space_trim(c), F.lit(""))


def parse_event_time(c: Column) -> Column:
    """Parses a trimmed event-time text into a timestamp of its wall clock.

    After the shape check, the six fields are read as integers and built
    into a timestamp, which rejects impossible dates and times (30 February,
    hour 24); second 60, which the builder would carry into the next
    minute, is rejected first. The fields are read in the session time
    zone, which the jobs pin to UTC.
    """
    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    second = field(18, 2)
    return F.when(
        c.rlike(EVENT_TIME_SHAPE) & (second < F.lit(60)),
        F.try_make_timestamp(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), second),
    ).cast("timestamp")


def parse_int(c: Column) -> Column:
    """Signed decimal digits within the 32-bit range give an int; else null."""
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("int"))


def parse_coordinate(c: Column) -> Column:
    """Plain decimal text gives the nearest double; NaN and infinities by name.

    No range check is made. Decimal commas, 'N/A' and any other text give
    null.
    """
    return (
        F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))
        .when(c.rlike(NAN_SHAPE), F.lit(float("nan")))
        .when(c.rlike(POSITIVE_INFINITY_SHAPE), F.lit(float("inf")))
        .when(c.rlike(NEGATIVE_INFINITY_SHAPE), F.lit(float("-inf")))
    )
