"""Coordinate tests and the map grid key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    """True for a value that is neither NaN nor infinite; null for null.

    One comparison: Spark orders NaN above infinity, so only finite values
    are below it.
    """
    return F.abs(c) < F.lit(float("inf"))


def rounded_coordinate(c: Column, precision: int) -> Column:
    """The coordinate's shortest decimal form rounded to ``precision`` places.

    Halves go away from zero (Spark rounds the decimal form, not the binary
    value), and -0.0004 gives 0.0.
    """
    return F.round(c, precision) + F.lit(0.0)


def _decimal_text(c: Column, precision: int) -> Column:
    """Shortest decimal text of the rounded value, one digit after the point at least.

    Rounding through a decimal keeps large magnitudes out of scientific
    notation; the double's own text is the fallback beyond 38 digits. The
    text is never null (a null coordinate gives an empty part), so Spark
    infers no extra not-null filters on keys built from it.
    """
    fixed = c.try_cast(f"decimal(38,{precision})").cast("string")
    shortest = F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), "[.]$", ".0")
    return F.coalesce(shortest, F.round(c, precision).cast("string"), F.lit(""))


def grid_key(lat: Column, lon: Column, precision: int = 3) -> Column:
    """Grid cell key '<lat>_<lon>' of the coordinates rounded to ``precision``."""
    return F.concat(_decimal_text(lat, precision), F.lit("_"), _decimal_text(lon, precision))
