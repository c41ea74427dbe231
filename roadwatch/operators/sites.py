"""Matching record locations against the site register.

Names match only as exact text (code points; case, spaces and Unicode form
all count). Clean rows are reduced to their distinct locations before any
join, so the join never sees the raw row volume or a hot location's rows.
Adaptive execution broadcasts the register while it is small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import parse_coordinate
from roadwatch.operators.cleaning import COORDINATE_SQL, filter_geocoded, with_clean
from roadwatch.operators.summaries import LOCATION_COUNTS_SQL
from roadwatch.schema import COUNT

# Mean Earth radius in metres, for great-circle distances.
EARTH_RADIUS_M = 6_371_000.0


def sites_without_violations(sites: DataFrame, clean: DataFrame) -> DataFrame:
    """Registered sites whose exact name no clean row carries."""
    register = sites.select("Location", "district", "site_kind")
    seen = clean.select("Location").distinct()
    return register.join(seen, "Location", "left_anti")


def unmatched_locations(location_counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Location counts whose name matches no registered site, 'Unknown' included."""
    names = sites.select("Location").distinct()
    return location_counts.join(names, "Location", "left_anti").select("Location", COUNT)


def district_counts(location_counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Violations per district of the site register; unregistered places under a null district.

    Works on the per-location counts, so the join sees one row per place
    rather than every violation.
    """
    register = sites.select("Location", "district")
    joined = location_counts.join(register, "Location", "left")
    return joined.groupBy("district").agg(
        F.count("district").alias("Sites"), F.sum(COUNT).cast("bigint").alias(COUNT)
    )


def great_circle_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The distance in metres between two points in degrees, by the haversine formula."""
    rad = F.lit(3.141592653589793 / 180.0)
    dlat = (lat2 - lat1) * rad / 2
    dlon = (lon2 - lon1) * rad / 2
    a = F.sin(dlat) * F.sin(dlat) + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.sin(dlon) * F.sin(dlon)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def site_coordinate_drift(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Per surveyed site with geocoded violations: how far their mean point lies from the survey.

    Geocoded rows are reduced to one mean point per location before the
    join with the register; the distance is the great-circle distance in
    metres. Placeholder points at 0, 0 and impossible ones are left out.
    """
    on_earth = F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
    placed = filter_geocoded(clean).where(on_earth & ~((F.col("Latitude") == 0) & (F.col("Longitude") == 0)))
    points = placed.groupBy("Location").agg(
        F.count(F.lit(1)).alias("Violations"),
        F.avg("Latitude").alias("Mean_Latitude"),
        F.avg("Longitude").alias("Mean_Longitude"),
    )
    surveyed = sites.select(
        "Location",
        parse_coordinate(F.btrim(F.col("Latitude"), F.lit(" "))).alias("Site_Latitude"),
        parse_coordinate(F.btrim(F.col("Longitude"), F.lit(" "))).alias("Site_Longitude"),
    ).filter(F.col("Site_Latitude").isNotNull() & F.col("Site_Longitude").isNotNull())
    joined = points.join(surveyed, "Location")
    drift = great_circle_metres(F.col("Site_Latitude"), F.col("Site_Longitude"), F.col("Mean_Latitude"), F.col("Mean_Longitude"))
    return joined.withColumn("Drift_Metres", drift)


# Reference SQL (DuckDB dialect) over ``violation_records`` and ``sites``.

SITES_WITHOUT_VIOLATIONS_SQL = with_clean(
    "SELECT s.Location, s.district, s.site_kind FROM sites AS s WHERE NOT EXISTS "
    "(SELECT 1 FROM clean AS c WHERE c.Location = s.Location)"
)
UNMATCHED_LOCATIONS_SQL = (
    f"SELECT l.Location, l.Total_Violations FROM ({LOCATION_COUNTS_SQL}) AS l "
    "WHERE NOT EXISTS (SELECT 1 FROM sites AS s WHERE s.Location = l.Location)"
)
_TRIMMED_LATITUDE = "trim(Latitude, ' ')"
_TRIMMED_LONGITUDE = "trim(Longitude, ' ')"
DISTRICT_COUNTS_SQL = (
    f"SELECT s.district, count(s.district) AS Sites, CAST(sum(l.Total_Violations) AS BIGINT) AS Total_Violations "
    f"FROM ({LOCATION_COUNTS_SQL}) AS l LEFT JOIN sites AS s ON s.Location = l.Location GROUP BY s.district"
)
SITE_COORDINATE_DRIFT_SQL = with_clean(
    "SELECT p.Location, p.Violations, p.Mean_Latitude, p.Mean_Longitude, s.Site_Latitude, s.Site_Longitude, "
    f"2 * {EARTH_RADIUS_M} * asin(sqrt(pow(sin(radians(p.Mean_Latitude - s.Site_Latitude) / 2), 2) + "
    "cos(radians(s.Site_Latitude)) * cos(radians(p.Mean_Latitude)) * pow(sin(radians(p.Mean_Longitude - s.Site_Longitude) / 2), 2))) AS Drift_Metres "
    "FROM (SELECT Location, count(*) AS Violations, avg(Latitude) AS Mean_Latitude, avg(Longitude) AS Mean_Longitude "
    "FROM geo WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180 AND NOT (Latitude = 0 AND Longitude = 0) "
    "GROUP BY Location) AS p JOIN (SELECT Location, "
    f"{COORDINATE_SQL.format(c=_TRIMMED_LATITUDE)} AS Site_Latitude, "
    f"{COORDINATE_SQL.format(c=_TRIMMED_LONGITUDE)} AS Site_Longitude "
    "FROM sites) AS s ON s.Location = p.Location WHERE s.Site_Latitude IS NOT NULL AND s.Site_Longitude IS NOT NULL"
)
