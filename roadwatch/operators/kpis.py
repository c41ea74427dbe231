"""Headline figures of the dashboard, computed from the summary tables.

Ties always go to the smallest value in code-point order (Spark compares
strings by their UTF-8 bytes, which preserves code-point order), and results
are re-sorted after every read, so no figure depends on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import weekday_position
from roadwatch.operators.summaries import (
    DAYOFWEEK_COUNTS_SQL,
    HOURLY_COUNTS_SQL,
    LOCATION_COUNTS_SQL,
    TOP_LOCATIONS_SQL,
    TYPE_COUNTS_SQL,
)
from roadwatch.schema import COUNT


def total_violations(type_counts: DataFrame) -> DataFrame:
    """One row: the sum of the per-type counts; null with no types."""
    return type_counts.agg(F.sum(COUNT).cast("bigint").alias(COUNT))


def _first_by_count(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.desc(COUNT), F.asc(key)).limit(1).select(key, COUNT)


def most_common_violation(type_counts: DataFrame) -> DataFrame:
    """The type with the most clean rows, and its count; no row when empty."""
    return _first_by_count(type_counts, "Violation_Type")


def busiest_location(top_locations: DataFrame) -> DataFrame:
    """The first place of the top locations: the busiest named location."""
    return _first_by_count(top_locations, "Location")


def peak_count(counts: DataFrame) -> DataFrame:
    """One row: the largest Total_Violations of a summary; null when it is empty."""
    return counts.agg(F.max(COUNT).alias("Peak_Count"))


def peak_counts(hourly: DataFrame, dayofweek: DataFrame, types: DataFrame, locations: DataFrame) -> DataFrame:
    """The largest count of each summary that has rows."""
    parts = [("hourly", hourly), ("dayofweek", dayofweek), ("type", types), ("location", locations)]
    peaks = None
    for name, df in parts:
        one = peak_count(df).select(F.lit(name).alias("Summary"), "Peak_Count")
        peaks = one if peaks is None else peaks.unionByName(one)
    return peaks.filter(F.col("Peak_Count").isNotNull())


def weekday_counts_ordered(dayofweek_counts: DataFrame) -> DataFrame:
    """Weekday counts with their calendar position, Monday first."""
    return dayofweek_counts.withColumn("Day_Order", weekday_position(F.col("Violation_DayOfWeek"))).orderBy("Day_Order")


order_weekdays = weekday_counts_ordered


def dashboard_kpis(type_counts: DataFrame, top_locations: DataFrame) -> DataFrame:
    """One row: total violations, most common type and top location.

    Both inputs are tagged and reduced in a single global aggregate, so the
    row exists (with nulls) even when the inputs are empty.
    """
    tagged = type_counts.select(
        F.lit("type").alias("kind"), F.col("Violation_Type").alias("key"), F.col(COUNT).cast("bigint").alias("n")
    ).unionByName(
        top_locations.select(F.lit("place").alias("kind"), F.col("Location").alias("key"), F.col(COUNT).cast("bigint").alias("n"))
    )

    def best(kind: str):
        rank = F.when(F.col("kind") == kind, F.struct(-F.col("n"), F.col("key")))
        return F.min_by(F.when(F.col("kind") == kind, F.col("key")), rank)

    return tagged.agg(
        F.sum(F.when(F.col("kind") == "type", F.col("n"))).cast("bigint").alias(COUNT),
        best("type").alias("Most_Common_Violation"),
        best("place").alias("Top_Location"),
    )


# Reference SQL (DuckDB dialect) over ``violation_records``.

TOTAL_VIOLATIONS_SQL = f"SELECT CAST(sum(Total_Violations) AS BIGINT) AS Total_Violations FROM ({TYPE_COUNTS_SQL}) AS t"
MOST_COMMON_VIOLATION_SQL = (
    f"SELECT Violation_Type, Total_Violations FROM ({TYPE_COUNTS_SQL}) AS t "
    "ORDER BY Total_Violations DESC, Violation_Type ASC LIMIT 1"
)
BUSIEST_LOCATION_SQL = (
    f"SELECT Location, Total_Violations FROM ({TOP_LOCATIONS_SQL}) AS t ORDER BY Total_Violations DESC, Location ASC LIMIT 1"
)
WEEKDAY_COUNTS_ORDERED_SQL = (
    "SELECT Violation_DayOfWeek, Total_Violations, "
    "CAST(list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], Violation_DayOfWeek) AS INTEGER) AS Day_Order "
    f"FROM ({DAYOFWEEK_COUNTS_SQL}) AS d"
)
PEAK_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS Summary, max(Total_Violations) AS Peak_Count FROM ({sql}) AS s{i} HAVING count(*) > 0"
    for i, (name, sql) in enumerate(
        [("hourly", HOURLY_COUNTS_SQL), ("dayofweek", DAYOFWEEK_COUNTS_SQL), ("type", TYPE_COUNTS_SQL), ("location", LOCATION_COUNTS_SQL)]
    )
)
DASHBOARD_KPIS_SQL = (
    f"SELECT (SELECT CAST(sum(Total_Violations) AS BIGINT) FROM ({TYPE_COUNTS_SQL}) AS a) AS Total_Violations, "
    f"(SELECT Violation_Type FROM ({TYPE_COUNTS_SQL}) AS b ORDER BY Total_Violations DESC, Violation_Type LIMIT 1) AS Most_Common_Violation, "
    f"(SELECT Location FROM ({LOCATION_COUNTS_SQL}) AS c ORDER BY Total_Violations DESC, Location LIMIT 1) AS Top_Location"
)
