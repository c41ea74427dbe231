"""Grouped counts of clean violations by time, type, place and vehicle.

Every count is ``count(*)`` named Total_Violations; groups without rows are
absent. Spark computes each as a partial aggregate before the shuffle, so a
hot key (one site may carry a tenth of all rows) is pre-combined per task and
never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import day_type, hour_of_day, three_hour_bucket, weekday_name
from roadwatch.operators.cleaning import with_clean as _with_clean
from roadwatch.operators.features import BUCKET_SQL, DAY_TYPE_SQL, HOUR_SQL, WEEKDAY_SQL
from roadwatch.schema import COUNT, THREE_HOUR_BUCKETS

CROSSTAB_KEY = "Violation_Type_Time_Window_3Hr"


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Count per hour of day, ascending hour."""
    hours = clean.select(hour_of_day(F.col("Timestamp")).alias("Violation_Hour"))
    return _count(hours, "Violation_Hour").orderBy("Violation_Hour")


def dayofweek_counts(clean: DataFrame) -> DataFrame:
    """Count per weekday name."""
    days = clean.select(weekday_name(F.col("Timestamp")).alias("Violation_DayOfWeek"))
    return _count(days, "Violation_DayOfWeek")


def type_counts(clean: DataFrame) -> DataFrame:
    """Count per violation type, largest first, ties by type."""
    return _count(clean, "Violation_Type").orderBy(F.desc(COUNT), F.asc("Violation_Type"))


def location_counts(clean: DataFrame) -> DataFrame:
    """Count per location, the filled-in 'Unknown' included."""
    return _count(clean, "Location")


def top_locations(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` busiest locations of a location count, ties by name.

    Planned as a single top-k (TakeOrderedAndProject), not a full sort.
    """
    return counts.orderBy(F.desc(COUNT), F.asc("Location")).limit(top_n)


def crosstab_from_pairs(pairs: DataFrame, count_col: str = COUNT) -> DataFrame:
    """Pivots (Violation_Type, Time_Window_3Hr, count) rows into the crosstab.

    All eight bucket columns are always present, in numeric order, with 0
    where a type has no row; the column set is fixed so no job is needed to
    discover it.
    """
    sums = [
        F.coalesce(F.sum(F.when(F.col("Time_Window_3Hr") == b, F.col(count_col))), F.lit(0)).cast("bigint").alias(b)
        for b in THREE_HOUR_BUCKETS
    ]
    return pairs.groupBy(F.col("Violation_Type").alias(CROSSTAB_KEY)).agg(*sums)


def type_3hr_crosstab(clean: DataFrame) -> DataFrame:
    """Contingency table of type by 3-hour bucket, zeros filled in.

    One aggregation keyed by type with eight conditional counts, so the
    shuffle carries one row per type and task.
    """
    bucket = three_hour_bucket(hour_of_day(F.col("Timestamp")))
    counts = [F.count_if(bucket == b).alias(b) for b in THREE_HOUR_BUCKETS]
    return clean.groupBy(F.col("Violation_Type").alias(CROSSTAB_KEY)).agg(*counts)


def type_daytype_counts(clean: DataFrame) -> DataFrame:
    """Count per type and day type, largest first, ties by type then day type."""
    pairs = clean.select("Violation_Type", day_type(F.col("Timestamp")).alias("Day_Type"))
    return _count(pairs, "Violation_Type", "Day_Type").orderBy(F.desc(COUNT), "Violation_Type", "Day_Type")


def location_hour_counts(clean: DataFrame) -> DataFrame:
    """Count per location and hour of day."""
    pairs = clean.select("Location", hour_of_day(F.col("Timestamp")).alias("Violation_Hour"))
    return _count(pairs, "Location", "Violation_Hour")


def type_hour_counts(clean: DataFrame) -> DataFrame:
    """Count per violation type and hour of day."""
    pairs = clean.select("Violation_Type", hour_of_day(F.col("Timestamp")).alias("Violation_Hour"))
    return _count(pairs, "Violation_Type", "Violation_Hour")


def vehicle_type_counts(clean: DataFrame) -> DataFrame:
    """Count per recorded vehicle type; all missing types form one null row."""
    return _count(clean, "Vehicle_Type")


def type_trend_by_week(clean: DataFrame) -> DataFrame:
    """Count per violation type and calendar week (weeks start on Monday)."""
    weeks = clean.select(F.to_date(F.date_trunc("week", F.col("Timestamp"))).alias("Week_Start"), "Violation_Type")
    return _count(weeks, "Week_Start", "Violation_Type")


def severity_by_type(clean: DataFrame) -> DataFrame:
    """Count per violation type and severity; unreadable severities under null."""
    return _count(clean, "Violation_Type", "Severity")


def severity_counts(clean: DataFrame) -> DataFrame:
    """Count per severity value; unreadable severities form one null row."""
    return _count(clean, "Severity")


# Reference SQL (DuckDB dialect) over ``violation_records``.



def _count_sql(key_exprs: str, group: str, source: str = "clean") -> str:
    return _with_clean(f"SELECT {key_exprs}, count(*) AS Total_Violations FROM {source} GROUP BY {group}")


HOURLY_COUNTS_SQL = _count_sql(f"{HOUR_SQL} AS Violation_Hour", "1")
DAYOFWEEK_COUNTS_SQL = _count_sql(f"{WEEKDAY_SQL} AS Violation_DayOfWeek", "1")
TYPE_COUNTS_SQL = _count_sql("Violation_Type", "1")
LOCATION_COUNTS_SQL = _count_sql("Location", "1")
TYPE_DAYTYPE_COUNTS_SQL = _count_sql(f"Violation_Type, {DAY_TYPE_SQL} AS Day_Type", "1, 2")
LOCATION_HOUR_COUNTS_SQL = _count_sql(f"Location, {HOUR_SQL} AS Violation_Hour", "1, 2")
TYPE_HOUR_COUNTS_SQL = _count_sql(f"Violation_Type, {HOUR_SQL} AS Violation_Hour", "1, 2")
VEHICLE_TYPE_COUNTS_SQL = _count_sql("Vehicle_Type", "1")
SEVERITY_COUNTS_SQL = _count_sql("Severity", "1")
SEVERITY_BY_TYPE_SQL = _count_sql("Violation_Type, Severity", "1, 2")
TYPE_TREND_BY_WEEK_SQL = _count_sql("CAST(date_trunc('week', \"Timestamp\") AS DATE) AS Week_Start, Violation_Type", "1, 2")
TOP_LOCATIONS_SQL = _with_clean(
    "SELECT Location, count(*) AS Total_Violations FROM clean GROUP BY 1 "
    "ORDER BY Total_Violations DESC, Location ASC LIMIT 10"
)
TYPE_3HR_CROSSTAB_SQL = _with_clean(
    "SELECT Violation_Type AS Violation_Type_Time_Window_3Hr, "
    + ", ".join(f"count(*) FILTER (WHERE {BUCKET_SQL} = '{b}') AS \"{b}\"" for b in THREE_HOUR_BUCKETS)
    + " FROM clean GROUP BY 1"
)
STREAM_LOCATION_COUNTS_SQL = _with_clean(
    "SELECT Location, Total_Violations, CAST(CASE WHEN rk <= 10 THEN rk END AS INTEGER) AS Top_Rank FROM ("
    "SELECT Location, count(*) AS Total_Violations, "
    "row_number() OVER (ORDER BY count(*) DESC, Location ASC) AS rk FROM clean GROUP BY Location) AS r"
)
HOURLY_WINDOWS_SQL = _with_clean(
    "SELECT date_trunc('hour', \"Timestamp\") AS Window_Start, date_trunc('hour', \"Timestamp\") + INTERVAL 1 HOUR AS Window_End, "
    "count(*) AS Total_Violations FROM clean GROUP BY 1, 2"
)
