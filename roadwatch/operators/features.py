"""Derived columns for the analyses: time labels and map grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import day_type, grid_key, hour_of_day, rounded_coordinate, three_hour_bucket, weekday_name
from roadwatch.operators.cleaning import filter_geocoded
from roadwatch.operators.cleaning import with_clean as _with_clean


def with_hour(df: DataFrame) -> DataFrame:
    """Adds Violation_Hour, 0 to 23."""
    return df.withColumn("Violation_Hour", hour_of_day(F.col("Timestamp")))


def with_day_of_week(df: DataFrame) -> DataFrame:
    """Adds Violation_DayOfWeek, 'Mon' to 'Sun'."""
    return df.withColumn("Violation_DayOfWeek", weekday_name(F.col("Timestamp")))


def with_time_window(df: DataFrame) -> DataFrame:
    """Adds Time_Window_3Hr, the start hour of the 3-hour bucket as text."""
    return df.withColumn("Time_Window_3Hr", three_hour_bucket(hour_of_day(F.col("Timestamp"))))


def with_day_type(df: DataFrame) -> DataFrame:
    """Adds Day_Type, 'Weekend' or 'Weekday'."""
    return df.withColumn("Day_Type", day_type(F.col("Timestamp")))


def time_features(df: DataFrame) -> DataFrame:
    """All four time labels of each clean row."""
    return df.transform(with_hour).transform(with_day_of_week).transform(with_time_window).transform(with_day_type)


def with_grid_cell(df: DataFrame, precision: int = 3) -> DataFrame:
    """Adds Lat_Rounded, Long_Rounded and the cell key Geo_Grid_Cell."""
    return df.withColumns(
        {
            "Lat_Rounded": rounded_coordinate(F.col("Latitude"), precision),
            "Long_Rounded": rounded_coordinate(F.col("Longitude"), precision),
            "Geo_Grid_Cell": grid_key(F.col("Latitude"), F.col("Longitude"), precision),
        }
    )


def grid_cells(clean: DataFrame, precision: int = 3) -> DataFrame:
    """Every geocoded clean row with its map grid cell."""
    return with_grid_cell(filter_geocoded(clean), precision)


# Reference SQL (DuckDB dialect) over ``violation_records``.

HOUR_SQL = 'CAST(hour("Timestamp") AS INTEGER)'
WEEKDAY_SQL = "strftime(\"Timestamp\", '%a')"
BUCKET_SQL = 'CAST(CAST(floor(hour("Timestamp") / 3) * 3 AS INTEGER) AS VARCHAR)'
DAY_TYPE_SQL = "CASE WHEN isodow(\"Timestamp\") > 5 THEN 'Weekend' ELSE 'Weekday' END"
ROUNDED_SQL = "CAST(round(TRY_CAST({c} AS DECIMAL(18,9)), {p}) AS DOUBLE)"


def grid_key_sql(precision: int = 3) -> str:
    """The grid key of Latitude and Longitude rounded to ``precision`` places."""
    lat = ROUNDED_SQL.format(c="Latitude", p=precision)
    lon = ROUNDED_SQL.format(c="Longitude", p=precision)
    return f"CAST({lat} AS VARCHAR) || '_' || CAST({lon} AS VARCHAR)"


TIME_FEATURES_SQL = _with_clean(
    f"""SELECT Violation_ID, "Timestamp", Location, Violation_Type, Vehicle_Type, Severity, Latitude, Longitude,
       {HOUR_SQL} AS Violation_Hour, {WEEKDAY_SQL} AS Violation_DayOfWeek,
       {BUCKET_SQL} AS Time_Window_3Hr, {DAY_TYPE_SQL} AS Day_Type FROM clean"""
)
GRID_CELLS_SQL = _with_clean(
    f"""SELECT Violation_ID, "Timestamp", Location, Violation_Type, Vehicle_Type, Severity, Latitude, Longitude,
       {ROUNDED_SQL.format(c='Latitude', p=3)} AS Lat_Rounded, {ROUNDED_SQL.format(c='Longitude', p=3)} AS Long_Rounded,
       {grid_key_sql(3)} AS Geo_Grid_Cell FROM geo"""
)
