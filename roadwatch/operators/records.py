"""Record versions: repeated ids, latest and first versions, and lateness.

A feed redelivers rows and sends corrected versions of an id later. The
version order is fixed: arrival time, then batch file, then the clean
columns, nulls lowest. Picking the greatest or least version is a grouped
``max``/``min`` of a struct in that order, an associative reduction Spark
pre-combines per task, so a hot id never gathers all its rows in one place
and merging in any batching gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.cleaning import CLEAN_COLUMNS_SQL, with_clean
from roadwatch.schema import CLEAN_COLUMNS

VERSION_ORDER = ["received_at", "batch_file"] + [c for c in CLEAN_COLUMNS if c != "Violation_ID"]


def _version_struct(columns: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def _pick_version(rows: DataFrame, pick, output: list[str]) -> DataFrame:
    best = rows.groupBy("Violation_ID").agg(pick(_version_struct(VERSION_ORDER)).alias("v"))
    return best.select("Violation_ID", *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER]).select(output)


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: its latest version, with received_at."""
    return _pick_version(rows, F.max, CLEAN_COLUMNS + ["received_at"])


def latest_per_id_with_batch(rows: DataFrame) -> DataFrame:
    """As :func:`latest_per_id`, keeping batch_file so results can be merged again."""
    return _pick_version(rows, F.max, CLEAN_COLUMNS + ["received_at", "batch_file"])


def first_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the first version to arrive, with received_at."""
    return _pick_version(rows, F.min, CLEAN_COLUMNS + ["received_at"])


def duplicate_violation_ids(clean: DataFrame) -> DataFrame:
    """Ids on two or more clean rows: their copies and distinct versions.

    Versions compare all eight columns with nulls equal to nulls: the rows
    are first counted per distinct version (a grouping, in which nulls are
    equal), then the versions per id.
    """
    versions = clean.groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("Violation_ID").agg(
        F.sum("n").cast("bigint").alias("Copies"), F.count(F.lit(1)).alias("Versions")
    )
    return per_id.filter(F.col("Copies") >= 2)


def late_arrival_report(clean_with_arrival: DataFrame) -> DataFrame:
    """Per event date: rows, early and over-a-day-late rows, and the largest lateness.

    Lateness is received_at minus the event time read as UTC, in whole
    seconds rounded down; it is negative for rows that arrive "before" the
    event (camera clock skew).
    """
    lateness_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("Timestamp"))
    rows = clean_with_arrival.select(F.to_date("Timestamp").alias("Event_Date"), lateness_us.alias("us"))
    return rows.groupBy("Event_Date").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(F.col("us") < 0).alias("Early_Rows"),
        F.count_if(F.col("us") > F.lit(24 * 3600 * 1_000_000)).alias("Late_Rows"),
        F.floor(F.max("us") / F.lit(1_000_000)).cast("bigint").alias("Max_Lateness_Seconds"),
    )


def repeat_locations_by_vehicle(current: DataFrame, seconds: int = 600) -> DataFrame:
    """Places and vehicle types with records at most ``seconds`` after the one before.

    Rows without a place or vehicle type are left out. A busy place would fill
    one task, so its records are first counted per second and then compared
    day by day; the last records of a day are shown to the next day as well.
    """
    day = 24 * 3600
    named = current.filter((F.col("Location") != "Unknown") & F.col("Vehicle_Type").isNotNull())
    times = named.groupBy("Location", "Vehicle_Type", F.unix_timestamp("Timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    home, seen_until = F.floor(F.col("at") / day), F.floor((F.col("at") + seconds) / day)
    by_day = times.select("*", home.alias("home"), F.explode(F.sequence(home, seen_until)).alias("day"))
    before = F.lag("at").over(Window.partitionBy("Location", "Vehicle_Type", "day").orderBy("at"))
    close = F.coalesce(F.col("at") - before <= seconds, F.lit(False)).cast("bigint")
    judged = by_day.withColumn("repeats", F.col("n") - 1 + close).filter("day = home")
    groups = judged.groupBy("Location", "Vehicle_Type").agg(F.sum("n").alias("Records"), F.sum("repeats").alias("Repeats"))
    return groups.filter("Repeats > 0")


# Reference SQL (DuckDB dialect) over ``violation_records``.

_VERSION_SQL = 'received_at, batch_file, "Timestamp", Location, Violation_Type, Vehicle_Type, Severity, Latitude, Longitude'
_NULLS_LOW_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _VERSION_SQL.split(", "))
_NULLS_LOW_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in _VERSION_SQL.split(", "))

UPSERT_CLEAN_VIOLATIONS_SQL = with_clean(
    f"SELECT {CLEAN_COLUMNS_SQL}, received_at FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY Violation_ID ORDER BY {_NULLS_LOW_DESC}) AS rn FROM clean) AS r WHERE rn = 1"
)
FIRST_PER_ID_SQL = with_clean(
    f"SELECT {CLEAN_COLUMNS_SQL}, received_at FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY Violation_ID ORDER BY {_NULLS_LOW_ASC}) AS rn FROM clean) AS r WHERE rn = 1"
)
DUPLICATE_VIOLATION_IDS_SQL = with_clean(
    "SELECT Violation_ID, sum(n) AS Copies, count(*) AS Versions FROM ("
    f"SELECT {CLEAN_COLUMNS_SQL}, count(*) AS n FROM clean GROUP BY ALL) AS v GROUP BY Violation_ID HAVING sum(n) >= 2"
)
LATE_ARRIVAL_REPORT_SQL = with_clean(
    'SELECT CAST("Timestamp" AS DATE) AS Event_Date, count(*) AS Rows, '
    'count(*) FILTER (WHERE received_at < "Timestamp") AS Early_Rows, '
    "count(*) FILTER (WHERE received_at > \"Timestamp\" + INTERVAL 24 HOUR) AS Late_Rows, "
    "CAST(floor(max(epoch_us(received_at) - epoch_us(\"Timestamp\")) / 1000000) AS BIGINT) AS Max_Lateness_Seconds "
    "FROM clean GROUP BY 1"
)
REPEAT_LOCATIONS_BY_VEHICLE_SQL = (
    "SELECT Location, Vehicle_Type, count(*) AS Records, count(*) FILTER (WHERE gap <= 600) AS Repeats FROM ("
    'SELECT *, epoch("Timestamp") - lag(epoch("Timestamp")) OVER (PARTITION BY Location, Vehicle_Type ORDER BY "Timestamp") AS gap '
    f"FROM ({UPSERT_CLEAN_VIOLATIONS_SQL}) AS u WHERE Location <> 'Unknown' AND Vehicle_Type IS NOT NULL) AS g "
    "GROUP BY 1, 2 HAVING count(*) FILTER (WHERE gap <= 600) > 0"
)
