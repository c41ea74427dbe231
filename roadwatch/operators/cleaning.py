"""Cleaning the raw feed into the typed violation table, and its bookkeeping.

The steps run in a fixed order: blanks become nulls first, then the text
fields are parsed, the place is filled, and only then rows without an id,
type or event time are dropped. Nothing else is removed: no case folding,
no range checks and no de-duplication.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import blank_to_null, is_finite, parse_coordinate, parse_event_time, parse_int
from roadwatch.schema import CLEAN_COLUMNS, RAW_FIELDS, REQUIRED_COLUMNS

UNKNOWN_LOCATION = "Unknown"


def normalize_blanks(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Space-trims the raw fields and turns empty values into nulls.

    Other columns pass through unchanged and in place.
    """
    targets = set(columns or RAW_FIELDS)
    return df.select([blank_to_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Replaces the Timestamp text by its parsed value (null when unreadable)."""
    return df.withColumn("Timestamp", parse_event_time(F.col("Timestamp")))


def cast_severity(df: DataFrame) -> DataFrame:
    """Severity text to int; text that is not an int gives null, row kept."""
    return df.withColumn("Severity", parse_int(F.col("Severity")))


def cast_coordinates(df: DataFrame) -> DataFrame:
    """Latitude and longitude text to double, with no range check."""
    return df.withColumns(
        {"Latitude": parse_coordinate(F.col("Latitude")), "Longitude": parse_coordinate(F.col("Longitude"))}
    )


def fill_location(df: DataFrame, default: str = UNKNOWN_LOCATION) -> DataFrame:
    """A missing place becomes ``default``, an ordinary location afterwards."""
    return df.withColumn("Location", F.coalesce(F.col("Location"), F.lit(default)))


def is_complete(required: list[str] = REQUIRED_COLUMNS):
    """True when every required column (id, type and event time) is present."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drops each row with a null in a required column (by default id, type or event time)."""
    return df.filter(is_complete(required))


def parse_fields(raw: DataFrame) -> DataFrame:
    """All cleaning steps except the final drop; extra columns pass through."""
    return (
        raw.transform(normalize_blanks)
        .transform(parse_timestamps)
        .transform(cast_severity)
        .transform(cast_coordinates)
        .transform(fill_location)
    )


def clean(raw: DataFrame, keep: list[str] | None = None, metrics_name: str | None = None) -> DataFrame:
    """The clean violation table: eight typed columns, one row per kept record.

    ``keep`` names extra raw columns (such as ``received_at``) to carry along
    after the eight clean ones.

    The parsed rows are observed under ``metrics_name`` (by default a fresh
    ``clean_<id>``): ``candidates``, the rows whose raw id, type and time are
    present, and ``kept``, the rows that survive cleaning. Query listeners
    (batch or streaming) receive them with each run. The observation also
    sits between the parsing and the final filter, so the optimizer keeps
    the filter above the parsed values instead of parsing each row again
    inside it.
    """
    cols = CLEAN_COLUMNS + list(keep or [])
    present = raw.filter(_raw_required_present())
    parsed = parse_fields(present.select(RAW_FIELDS + list(keep or []))).observe(
        metrics_name or f"clean_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(is_complete()).alias("kept"),
    )
    return parsed.transform(drop_incomplete).select(cols)


def _raw_required_present():
    """The raw id, type and time are not null: implied by the cleaning drop,
    and a plain column test the Parquet scan can use to skip data."""
    return is_complete(REQUIRED_COLUMNS)


def has_coordinates():
    """True when both coordinates are present and finite (never null)."""
    return F.coalesce(is_finite(F.col("Latitude")) & is_finite(F.col("Longitude")), F.lit(False))


def filter_geocoded(df: DataFrame) -> DataFrame:
    """Clean rows with a usable coordinate pair; out-of-range values stay.

    A table without coordinate columns has no such rows.
    """
    if not {"Latitude", "Longitude"} <= set(df.columns):
        return df.limit(0)
    return df.filter(has_coordinates())


def _quality_columns():
    kept = is_complete()
    return [
        F.count(F.lit(1)).alias("Rows_Read"),
        F.count_if(kept).alias("Rows_Kept"),
        F.count_if(~kept).alias("Rows_Dropped"),
        F.count_if(kept & has_coordinates()).alias("Rows_Geocoded"),
    ]


def quality_report(raw: DataFrame) -> DataFrame:
    """One row: raw rows read, kept, dropped as incomplete, and kept geocoded."""
    return parse_fields(raw.select(RAW_FIELDS)).agg(*_quality_columns())


def quality_by_batch_file(raw: DataFrame) -> DataFrame:
    """The quality counts per feed batch, to find bad deliveries."""
    return parse_fields(raw.select(RAW_FIELDS + ["batch_file"])).groupBy("batch_file").agg(*_quality_columns())


def quarantine_rejected_rows(raw: DataFrame) -> DataFrame:
    """The raw rows cleaning drops, untouched, with the reasons as flags."""
    parsed = {
        "No_Id": blank_to_null(F.col("Violation_ID")).isNull(),
        "No_Type": blank_to_null(F.col("Violation_Type")).isNull(),
        "No_Timestamp": parse_event_time(blank_to_null(F.col("Timestamp"))).isNull(),
    }
    flagged = raw.select(RAW_FIELDS + ["batch_file", "received_at"]).withColumns(parsed)
    return flagged.filter(F.col("No_Id") | F.col("No_Type") | F.col("No_Timestamp"))


# Reference SQL (DuckDB dialect) over the raw table ``violation_records``:
# the same cleaning written as plain SQL, used to check the operators above.

TRIMMED_RECORDS_SQL = """
SELECT NULLIF(trim(Violation_ID, ' '), '') AS Violation_ID,
       NULLIF(trim("Timestamp", ' '), '') AS Timestamp_Text,
       NULLIF(trim(Location, ' '), '') AS Location,
       NULLIF(trim(Violation_Type, ' '), '') AS Violation_Type,
       NULLIF(trim(Vehicle_Type, ' '), '') AS Vehicle_Type,
       NULLIF(trim(Severity, ' '), '') AS Severity_Text,
       NULLIF(trim(Latitude, ' '), '') AS Latitude_Text,
       NULLIF(trim(Longitude, ' '), '') AS Longitude_Text,
       batch_file,
       CAST(received_at AS TIMESTAMP) AS received_at
FROM violation_records
"""

EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    "( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}|[Tt][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[Zz])') "
    "THEN try_strptime(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8), '%Y-%m-%d %H:%M:%S') END"
)
INTEGER_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
COORDINATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({c} AS DOUBLE) "
    "WHEN regexp_full_match({c}, '[+-]?nan', 'i') THEN 'nan'::DOUBLE "
    "WHEN regexp_full_match({c}, '[+]?inf(inity)?', 'i') THEN 'inf'::DOUBLE "
    "WHEN regexp_full_match({c}, '-inf(inity)?', 'i') THEN '-inf'::DOUBLE END"
)

PARSED_RECORDS_SQL = f"""
SELECT Violation_ID,
       {EVENT_TIME_SQL.format(c='Timestamp_Text')} AS "Timestamp",
       COALESCE(Location, 'Unknown') AS Location,
       Violation_Type, Vehicle_Type,
       {INTEGER_SQL.format(c='Severity_Text')} AS Severity,
       {COORDINATE_SQL.format(c='Latitude_Text')} AS Latitude,
       {COORDINATE_SQL.format(c='Longitude_Text')} AS Longitude,
       batch_file, received_at
FROM ({TRIMMED_RECORDS_SQL}) AS trimmed
"""

CLEAN_RECORDS_SQL = f"""
SELECT * FROM ({PARSED_RECORDS_SQL}) AS parsed
WHERE Violation_ID IS NOT NULL AND Violation_Type IS NOT NULL AND "Timestamp" IS NOT NULL
"""

CLEAN_COLUMNS_SQL = '''Violation_ID, "Timestamp", Location, Violation_Type, Vehicle_Type, Severity, Latitude, Longitude'''

def with_clean(query: str) -> str:
    """``query`` with the clean and geocoded rows available as ``clean`` and ``geo``."""
    return f"WITH clean AS ({CLEAN_RECORDS_SQL}), geo AS (SELECT * FROM clean WHERE isfinite(Latitude) AND isfinite(Longitude)) {query}"


NORMALIZE_BLANKS_SQL = f"""
SELECT Violation_ID, Timestamp_Text AS "Timestamp", Location, Violation_Type, Vehicle_Type,
       Severity_Text AS Severity, Latitude_Text AS Latitude, Longitude_Text AS Longitude
FROM ({TRIMMED_RECORDS_SQL}) AS t
"""
PARSE_TIMESTAMPS_SQL = f"""
SELECT Timestamp_Text, {EVENT_TIME_SQL.format(c='Timestamp_Text')} AS "Timestamp" FROM ({TRIMMED_RECORDS_SQL}) AS t
"""
CAST_SEVERITY_SQL = f"""
SELECT Severity_Text, {INTEGER_SQL.format(c='Severity_Text')} AS Severity FROM ({TRIMMED_RECORDS_SQL}) AS t
"""
CAST_COORDINATES_SQL = f"""
SELECT Latitude_Text, Longitude_Text,
       {COORDINATE_SQL.format(c='Latitude_Text')} AS Latitude,
       {COORDINATE_SQL.format(c='Longitude_Text')} AS Longitude
FROM ({TRIMMED_RECORDS_SQL}) AS t
"""
CLEAN_VIOLATIONS_SQL = with_clean(f"SELECT {CLEAN_COLUMNS_SQL} FROM clean")
FILTER_GEOCODED_SQL = with_clean(f"SELECT {CLEAN_COLUMNS_SQL} FROM geo")

_QUALITY_SQL = """
count(*) AS Rows_Read,
count(*) FILTER (WHERE kept) AS Rows_Kept,
count(*) FILTER (WHERE NOT kept) AS Rows_Dropped,
count(*) FILTER (WHERE kept AND isfinite(Latitude) AND isfinite(Longitude)) AS Rows_Geocoded
"""
_KEPT_SQL = f"""
SELECT *, (Violation_ID IS NOT NULL AND Violation_Type IS NOT NULL AND "Timestamp" IS NOT NULL) AS kept
FROM ({PARSED_RECORDS_SQL}) AS p
"""
QUALITY_REPORT_SQL = f"SELECT {_QUALITY_SQL} FROM ({_KEPT_SQL}) AS k"
QUALITY_BY_BATCH_FILE_SQL = f"SELECT batch_file, {_QUALITY_SQL} FROM ({_KEPT_SQL}) AS k GROUP BY batch_file"
QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT r.Violation_ID, r."Timestamp", r.Location, r.Violation_Type, r.Vehicle_Type, r.Severity,
         r.Latitude, r.Longitude, r.batch_file, CAST(r.received_at AS TIMESTAMP) AS received_at,
         NULLIF(trim(r.Violation_ID, ' '), '') IS NULL AS No_Id,
         NULLIF(trim(r.Violation_Type, ' '), '') IS NULL AS No_Type,
         ({EVENT_TIME_SQL.format(c="NULLIF(trim(r.Timestamp, ' '), '')")}) IS NULL AS No_Timestamp
  FROM violation_records AS r
) AS f WHERE No_Id OR No_Type OR No_Timestamp
"""
STREAM_CLEAN_VIOLATIONS_SQL = with_clean(f"SELECT {CLEAN_COLUMNS_SQL}, batch_file, received_at FROM clean")
