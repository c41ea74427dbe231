"""The batch jobs: clean the feed, run the standard and advanced analyses.

Each analysis reads the clean table once. Its grouped counts are computed
in one aggregation over grouping sets (one shuffle of pre-aggregated rows
instead of one scan and shuffle per table), kept in memory while the tables
are written, and released afterwards. Skipped tables are written empty with
their schema, and every error propagates. The two analyses replace the tables
they write; the full jobs write a new folder per run and publish it at the end.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions import day_type, grid_key, hour_of_day, three_hour_bucket, weekday_name
from roadwatch.operators import clustering, hotspots, kpis, summaries
from roadwatch.operators.cleaning import has_coordinates, is_complete, parse_fields, with_clean
from roadwatch.operators.features import DAY_TYPE_SQL, HOUR_SQL, WEEKDAY_SQL, grid_key_sql
from roadwatch.operators.hotspots import SIGNIFICANT_HOTSPOTS_SQL
from roadwatch.plans import landing
from roadwatch.schema import CLEAN_COLUMNS, COUNT, RAW_FIELDS
from roadwatch.session import configure_session
from roadwatch.sources import storage
from roadwatch.sources.raw_json import read_raw_json

TOP_N = 10
K = 5
MULTIPLIER = 3.0
PRECISION = 3


@dataclass(frozen=True)
class CleanReport:
    """Counts observed while the clean table was written."""

    rows_read: int
    rows_kept: int
    rows_geocoded: int

    @property
    def rows_dropped(self) -> int:
        return self.rows_read - self.rows_kept


def clean_job(raw: DataFrame, clean_path: str) -> CleanReport:
    """Cleans the raw feed and replaces the clean table at ``clean_path``.

    The quality counts are observed during the write itself, so the feed is
    read once.
    """
    observation = Observation("clean_quality")
    kept = is_complete()
    parsed = parse_fields(raw.select(RAW_FIELDS)).observe(
        observation,
        F.count(F.lit(1)).alias("read"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & has_coordinates()).alias("geocoded"),
    )
    storage.write_clean(parsed.filter(kept).select(CLEAN_COLUMNS), clean_path)
    m = observation.get
    return CleanReport(int(m["read"]), int(m["kept"]), int(m["geocoded"]))


def quality_frame(spark: SparkSession, report: CleanReport) -> DataFrame:
    """The clean job's counts as the one-row quality report."""
    return spark.createDataFrame(
        [(report.rows_read, report.rows_kept, report.rows_dropped, report.rows_geocoded)],
        "Rows_Read bigint, Rows_Kept bigint, Rows_Dropped bigint, Rows_Geocoded bigint",
    )


def row_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per written table: Table_Name and Row_Count, read back from storage."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("Row_Count")).select(
            F.lit(name).alias("Table_Name"), "Row_Count"
        )
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LABELS = ["Violation_Hour", "Violation_DayOfWeek", "Violation_Type", "Location", "Time_Window_3Hr", "Day_Type", "Geo_Grid_Cell"]
STANDARD_SETS = [["Violation_Hour"], ["Violation_DayOfWeek"], ["Violation_Type"], ["Location"]]
ADVANCED_SETS = [["Violation_Type", "Time_Window_3Hr"], ["Violation_Type", "Day_Type"], ["Geo_Grid_Cell"]]


def labelled_rows(clean: DataFrame, precision: int = PRECISION) -> DataFrame:
    """The label columns the analyses group by; the cell only for geocoded rows."""
    ts = F.col("Timestamp")
    geocoded = has_coordinates() if {"Latitude", "Longitude"} <= set(clean.columns) else F.lit(False)
    return clean.select(
        hour_of_day(ts).alias("Violation_Hour"),
        weekday_name(ts).alias("Violation_DayOfWeek"),
        "Violation_Type",
        "Location",
        three_hour_bucket(hour_of_day(ts)).alias("Time_Window_3Hr"),
        day_type(ts).alias("Day_Type"),
        F.when(geocoded, grid_key(F.col("Latitude"), F.col("Longitude"), precision)).alias("Geo_Grid_Cell"),
    )


def grouping_number(keys: list[str], group: list[str]) -> int:
    """The grouping id of ``group``: one bit per key that it leaves out, the first key highest."""
    return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in group)


def grouped_counts(labelled: DataFrame, sets: list[list[str]]):
    """Counts for several groupings in one aggregation over grouping sets.

    Returns the grouped frame (to persist while it is used) and a function
    giving the counts of one of the sets.
    """
    keys = [k for k in LABELS if any(k in g for g in sets)]
    grouped = labelled.groupingSets(sets, *keys).agg(F.count(F.lit(1)).alias(COUNT), F.grouping_id().alias("_set"))

    def pick(group: list[str]) -> DataFrame:
        return grouped.filter(F.col("_set") == F.lit(grouping_number(keys, group))).select(*group, COUNT)

    return grouped, pick


def standard_tables(clean: DataFrame, top_n: int = TOP_N, pick=None) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """The four standard tables, all from one grouping-sets aggregation.

    Returns the tables and the shared grouped frame, which the caller may
    persist while writing (None when the caller passes its own ``pick``).
    """
    grouped = None
    if pick is None:
        grouped, pick = grouped_counts(labelled_rows(clean), STANDARD_SETS)
    tables = {
        "hourly_counts": pick(["Violation_Hour"]).orderBy("Violation_Hour"),
        "dayofweek_counts": pick(["Violation_DayOfWeek"]),
        "type_counts": pick(["Violation_Type"]).orderBy(F.desc(COUNT), F.asc("Violation_Type")),
        storage.top_locations_name(top_n): summaries.top_locations(pick(["Location"]), top_n),
    }
    return tables, grouped


SUMMARY_NAMES = {"Violation_Hour": "hourly", "Violation_DayOfWeek": "dayofweek", "Violation_Type": "type", "Location": "location"}


def summary_peaks(clean: DataFrame) -> DataFrame:
    """The largest count of the hourly, weekday, type and location summaries.

    All four summaries come from one grouping-sets aggregation, which a second
    one reduces to its peaks, so the clean rows are read once; summaries
    without rows are absent.
    """
    grouped, _ = grouped_counts(labelled_rows(clean), STANDARD_SETS)
    keys = list(SUMMARY_NAMES)
    name = F.coalesce(*[F.when(F.col("_set") == grouping_number(keys, [key]), F.lit(SUMMARY_NAMES[key])) for key in keys])
    return grouped.groupBy("_set").agg(F.max(COUNT).alias("Peak_Count")).select(name.alias("Summary"), "Peak_Count")


def standard_analysis(spark: SparkSession, clean_path: str, out_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Writes hourly, weekday, type and top-location tables; reports their sizes."""
    clean = storage.read_clean(spark, clean_path)
    tables, grouped = standard_tables(clean, top_n)
    grouped.persist()
    try:
        written = storage.write_results(tables, out_dir)
    finally:
        grouped.unpersist()
    return row_counts(spark, written)


def advanced_tables(
    clean: DataFrame, k: int = K, multiplier: float = MULTIPLIER, precision: int = PRECISION, pick=None
) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """The five advanced tables; the counts come from one grouping-sets aggregation."""
    grouped = None
    if pick is None:
        grouped, pick = grouped_counts(labelled_rows(clean, precision), ADVANCED_SETS)
    grid = pick(["Geo_Grid_Cell"]).filter(F.col("Geo_Grid_Cell").isNotNull())
    assigned = clustering.assign_clusters(clean, k)
    tables = {
        "type_3hr_crosstab": summaries.crosstab_from_pairs(pick(["Violation_Type", "Time_Window_3Hr"])),
        "type_daytype_counts": pick(["Violation_Type", "Day_Type"]).orderBy(F.desc(COUNT), "Violation_Type", "Day_Type"),
        "geo_grid_counts": grid,
        "significant_hotspots": hotspots.significant_hotspots(grid, multiplier),
        "kmeans_cluster_density": clustering.kmeans_cluster_density(assigned),
    }
    return tables, grouped


def advanced_analysis(
    spark: SparkSession,
    clean_path: str,
    out_dir: str,
    k: int = K,
    multiplier: float = MULTIPLIER,
    precision: int = PRECISION,
) -> DataFrame:
    """Writes crosstab, day-type, grid, hotspot and cluster tables; reports their sizes."""
    clean = storage.read_clean(spark, clean_path)
    tables, grouped = advanced_tables(clean, k, multiplier, precision)
    grouped.persist()
    try:
        written = storage.write_results(tables, out_dir)
    finally:
        grouped.unpersist()
    return row_counts(spark, written)


def _clean_and_analyse(spark: SparkSession, raw: DataFrame, run: str, top_n: int, k: int, multiplier: float) -> dict[str, str]:
    """Writes the clean table, its cleaning report and both analyses into ``run``; the paths of the tables by name.

    The counts of both analyses come from one grouping-sets aggregation, so
    the clean table is scanned once for them (k-means makes its own passes
    over the coordinates).
    """
    clean_path = storage.result_path(run, storage.CLEAN_TABLE)
    storage.write_result(quality_frame(spark, clean_job(raw, clean_path)), run, storage.CLEANING_REPORT)
    clean = storage.read_clean(spark, clean_path)
    grouped, pick = grouped_counts(labelled_rows(clean), STANDARD_SETS + ADVANCED_SETS)
    standard, _ = standard_tables(clean, top_n, pick)
    advanced, _ = advanced_tables(clean, k, multiplier, PRECISION, pick)
    grouped.persist()
    try:
        written = {storage.CLEAN_TABLE: clean_path}
        written.update(storage.write_results(standard, f"{run}/{storage.STANDARD_DIR}"))
        written.update(storage.write_results(advanced, f"{run}/{storage.ADVANCED_DIR}"))
    finally:
        grouped.unpersist()
    return written


def run_full_analysis(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    top_n: int = TOP_N,
    k: int = K,
    multiplier: float = MULTIPLIER,
) -> DataFrame:
    """Cleans the feed, then runs both analyses; one row per table written.

    Each run writes into a new folder under ``out_dir`` and is published once
    all its tables are there. Readers take the folder that
    :func:`storage.current_run` names, so they never see tables of a failed
    run, nor tables of different runs side by side.
    """
    run = storage.new_run(out_dir)
    written = _clean_and_analyse(spark, raw, run, top_n, k, multiplier)
    storage.publish_run(spark, out_dir, run)
    return row_counts(spark, written)


def run_landing_analysis(
    spark: SparkSession,
    files: DataFrame,
    out_dir: str,
    top_n: int = TOP_N,
    k: int = K,
    multiplier: float = MULTIPLIER,
) -> DataFrame:
    """The whole job from a table of landed JSON files; one row per table written.

    Quarantined files and parsed records become tables of the run too.
    ``Violations`` adds up the counts in each table (clean rows for the clean
    table), so that a table which lost rows on the way stands out.
    """
    run = storage.new_run(out_dir)
    landed = {name: storage.result_path(run, name) for name in ("quarantined_files", "raw_violation_records")}
    raw = landing.ingest_landing_files(files, landed["raw_violation_records"], landed["quarantined_files"])
    written = _clean_and_analyse(spark, raw, run, top_n, k, multiplier)
    storage.publish_run(spark, out_dir, run)
    totals = [violations_in(spark.read.parquet(path)).select(F.lit(name).alias("Table_Name"), "Violations") for name, path in written.items()]
    return row_counts(spark, landed | written).join(functools.reduce(DataFrame.union, totals), "Table_Name", "left")


def violations_in(table: DataFrame) -> DataFrame:
    """One row: the sum of all counts in a result table, or the rows of a table without counts."""
    counts = [F.coalesce(F.sum(f"`{name}`"), F.lit(0)) for name, kind in table.dtypes if kind == "bigint"]
    return table.agg((sum(counts[1:], counts[0]) if counts else F.count(F.lit(1))).cast("bigint").alias("Violations"))


def run_pipeline(
    spark: SparkSession,
    raw_path: str,
    out_dir: str,
    top_n: int = TOP_N,
    k: int = K,
    multiplier: float = MULTIPLIER,
    multi_line: bool = True,
) -> DataFrame:
    """The whole job from landed JSON files at ``raw_path``; one row per table written.

    ``multi_line=True`` reads each file as one JSON array; JSON Lines input
    (``multi_line=False``) can be split across tasks.
    """
    configure_session(spark)
    raw = read_raw_json(spark, raw_path, multi_line).select(RAW_FIELDS)
    return run_full_analysis(spark, raw, out_dir, top_n, k, multiplier)


def dashboard_kpis(spark: SparkSession, standard_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Headline figures from the stored type and top-location tables.

    A missing or unreadable table counts as no data.
    """
    types = storage.load_result_or_empty(spark, standard_dir, "type_counts")
    top = storage.load_result_or_empty(spark, standard_dir, storage.top_locations_name(top_n), "top_locations")
    return kpis.dashboard_kpis(types, top)


# Reference SQL (DuckDB dialect) over ``violation_records``: the tables each
# job writes and their sizes.

STANDARD_ANALYSIS_SQL = with_clean(
    f"SELECT 'hourly_counts' AS Table_Name, count(DISTINCT {HOUR_SQL}) AS Row_Count FROM clean "
    f"UNION ALL SELECT 'dayofweek_counts', count(DISTINCT {WEEKDAY_SQL}) FROM clean "
    "UNION ALL SELECT 'type_counts', count(DISTINCT Violation_Type) FROM clean "
    f"UNION ALL SELECT 'top_{TOP_N}_locations', least({TOP_N}, count(DISTINCT Location)) FROM clean"
)
ADVANCED_ANALYSIS_SQL = with_clean(
    "SELECT 'type_3hr_crosstab' AS Table_Name, count(DISTINCT Violation_Type) AS Row_Count FROM clean "
    f"UNION ALL SELECT 'type_daytype_counts', count(DISTINCT (Violation_Type, {DAY_TYPE_SQL})) FROM clean "
    f"UNION ALL SELECT 'geo_grid_counts', count(DISTINCT {grid_key_sql(PRECISION)}) FROM geo "
    f"UNION ALL SELECT 'significant_hotspots', count(*) FROM ({SIGNIFICANT_HOTSPOTS_SQL}) AS h "
    f"UNION ALL SELECT 'kmeans_cluster_density', CASE WHEN count(*) < {K} THEN 0 "
    f"ELSE least({K}, count(DISTINCT (Latitude, Longitude))) END FROM geo"
)
RUN_FULL_ANALYSIS_SQL = (
    with_clean(f"SELECT '{storage.CLEAN_TABLE}' AS Table_Name, count(*) AS Row_Count FROM clean")
    + f" UNION ALL SELECT * FROM ({STANDARD_ANALYSIS_SQL}) AS s UNION ALL SELECT * FROM ({ADVANCED_ANALYSIS_SQL}) AS a"
)
