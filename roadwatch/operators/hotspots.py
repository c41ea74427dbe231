"""Grid-cell counts and the statistical hotspot rule.

A cell is a hotspot when its count reaches the mean plus ``multiplier``
sample standard deviations of all occupied cells' counts; grids of
``small_grid`` cells or fewer keep every cell, because on so few cells the
statistical test can never fire. The statistics include the busy cells
themselves, and equal counts give a deviation of 0, so every cell passes.

The threshold stays inside the plan (a scalar subquery or a join on a key
with one row per grid) rather than being collected to the driver, and no
window spans the whole grid, which would move it into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import grid_key, hour_of_day
from roadwatch.operators.cleaning import with_clean as _with_clean
from roadwatch.operators.features import HOUR_SQL, grid_key_sql
from roadwatch.schema import COUNT

SMALL_GRID = 10
MULTIPLIER = 3.0
PRECISIONS = (1, 2, 3, 4)


def geo_grid_counts(geocoded: DataFrame, precision: int = 3) -> DataFrame:
    """Count per occupied grid cell of geocoded rows."""
    cells = geocoded.select(grid_key(F.col("Latitude"), F.col("Longitude"), precision).alias("Geo_Grid_Cell"))
    return cells.groupBy("Geo_Grid_Cell").agg(F.count(F.lit(1)).alias(COUNT))


def _statistics(multiplier: float):
    mean = F.coalesce(F.avg(COUNT), F.lit(0.0))
    stddev = F.coalesce(F.stddev_samp(COUNT), F.lit(0.0))
    return [
        F.count(F.lit(1)).alias("Grid_Cells"),
        mean.alias("Mean_Violations"),
        stddev.alias("StdDev_Violations"),
        (mean + F.lit(multiplier) * stddev).alias("Threshold"),
    ]


def hotspot_threshold(grid: DataFrame, multiplier: float = MULTIPLIER) -> DataFrame:
    """One row: cells, mean count, sample deviation and the threshold.

    Missing statistics (no cells, or one cell for the deviation) count as 0.
    """
    return grid.agg(*_statistics(multiplier))


def significant_hotspots(
    grid: DataFrame, multiplier: float = MULTIPLIER, small_grid: int = SMALL_GRID
) -> DataFrame:
    """Cells whose count reaches the threshold; all cells on a small grid.

    Largest first, ties by cell. Both statistics come from one scalar
    subquery over the same grid aggregate, so its shuffles are reused by
    the main plan.
    """
    stats = hotspot_threshold(grid, multiplier).select(F.struct("Grid_Cells", "Threshold")).scalar()
    keep = (stats.getField("Grid_Cells") <= F.lit(small_grid)) | (F.col(COUNT) >= stats.getField("Threshold"))
    return grid.filter(keep).orderBy(F.desc(COUNT), F.asc("Geo_Grid_Cell"))


def judged_by_grid(
    grids: DataFrame, keys: Sequence[str], multiplier: float = MULTIPLIER, small_grid: int = SMALL_GRID
) -> DataFrame:
    """The cells of each grid named by ``keys``, with ``Hot``: whether the hotspot rule keeps them within their grid."""
    stats = grids.groupBy(*keys).agg(*_statistics(multiplier))
    hot = (F.col("Grid_Cells") <= F.lit(small_grid)) | (F.col(COUNT) >= F.col("Threshold"))
    return grids.join(stats, list(keys)).select(*keys, "Geo_Grid_Cell", COUNT, hot.alias("Hot"))


def hotspots_by_grid(
    grids: DataFrame, keys: Sequence[str], multiplier: float = MULTIPLIER, small_grid: int = SMALL_GRID
) -> DataFrame:
    """The hotspot rule applied separately to each grid named by ``keys``."""
    return judged_by_grid(grids, keys, multiplier, small_grid).filter("Hot").drop("Hot")


def monthly_hotspot_changes(
    geocoded: DataFrame, precision: int = 3, multiplier: float = MULTIPLIER, small_grid: int = SMALL_GRID
) -> DataFrame:
    """Per month, the cells that are hotspots in it or were in the month before, and what changed.

    ``Change`` is new, lasting or ended. The list stops at the last month with
    rows. Each month's cells are also carried into the next month, so one
    grouping puts both months' counts side by side.
    """
    cells = geocoded.select(
        F.trunc("Timestamp", "month").alias("Month"), grid_key(F.col("Latitude"), F.col("Longitude"), precision).alias("Geo_Grid_Cell")
    )
    grids = cells.groupBy("Month", "Geo_Grid_Cell").agg(F.count(F.lit(1)).alias(COUNT))
    judged = judged_by_grid(grids, ["Month"], multiplier, small_grid)
    none, no = F.lit(0).cast("bigint"), F.lit(False)
    this = judged.select("Month", "Geo_Grid_Cell", F.col(COUNT).alias("n"), none.alias("previous"), F.col("Hot").alias("now"), no.alias("before"))
    carried = judged.select(F.add_months("Month", 1), "Geo_Grid_Cell", none, COUNT, no, "Hot")
    months = this.union(carried).groupBy("Month", "Geo_Grid_Cell").agg(
        F.sum("n").alias(COUNT), F.sum("previous").alias("Previous_Violations"), F.max("now").alias("now"), F.max("before").alias("before")
    )
    last = grids.agg(F.max("Month")).scalar()
    change = F.when(F.col("now") & F.col("before"), "lasting").when(F.col("now"), "new").otherwise("ended")
    kept = months.filter((F.col("now") | F.col("before")) & (F.col("Month") <= last))
    return kept.select("Month", "Geo_Grid_Cell", change.alias("Change"), COUNT, "Previous_Violations")


def hotspots_at_precision(
    geocoded: DataFrame,
    precisions: Sequence[int] = PRECISIONS,
    multiplier: float = MULTIPLIER,
    small_grid: int = SMALL_GRID,
) -> DataFrame:
    """Hotspot cells at several grid sizes, from one scan of the points.

    Each row is keyed at every precision at once (a narrow generate), so a
    single aggregation counts all grids.
    """
    keys = F.array(
        *[
            F.struct(F.lit(p).alias("Precision"), grid_key(F.col("Latitude"), F.col("Longitude"), p).alias("Geo_Grid_Cell"))
            for p in precisions
        ]
    )
    cells = geocoded.select(F.inline(keys))
    grids = cells.groupBy("Precision", "Geo_Grid_Cell").agg(F.count(F.lit(1)).alias(COUNT))
    return hotspots_by_grid(grids, ["Precision"], multiplier, small_grid)


def grid_counts_by_type(geocoded: DataFrame, precision: int = 3) -> DataFrame:
    """Count per grid cell and violation type."""
    cells = geocoded.select(
        grid_key(F.col("Latitude"), F.col("Longitude"), precision).alias("Geo_Grid_Cell"), "Violation_Type"
    )
    return cells.groupBy("Geo_Grid_Cell", "Violation_Type").agg(F.count(F.lit(1)).alias(COUNT))


def hotspot_hour_profile(
    geocoded: DataFrame, precision: int = 3, multiplier: float = MULTIPLIER, small_grid: int = SMALL_GRID
) -> DataFrame:
    """Hour-of-day counts of each hotspot cell.

    Cell-by-hour counts are aggregated once; the grid and its hotspots are
    derived from them, and the profile keeps the hotspot cells with a join
    after the aggregation, so every branch reuses the same shuffle; adaptive
    execution picks the join strategy from the measured size.
    """
    pairs = geocoded.select(
        grid_key(F.col("Latitude"), F.col("Longitude"), precision).alias("Geo_Grid_Cell"),
        hour_of_day(F.col("Timestamp")).alias("Violation_Hour"),
    )
    by_hour = pairs.groupBy("Geo_Grid_Cell", "Violation_Hour").agg(F.count(F.lit(1)).alias(COUNT))
    grid = by_hour.groupBy("Geo_Grid_Cell").agg(F.sum(COUNT).alias(COUNT))
    hot = significant_hotspots(grid, multiplier, small_grid).select("Geo_Grid_Cell")
    return by_hour.join(hot, "Geo_Grid_Cell").select("Geo_Grid_Cell", "Violation_Hour", COUNT)


# Reference SQL (DuckDB dialect) over ``violation_records``.



def _grid_sql(precision: int = 3) -> str:
    return f"SELECT {grid_key_sql(precision)} AS Geo_Grid_Cell, count(*) AS Total_Violations FROM geo GROUP BY 1"


_STATS_SQL = """count(*) AS Grid_Cells,
       COALESCE(avg(Total_Violations), 0) AS Mean_Violations,
       COALESCE(stddev_samp(Total_Violations), 0) AS StdDev_Violations,
       COALESCE(avg(Total_Violations), 0) + 3.0 * COALESCE(stddev_samp(Total_Violations), 0) AS Threshold"""

GEO_GRID_COUNTS_SQL = _with_clean(_grid_sql())
HOTSPOT_THRESHOLD_SQL = _with_clean(f"SELECT {_STATS_SQL} FROM ({_grid_sql()}) AS grid")
SIGNIFICANT_HOTSPOTS_SQL = _with_clean(
    f"SELECT g.Geo_Grid_Cell, g.Total_Violations FROM ({_grid_sql()}) AS g, "
    f"(SELECT {_STATS_SQL} FROM ({_grid_sql()}) AS grid) AS s "
    "WHERE s.Grid_Cells <= 10 OR g.Total_Violations >= s.Threshold"
)
HOTSPOTS_AT_PRECISION_SQL = _with_clean(
    "SELECT g.Precision, g.Geo_Grid_Cell, g.Total_Violations FROM ("
    + " UNION ALL ".join(f"SELECT {p} AS Precision, * FROM ({_grid_sql(p)}) AS g{p}" for p in PRECISIONS)
    + ") AS g JOIN (SELECT Precision, count(*) AS Grid_Cells, "
    "COALESCE(avg(Total_Violations), 0) + 3.0 * COALESCE(stddev_samp(Total_Violations), 0) AS Threshold FROM ("
    + " UNION ALL ".join(f"SELECT {p} AS Precision, * FROM ({_grid_sql(p)}) AS h{p}" for p in PRECISIONS)
    + ") AS a GROUP BY Precision) AS s USING (Precision) WHERE s.Grid_Cells <= 10 OR g.Total_Violations >= s.Threshold"
)
GRID_COUNTS_BY_TYPE_SQL = _with_clean(
    f"SELECT {grid_key_sql(3)} AS Geo_Grid_Cell, Violation_Type, count(*) AS Total_Violations FROM geo GROUP BY 1, 2"
)
HOTSPOT_HOUR_PROFILE_SQL = _with_clean(
    f"SELECT {grid_key_sql(3)} AS Geo_Grid_Cell, {HOUR_SQL} AS Violation_Hour, count(*) AS Total_Violations "
    f"FROM geo WHERE {grid_key_sql(3)} IN (SELECT Geo_Grid_Cell FROM ({SIGNIFICANT_HOTSPOTS_SQL}) AS hs) GROUP BY 1, 2"
)
MONTHLY_HOTSPOT_CHANGES_SQL = _with_clean(
    f"""SELECT * FROM (
WITH grid AS (SELECT CAST(date_trunc('month', "Timestamp") AS DATE) AS Month, {grid_key_sql(3)} AS Cell, count(*) AS n FROM geo GROUP BY 1, 2),
limits AS (SELECT Month, count(*) AS cells, avg(n) + 3.0 * COALESCE(stddev_samp(n), 0) AS Threshold FROM grid GROUP BY 1),
hot AS (SELECT Month, Cell FROM grid JOIN limits USING (Month) WHERE cells <= 10 OR n >= Threshold),
old AS (SELECT CAST(Month + INTERVAL 1 MONTH AS DATE) AS Month, Cell FROM hot)
SELECT m.Month, m.Cell AS Geo_Grid_Cell,
       CASE WHEN (m.Month, m.Cell) NOT IN (SELECT (Month, Cell) FROM old) THEN 'new'
            WHEN (m.Month, m.Cell) IN (SELECT (Month, Cell) FROM hot) THEN 'lasting' ELSE 'ended' END AS Change,
       COALESCE(g.n, 0) AS Total_Violations, COALESCE(p.n, 0) AS Previous_Violations
FROM (FROM hot UNION FROM old) AS m
LEFT JOIN grid AS g ON g.Month = m.Month AND g.Cell = m.Cell
LEFT JOIN grid AS p ON p.Month = m.Month - INTERVAL 1 MONTH AND p.Cell = m.Cell
WHERE m.Month <= (SELECT max(Month) FROM grid)) AS changes"""
)
