"""Map cells seen together with the cells around them.

Two cells touch if their latitudes and their longitudes each differ by one
step of the grid at most, so cells that meet at a corner touch too. Cells are
matched with their neighbours by an equality join on the neighbours' places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.cleaning import with_clean
from roadwatch.operators.components import connected
from roadwatch.operators.features import grid_key_sql
from roadwatch.operators.hotspots import SIGNIFICANT_HOTSPOTS_SQL
from roadwatch.schema import COUNT
from roadwatch.sources.storage import stored

MIN_SCORE = 3.0


def _placed(cells: DataFrame, precision: int) -> DataFrame:
    """The cells with their place in whole steps of the grid; null for coordinates beyond any map."""
    parts = F.split("Geo_Grid_Cell", "_")
    steps = [(F.get(parts, F.lit(i)).try_cast(f"decimal(30,{precision})") * 10**precision).cast("decimal(38,0)") for i in (0, 1)]
    return cells.withColumns({"y": steps[0], "x": steps[1]})


def touching_pairs(cells: DataFrame, precision: int = 3) -> DataFrame:
    """Each cell with every other cell that touches it, both ways: a, b and ``b_count``, the count of b."""
    placed = _placed(cells, precision)
    around = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx])
    looking = placed.select(F.col("Geo_Grid_Cell").alias("a"), "y", "x", F.inline(around))
    looking = looking.select("a", (F.col("y") + F.col("dy")).cast("decimal(38,0)").alias("y"), (F.col("x") + F.col("dx")).cast("decimal(38,0)").alias("x"))
    return looking.join(placed.select("y", "x", F.col("Geo_Grid_Cell").alias("b"), F.col(COUNT).alias("b_count")), ["y", "x"]).select("a", "b", "b_count")


def hotspot_zones(hot: DataFrame, precision: int = 3) -> DataFrame:
    """Hotspot cells joined to zones of touching cells, named after their busiest cell (ties to the least text)."""
    cells = stored(hot, "hotspot-cells")
    member = connected(touching_pairs(cells, precision).select("a", "b"))
    zoned = cells.join(member, F.col("Geo_Grid_Cell") == F.col("node"), "left").withColumn("start", F.coalesce("root", "Geo_Grid_Cell"))
    busiest = F.min(F.struct(-F.col(COUNT), F.col("Geo_Grid_Cell").alias("cell")))["cell"]
    return zoned.groupBy("start").agg(
        busiest.alias("Zone"), F.sort_array(F.collect_list("Geo_Grid_Cell")).alias("Cells"), F.sum(COUNT).alias(COUNT)
    ).select("Zone", "Cells", COUNT)


def neighbourhood_hotspots(grid: DataFrame, precision: int = 3, min_score: float = MIN_SCORE) -> DataFrame:
    """Cells whose neighbourhood holds far more violations than its number of cells lets expect.

    The score is the Getis-Ord statistic over occupied cells: by how many
    standard deviations the sum over a cell and those touching it exceeds the
    mean. A grid without any spread has no scores.
    """
    cells = stored(grid, "grid-cells")
    around = touching_pairs(cells, precision).groupBy(F.col("a").alias("Geo_Grid_Cell")).agg(F.count("*").alias("others"), F.sum("b_count").alias("nearby"))
    every = cells.agg(F.struct(F.count("*").alias("n"), F.avg(COUNT).alias("mean"), F.stddev_pop(COUNT).alias("deviation"))).scalar()
    n, mean, deviation = (every.getField(name) for name in ("n", "mean", "deviation"))
    sums = cells.join(around, "Geo_Grid_Cell", "left").select(
        "Geo_Grid_Cell",
        COUNT,
        (F.coalesce("others", F.lit(0)) + 1).cast("bigint").alias("Neighbourhood_Cells"),
        (F.coalesce("nearby", F.lit(0)) + F.col(COUNT)).cast("bigint").alias("Neighbourhood_Violations"),
    )
    k = F.col("Neighbourhood_Cells")
    spread = F.when(n > 1, deviation * F.sqrt(k * (n - k) / (n - 1)))
    score = F.when(spread > 0, (F.col("Neighbourhood_Violations") - k * mean) / spread)
    return sums.withColumn("Score", score).where(F.col("Score") >= min_score)


# Reference SQL (DuckDB dialect) over ``violation_records``.

_CELL_PLACE = "CAST(split_part(Geo_Grid_Cell, '_', 1) AS DECIMAL(30,3)) AS y, CAST(split_part(Geo_Grid_Cell, '_', 2) AS DECIMAL(30,3)) AS x"
HOTSPOT_ZONES_SQL = f"""
WITH RECURSIVE hot AS MATERIALIZED (SELECT *, {_CELL_PLACE} FROM ({SIGNIFICANT_HOTSPOTS_SQL}) AS h),
pairs AS (SELECT a.Geo_Grid_Cell AS a, b.Geo_Grid_Cell AS b FROM hot AS a JOIN hot AS b ON abs(a.y - b.y) <= 0.001 AND abs(a.x - b.x) <= 0.001),
reached AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reached AS r JOIN pairs AS p ON r.b = p.a),
zones AS (SELECT a AS Geo_Grid_Cell, min(b) AS zone FROM reached GROUP BY a)
SELECT first(Geo_Grid_Cell ORDER BY Total_Violations DESC, Geo_Grid_Cell) AS Zone, list(Geo_Grid_Cell ORDER BY Geo_Grid_Cell) AS Cells,
       CAST(sum(Total_Violations) AS BIGINT) AS Total_Violations
FROM hot JOIN zones USING (Geo_Grid_Cell) GROUP BY zone
"""
_GRID_SQL = with_clean(f"SELECT {grid_key_sql(3)} AS Geo_Grid_Cell, count(*) AS Total_Violations FROM geo GROUP BY 1")
NEIGHBOURHOOD_HOTSPOTS_SQL = f"""
SELECT * FROM (
WITH grid AS MATERIALIZED (SELECT *, {_CELL_PLACE} FROM ({_GRID_SQL}) AS g),
steps AS (SELECT CAST(a.v AS DECIMAL(30,3)) AS dy, CAST(b.v AS DECIMAL(30,3)) AS dx FROM (VALUES (-0.001), (0), (0.001)) AS a(v), (VALUES (-0.001), (0), (0.001)) AS b(v)),
sums AS (SELECT a.Geo_Grid_Cell, any_value(a.Total_Violations) AS Total_Violations, count(*) AS k, CAST(sum(b.Total_Violations) AS BIGINT) AS v
         FROM (SELECT *, y + dy AS near_y, x + dx AS near_x FROM grid, steps) AS a JOIN grid AS b ON b.y = a.near_y AND b.x = a.near_x GROUP BY 1),
every AS (SELECT count(*) AS n, avg(Total_Violations) AS m, stddev_pop(Total_Violations) AS s FROM grid)
SELECT Geo_Grid_Cell, Total_Violations, k AS Neighbourhood_Cells, v AS Neighbourhood_Violations,
       (v - k * m) / nullif(s * sqrt(k * (n - k) / nullif(n - 1, 0)), 0) AS Score FROM sums, every) AS scored WHERE Score >= 3.0
"""
