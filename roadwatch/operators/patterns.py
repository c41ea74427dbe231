"""Circumstances under which a violation type is more common than usual."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.features import BUCKET_SQL, DAY_TYPE_SQL, with_day_type, with_time_window
from roadwatch.operators.records import UPSERT_CLEAN_VIOLATIONS_SQL

TRAITS = ["Location", "Time_Window_3Hr", "Day_Type", "Vehicle_Type"]


def violation_patterns(current: DataFrame, min_percent: int = 1, min_lift_percent: int = 120) -> DataFrame:
    """Combinations of one to four traits that go along with a violation type.

    A combination is returned with a type if its records of that type are at
    least ``min_percent`` of all records, and the type's share among the
    combination's records is at least ``min_lift_percent`` of its share
    overall. A trait that the combination leaves open is null. Records without
    a place or vehicle count only where that trait is open.

    Records are counted per full set of traits first, so the combinations are
    formed from these counts and not from the records. Both limits compare
    whole numbers, without rounding.
    """
    known = F.when(F.col("Location") != "Unknown", F.col("Location"))
    rows = current.transform(with_time_window).transform(with_day_type).withColumn("Location", known)
    counts = rows.groupBy(*TRAITS, "Violation_Type").agg(F.count(F.lit(1)).alias("n"))

    # One row per type: its records, and all records.
    types = counts.groupBy("Violation_Type").agg(F.sum("n").alias("of_type"))
    types = types.withColumn("total", F.sum("of_type").over(Window.partitionBy(F.lit(0))))

    named = [c for size in range(1, len(TRAITS) + 1) for c in combinations(TRAITS, size)]
    sets = [[F.col(c) for c in (*traits, "Violation_Type")] for traits in named]
    open_traits = [F.grouping(c).alias(f"open_{c}") for c in TRAITS]
    combined = counts.groupingSets(sets, *TRAITS, "Violation_Type").agg(F.sum("n").alias("Records"), *open_traits)
    for trait in TRAITS:
        combined = combined.where((F.col(f"open_{trait}") == 1) | F.col(trait).isNotNull())
    # A window holds one combination: a row per type.
    matching = combined.withColumn("matching", F.sum("Records").over(Window.partitionBy(*TRAITS)))

    exact = lambda c: F.col(c).cast("decimal(18,0)")
    often = exact("Records") * 100 >= exact("total") * min_percent
    raised = exact("Records") * exact("total") * 100 >= exact("matching") * exact("of_type") * min_lift_percent
    share = F.col("Records") / F.col("matching")
    return (
        matching.join(types, "Violation_Type")
        .where(often & raised)
        .select(*TRAITS, "Violation_Type", "Records", share.alias("Share"), (share / (F.col("of_type") / F.col("total"))).alias("Lift"))
    )


# Reference SQL (DuckDB dialect) over ``violation_records``.

_OPEN_OR_KNOWN = " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in TRAITS)
VIOLATION_PATTERNS_SQL = f"""
WITH rows AS MATERIALIZED (SELECT nullif(Location, 'Unknown') AS Location, {BUCKET_SQL} AS Time_Window_3Hr, {DAY_TYPE_SQL} AS Day_Type, Vehicle_Type, Violation_Type
              FROM ({UPSERT_CLEAN_VIOLATIONS_SQL}) AS u),
types AS (SELECT Violation_Type, count(*) AS k, (SELECT count(*) FROM rows) AS total FROM rows GROUP BY 1),
combined AS (SELECT {', '.join(TRAITS)}, Violation_Type, count(*) AS n FROM rows
             GROUP BY CUBE ({', '.join(TRAITS)}), Violation_Type
             HAVING {_OPEN_OR_KNOWN} AND {' + '.join(f'grouping({c})' for c in TRAITS)} < 4),
matching AS (SELECT *, sum(n) OVER (PARTITION BY {', '.join(TRAITS)}) AS m FROM combined)
SELECT {', '.join(TRAITS)}, Violation_Type, n AS Records, n / m AS Share, (n / m) / (k / total) AS Lift
FROM matching JOIN types USING (Violation_Type) WHERE n * 100 >= total AND n * total * 5 >= m * k * 6
"""
