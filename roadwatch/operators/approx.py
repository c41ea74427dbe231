"""Cheap, mergeable estimates over the clean table.

All estimates come from sketches that Spark builds per task and merges
(HyperLogLog for distinct counts, a frequent-items sketch for heavy
hitters, Greenwald-Khanna for quantiles) or from a Bernoulli sample, so
memory stays bounded whatever the number of rows or keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import hour_of_day
from roadwatch.operators.cleaning import clean
from roadwatch.schema import COUNT

# log2 of the HyperLogLog bucket count: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14
# Capacity of the frequent-items sketch; its count error is at most about
# 3.5 / capacity of all rows.
TOP_K_CAPACITY = 10000
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: an HLL estimate of the distinct values of ``column``."""
    sketch = F.hll_sketch_agg(F.col(column), HLL_LG_K)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def approx_distinct_locations(clean: DataFrame) -> DataFrame:
    """Estimated number of distinct locations, 'Unknown' included."""
    return approx_distinct(clean, "Location", "Distinct_Locations")


def approx_distinct_ids(clean: DataFrame) -> DataFrame:
    """Estimated number of distinct violation ids."""
    return approx_distinct(clean, "Violation_ID", "Distinct_Ids")


def approx_location_heavy_hitters(clean: DataFrame, share: float = 0.01, max_reported: int = 1000) -> DataFrame:
    """Locations carrying at least ``share`` of the rows, with estimated counts.

    One pass builds the row count and a frequent-items sketch of Location.
    Locations are reported when the estimate reaches three quarters of the
    share: the sketch's error is far below a quarter of it, so every true
    heavy hitter is reported and nothing below half the share is. At most
    ``1 / share`` locations can carry the share, so ``max_reported`` is a
    bound, not a cap on the answer, as long as it exceeds that.
    """
    if max_reported * share < 1:
        raise ValueError("max_reported must be at least 1 / share")
    summary = clean.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(Location, {max_reported}, {TOP_K_CAPACITY})").alias("top"),
    )
    items = summary.select("n", F.inline("top"))
    return items.filter(F.col("count") >= F.lit(0.75 * share) * F.col("n")).select(
        F.col("item").alias("Location"), F.col("count").cast("double").alias("Estimated_Count")
    )


def approx_cell_count_quantiles(grid: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of the per-cell counts; each value is an actual count."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = grid.agg(F.percentile_approx(COUNT, qs, QUANTILE_ACCURACY).alias("v"))
    pairs = summary.select(F.arrays_zip(qs.alias("Quantile"), F.col("v").alias("Cell_Count")).alias("p"))
    return pairs.select(F.inline("p")).select(
        F.col("Quantile").cast("double"), F.col("Cell_Count").cast("bigint")
    ).filter(F.col("Cell_Count").isNotNull())


def approx_hourly_counts_sampled(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Clean rows per hour, estimated from a Bernoulli sample of the raw rows.

    Sampling comes before cleaning, so only the sampled rows are parsed.
    """
    sample = clean(raw.sample(withReplacement=False, fraction=fraction, seed=seed))
    return sample.select(hour_of_day(F.col("Timestamp")).alias("Violation_Hour")).groupBy("Violation_Hour").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("Estimated_Total")
    )
