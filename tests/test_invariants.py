"""Laws that hold between the outputs on the feed tables."""

import os

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import cleaning, clustering, hotspots, summaries
from roadwatch.schema import THREE_HOUR_BUCKETS


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "violation_records.parquet"))


def total(df, col="Total_Violations"):
    return df.agg(F.sum(col)).collect()[0][0]


def test_totals_agree(raw):
    clean = cleaning.clean(raw)
    n = clean.count()
    for df in (summaries.hourly_counts(clean), summaries.dayofweek_counts(clean), summaries.type_counts(clean),
               summaries.location_counts(clean), summaries.vehicle_type_counts(clean), summaries.severity_counts(clean),
               summaries.type_daytype_counts(clean), summaries.location_hour_counts(clean)):
        assert total(df) == n
    crosstab = summaries.type_3hr_crosstab(clean)
    assert crosstab.agg(sum(F.sum(F.col(f"`{b}`")) for b in THREE_HOUR_BUCKETS)).collect()[0][0] == n
    geo = cleaning.filter_geocoded(clean)
    grid = hotspots.geo_grid_counts(geo)
    assert total(grid) == geo.count() == cleaning.quality_report(raw).collect()[0].Rows_Geocoded
    hot = hotspots.significant_hotspots(grid)
    assert hot.join(grid, ["Geo_Grid_Cell", "Total_Violations"], "left_anti").count() == 0
    assert total(clustering.kmeans_cluster_density(clustering.assign_clusters(clean)), "Violation_Count") == geo.count()


@pytest.mark.parametrize("parts", [1, 4, 7])
def test_results_do_not_depend_on_partitioning(raw, parts):
    base = cleaning.clean(raw)
    split = cleaning.clean(raw.repartition(parts))
    for op in (summaries.type_counts, summaries.location_hour_counts, summaries.type_3hr_crosstab):
        assert sorted(op(split).collect()) == sorted(op(base).collect())
    top = summaries.top_locations(summaries.location_counts(split)).collect()
    assert top == summaries.top_locations(summaries.location_counts(base)).collect()
    grid = lambda c: hotspots.geo_grid_counts(cleaning.filter_geocoded(c))
    assert sorted(hotspots.significant_hotspots(grid(split)).collect()) == sorted(hotspots.significant_hotspots(grid(base)).collect())
