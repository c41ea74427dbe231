"""Estimates are checked against exact answers within their stated bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import approx, cleaning, hotspots, summaries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark, data_root):
    path = os.path.join(data_root, request.param, "violation_records.parquet")
    if not os.path.exists(path):
        pytest.skip("table not present")
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean(raw).cache()


def test_distinct_estimates_within_five_percent(clean):
    exact_places = clean.select("Location").distinct().count()
    exact_ids = clean.select("Violation_ID").distinct().count()
    assert abs(approx.approx_distinct_locations(clean).collect()[0][0] - exact_places) <= 0.05 * exact_places
    assert abs(approx.approx_distinct_ids(clean).collect()[0][0] - exact_ids) <= 0.05 * exact_ids


def test_heavy_hitters_bounds(clean):
    n = clean.count()
    exact = {r.Location: r.Total_Violations for r in summaries.location_counts(clean).collect()}
    got = {r.Location: r.Estimated_Count for r in approx.approx_location_heavy_hitters(clean).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_cell_count_quantiles_rank_bounds(clean):
    grid = hotspots.geo_grid_counts(cleaning.filter_geocoded(clean))
    values = sorted(r.Total_Violations for r in grid.collect())
    n = len(values)
    got = sorted((r.Quantile, r.Cell_Count) for r in approx.approx_cell_count_quantiles(grid).collect())
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    assert [c for _, c in got] == sorted(c for _, c in got)
    for q, c in got:
        assert c in values
        ranks = [i + 1 for i, v in enumerate(values) if v == c]
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sampled_hourly_counts_within_bound(raw, clean):
    exact = {r.Violation_Hour: r.Total_Violations for r in summaries.hourly_counts(clean).collect()}
    got = {r.Violation_Hour: r.Estimated_Total for r in approx.approx_hourly_counts_sampled(raw).collect()}
    for hour, c in exact.items():
        bound = 4 * math.sqrt(100 * c) + 100
        assert abs(got.get(hour, 0.0) - c) <= bound
    assert set(got) <= set(exact)


def test_sample_of_everything_counts_every_clean_row(raw, clean):
    assert approx.approx_hourly_counts_sampled(raw, fraction=1.0).agg(F.sum("Estimated_Total")).collect()[0][0] == clean.count()
