import pytest
from pyspark.sql import functions as F

from roadwatch.operators import hotspots, kpis, summaries


def grid(spark, counts):
    return spark.createDataFrame([(f"c{i:02d}", n) for i, n in enumerate(counts)], "Geo_Grid_Cell string, Total_Violations bigint")


def cells(df):
    return sorted(r.Total_Violations for r in df.collect())


def test_small_grid_keeps_every_cell(spark):
    assert cells(hotspots.significant_hotspots(grid(spark, [1] * 9 + [50]))) == [1] * 9 + [50]


def test_eleven_cells_with_one_outlier(spark):
    g = grid(spark, [1] * 10 + [50])
    stats = hotspots.hotspot_threshold(g).collect()[0]
    assert stats.Grid_Cells == 11
    assert stats.Threshold == pytest.approx(49.777, abs=1e-3)
    assert cells(hotspots.significant_hotspots(g)) == [50]


def test_equal_counts_keep_every_cell(spark):
    assert cells(hotspots.significant_hotspots(grid(spark, [4] * 11))) == [4] * 11


def test_spread_counts_give_no_hotspot(spark):
    g = grid(spark, list(range(1, 12)))
    assert hotspots.hotspot_threshold(g).collect()[0].Threshold == pytest.approx(15.950, abs=1e-3)
    assert cells(hotspots.significant_hotspots(g)) == []


def test_threshold_of_empty_and_single_grids(spark):
    empty = hotspots.hotspot_threshold(grid(spark, [])).collect()[0]
    assert (empty.Grid_Cells, empty.Mean_Violations, empty.StdDev_Violations, empty.Threshold) == (0, 0.0, 0.0, 0.0)
    one = hotspots.hotspot_threshold(grid(spark, [7])).collect()[0]
    assert (one.Grid_Cells, one.Mean_Violations, one.StdDev_Violations) == (1, 7.0, 0.0)


def test_rule_per_grid_matches_single_grid(spark):
    g = grid(spark, [1] * 10 + [50])
    keyed = g.withColumn("Precision", F.lit(3))
    per_grid = hotspots.hotspots_by_grid(keyed, ["Precision"]).select("Geo_Grid_Cell", "Total_Violations")
    assert sorted(per_grid.collect()) == sorted(hotspots.significant_hotspots(g).collect())


def counts(spark, name, rows):
    return spark.createDataFrame(rows, f"{name} string, Total_Violations bigint")


def test_top_locations_breaks_ties_by_name(spark):
    rows = [("b", 5), ("a", 5), ("c", 5), ("d", 9), ("Unknown", 5)]
    got = [r.Location for r in summaries.top_locations(counts(spark, "Location", rows), 3).collect()]
    assert got == ["d", "Unknown", "a"]


def test_kpis_on_empty_input(spark):
    types = counts(spark, "Violation_Type", [])
    places = counts(spark, "Location", [])
    assert kpis.total_violations(types).collect()[0].Total_Violations is None
    assert kpis.most_common_violation(types).collect() == []
    assert kpis.busiest_location(places).collect() == []
    row = kpis.dashboard_kpis(types, places).collect()
    assert len(row) == 1 and tuple(row[0]) == (None, None, None)
    assert kpis.peak_counts(types, types, types, places).collect() == []


def test_kpis_ties_go_to_smallest_code_point(spark):
    types = counts(spark, "Violation_Type", [("speeding", 4), ("Speeding", 4), ("Other", 1)])
    places = counts(spark, "Location", [("Zeta", 2), ("Ärm", 2)])
    row = kpis.dashboard_kpis(types, places).collect()[0]
    assert (row.Total_Violations, row.Most_Common_Violation, row.Top_Location) == (9, "Speeding", "Zeta")


def test_weekday_order(spark):
    rows = [("Sun", 1), ("Mon", 2), ("Thu", 3)]
    got = [(r.Violation_DayOfWeek, r.Day_Order) for r in kpis.weekday_counts_ordered(counts(spark, "Violation_DayOfWeek", rows)).collect()]
    assert got == [("Mon", 1), ("Thu", 4), ("Sun", 7)]
