import datetime
import os

import pytest
from pyspark.errors import AnalysisException

from roadwatch.plans import jobs, upsert
from roadwatch.operators import cleaning, records
from roadwatch.schema import FEED_SCHEMA
from roadwatch.sources import storage


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def make_rows(n, with_coordinates=True):
    """Made-up feed rows for the tests: sites, types and points on a small grid."""
    start = datetime.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for i in range(n):
        lat = f"52.{1000 + (i % 7) * 37}" if with_coordinates else None
        lon = f"4.{2000 + (i % 5) * 41}" if with_coordinates else "N/A"
        ts = (start + datetime.timedelta(minutes=97 * i)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((f"id{i}", ts, f"Site_{i % 13}", ["Excess Speed", "Signal Jump"][i % 2], "Car", str(1 + i % 5), lat, lon,
                     f"batch{i % 3}", start + datetime.timedelta(minutes=97 * i + 5)))
    return rows


def table_sizes(df):
    return {r.Table_Name: r.Row_Count for r in df.collect()}


def test_full_run_reports_every_table(spark, tmp_dir):
    out = jobs.run_full_analysis(spark, feed(spark, make_rows(200)), tmp_dir)
    sizes = table_sizes(out)
    assert sizes == {
        "cleaned_traffic_violations": 200,
        "hourly_counts": 24,
        "dayofweek_counts": 7,
        "type_counts": 2,
        "top_10_locations": 10,
        "type_3hr_crosstab": 2,
        "type_daytype_counts": 4,
        "geo_grid_counts": sizes["geo_grid_counts"],
        "significant_hotspots": sizes["significant_hotspots"],
        "kmeans_cluster_density": 5,
    }
    assert sizes["geo_grid_counts"] == 35


def test_rerun_without_coordinates_leaves_no_stale_geo_tables(spark, tmp_dir):
    jobs.run_full_analysis(spark, feed(spark, make_rows(200)), tmp_dir)
    sizes = table_sizes(jobs.run_full_analysis(spark, feed(spark, make_rows(50, with_coordinates=False)), tmp_dir))
    assert sizes["geo_grid_counts"] == sizes["significant_hotspots"] == sizes["kmeans_cluster_density"] == 0
    advanced = os.path.join(storage.current_run(spark, tmp_dir), storage.ADVANCED_DIR)
    assert spark.read.parquet(storage.result_path(advanced, "kmeans_cluster_density")).columns == ["prediction", "Violation_Count"]
    assert spark.read.parquet(storage.result_path(advanced, "geo_grid_counts")).count() == 0


def test_readers_see_one_complete_run(spark, tmp_dir, monkeypatch):
    raw = feed(spark, make_rows(50))
    jobs.run_full_analysis(spark, raw, tmp_dir)
    first = storage.current_run(spark, tmp_dir)

    def fail(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.clustering, "assign_clusters", fail)
        with pytest.raises(RuntimeError):
            jobs.run_full_analysis(spark, raw.limit(7), tmp_dir)
    assert storage.current_run(spark, tmp_dir) == first
    jobs.run_full_analysis(spark, raw, tmp_dir, top_n=5)
    standard = os.listdir(os.path.join(storage.current_run(spark, tmp_dir), storage.STANDARD_DIR))
    assert "top_5_locations.parquet" in standard and "top_10_locations.parquet" not in standard


def test_landing_run_accounts_for_every_record(spark, small_dir, tmp_dir):
    files = spark.read.parquet(os.path.join(small_dir, "landing_files.parquet"))
    rows = {r.Table_Name: r for r in jobs.run_landing_analysis(spark, files, tmp_dir).collect()}
    clean = rows["cleaned_traffic_violations"].Row_Count
    assert len(rows) == 12 and clean > 0
    assert rows["quarantined_files"].Violations is rows["raw_violation_records"].Violations is None
    for name in ("cleaned_traffic_violations", "hourly_counts", "dayofweek_counts", "type_counts", "type_3hr_crosstab", "type_daytype_counts"):
        assert rows[name].Violations == clean, name
    (report,) = spark.read.parquet(storage.result_path(storage.current_run(spark, tmp_dir), storage.CLEANING_REPORT)).collect()
    assert report.Rows_Read == rows["raw_violation_records"].Row_Count and report.Rows_Kept == clean
    assert rows["geo_grid_counts"].Violations == rows["kmeans_cluster_density"].Violations == report.Rows_Geocoded


def test_unreadable_clean_table_fails_the_job(spark, tmp_dir):
    with pytest.raises(AnalysisException):
        jobs.standard_analysis(spark, f"{tmp_dir}/missing.parquet", f"{tmp_dir}/out")


def test_standard_tables_equal_the_single_queries(spark, tmp_dir):
    from roadwatch.operators import summaries

    clean = cleaning.clean(feed(spark, make_rows(120)))
    tables, _ = jobs.standard_tables(clean)
    assert sorted(tables["type_counts"].collect()) == sorted(summaries.type_counts(clean).collect())
    assert sorted(tables["hourly_counts"].collect()) == sorted(summaries.hourly_counts(clean).collect())
    assert tables["top_10_locations"].collect() == summaries.top_locations(summaries.location_counts(clean)).collect()


def test_merging_in_batches_equals_one_merge(spark, tmp_dir):
    rows = make_rows(60)
    # Made-up corrections: later deliveries of the same ids with new values.
    later = [r[:5] + ("5",) + r[6:8] + ("batch9", r[9] + datetime.timedelta(days=2)) for r in rows[:20]]
    everything = feed(spark, rows + later)
    upsert.merge_into(everything, f"{tmp_dir}/one")
    for delivery in (rows, later, later):
        upsert.merge_into(feed(spark, delivery), f"{tmp_dir}/many")
    upsert.compact(spark, f"{tmp_dir}/many", f"{tmp_dir}/compact")
    one = sorted(upsert.current_rows(spark, f"{tmp_dir}/one").collect())
    assert one == sorted(upsert.current_rows(spark, f"{tmp_dir}/many").collect())
    assert one == sorted(upsert.current_rows(spark, f"{tmp_dir}/compact").collect())
    assert spark.read.parquet(f"{tmp_dir}/compact").count() == 60
    assert len(one) == 60
    assert sum(1 for r in one if r.Severity == 5 and r.Violation_ID in {f"id{i}" for i in range(20)}) == 20


def test_first_and_latest_versions(spark):
    rows = make_rows(10)
    later = [r[:5] + ("9",) + r[6:8] + ("batch0", r[9] + datetime.timedelta(hours=1)) for r in rows]
    clean = cleaning.clean(feed(spark, rows + later), keep=["received_at", "batch_file"])
    first = {r.Violation_ID: r.received_at for r in records.first_per_id(clean).collect()}
    latest = {r.Violation_ID: r.received_at for r in records.latest_per_id(clean).collect()}
    assert all(latest[k] - first[k] == datetime.timedelta(hours=1) for k in first)
    dups = records.duplicate_violation_ids(cleaning.clean(feed(spark, rows + rows + later)))
    assert {(r.Copies, r.Versions) for r in dups.collect()} == {(3, 2)}


def test_merging_the_same_input_again_changes_nothing(spark, tmp_dir):
    rows = make_rows(40)
    raw = feed(spark, rows + rows)
    upsert.merge_into(raw, f"{tmp_dir}/table")
    first = sorted(upsert.current_rows(spark, f"{tmp_dir}/table").collect())
    upsert.merge_into(raw, f"{tmp_dir}/table")
    assert first == sorted(upsert.current_rows(spark, f"{tmp_dir}/table").collect())
    assert len(first) == 40


def test_pipeline_from_json_files(spark, tmp_dir):
    import json

    rows = make_rows(30)
    # Made-up records written as one JSON array file.
    records = [dict(zip(["Violation_ID", "Timestamp", "Location", "Violation_Type", "Vehicle_Type", "Severity", "Latitude", "Longitude"], r[:8])) for r in rows]
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/feed.json", "w") as f:
        json.dump(records, f, indent=4)
    sizes = table_sizes(jobs.run_pipeline(spark, f"{tmp_dir}/in", f"{tmp_dir}/out"))
    assert sizes["cleaned_traffic_violations"] == 30 and sizes["type_counts"] == 2


def test_clean_job_observes_the_quality_counts(spark, tmp_dir):
    rows = make_rows(50) + [(None,) + make_rows(1)[0][1:]]
    raw = feed(spark, rows)
    report = jobs.clean_job(raw, f"{tmp_dir}/clean")
    expected = cleaning.quality_report(raw).collect()[0]
    assert tuple(jobs.quality_frame(spark, report).collect()[0]) == tuple(expected)
    assert spark.read.parquet(f"{tmp_dir}/clean").count() == report.rows_kept == 50


def test_summary_peaks_equal_the_separate_summaries(spark):
    from roadwatch.operators import kpis, summaries

    clean = cleaning.clean(feed(spark, make_rows(90)))
    separate = kpis.peak_counts(
        summaries.hourly_counts(clean), summaries.dayofweek_counts(clean), summaries.type_counts(clean), summaries.location_counts(clean)
    )
    assert sorted(jobs.summary_peaks(clean).collect()) == sorted(separate.collect())
    assert jobs.summary_peaks(clean.limit(0)).collect() == []


def test_full_run_tables_equal_the_single_operators(spark, tmp_dir):
    from roadwatch.operators import hotspots, summaries

    raw = feed(spark, make_rows(300))
    jobs.run_full_analysis(spark, raw, tmp_dir)
    clean = cleaning.clean(raw)
    geo = cleaning.filter_geocoded(clean)
    std = os.path.join(storage.current_run(spark, tmp_dir), storage.STANDARD_DIR)
    adv = os.path.join(storage.current_run(spark, tmp_dir), storage.ADVANCED_DIR)
    stored = lambda base, name: spark.read.parquet(storage.result_path(base, name))
    expected = {
        (std, "hourly_counts"): summaries.hourly_counts(clean),
        (std, "dayofweek_counts"): summaries.dayofweek_counts(clean),
        (std, "type_counts"): summaries.type_counts(clean),
        (std, "top_10_locations"): summaries.top_locations(summaries.location_counts(clean)),
        (adv, "type_3hr_crosstab"): summaries.type_3hr_crosstab(clean),
        (adv, "type_daytype_counts"): summaries.type_daytype_counts(clean),
        (adv, "geo_grid_counts"): hotspots.geo_grid_counts(geo),
        (adv, "significant_hotspots"): hotspots.significant_hotspots(hotspots.geo_grid_counts(geo)),
    }
    for (base, name), df in expected.items():
        got = stored(base, name)
        assert got.columns == df.columns, name
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect())), name
    assert [r.Violation_Hour for r in stored(std, "hourly_counts").collect()] == list(range(24))
