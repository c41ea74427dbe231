import datetime
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import cleaning, detections, hotspots, records, summaries
from roadwatch.plans import landing, reports
from roadwatch.schema import DETECTIONS_SCHEMA, FEED_SCHEMA
from roadwatch.sources.storage import result_path
from roadwatch.streaming import jobs
from roadwatch.streaming import reports as stream_reports

from .helpers import rows_of
from .test_jobs import make_rows


def land(spark, folder, name, rows, schema=FEED_SCHEMA):
    """Drops ``rows`` into ``folder`` as one Parquet file called ``name``."""
    staging = tempfile.mkdtemp(prefix="roadwatch-drop-")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{staging}/t")
    (part,) = glob.glob(f"{staging}/t/part-*.parquet")
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, os.path.join(folder, name))


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def feed_in_two_drops(spark, tmp_dir):
    rows = make_rows(120)
    # Made-up redeliveries: the same ids again, later, with another severity.
    again = [r[:5] + ("9",) + r[6:8] + ("batch7", r[9] + datetime.timedelta(days=3)) for r in rows[:30]]
    source = os.path.join(tmp_dir, "feed")
    return rows, again, source


def run_twice(spark, tmp_dir, start):
    rows, again, source = feed_in_two_drops(spark, tmp_dir)
    out = os.path.join(tmp_dir, "out")
    land(spark, source, "violation_records_1.parquet", rows[:60])
    land(spark, source, "violation_records_2.parquet", rows[60:])
    jobs.await_all(start(jobs.feed_stream(spark, source, max_files_per_trigger=1), out))
    land(spark, source, "violation_records_3.parquet", again)
    jobs.await_all(start(jobs.feed_stream(spark, source, max_files_per_trigger=1), out))
    jobs.await_all(start(jobs.feed_stream(spark, source, max_files_per_trigger=1), out))
    return spark.createDataFrame(rows + again, FEED_SCHEMA), out


def test_clean_stream_resumes_without_loss_or_repeats(spark, tmp_dir):
    everything, out = run_twice(spark, tmp_dir, jobs.stream_clean_violations)
    streamed = spark.read.parquet(f"{out}/clean")
    expected = cleaning.clean(everything, keep=["batch_file", "received_at"])
    assert sorted_rows(streamed.select(expected.columns)) == sorted_rows(expected)


def test_running_counts_resume_from_checkpoint(spark, tmp_dir):
    everything, out = run_twice(spark, tmp_dir, jobs.stream_type_counts)
    expected = summaries.type_counts(cleaning.clean(everything))
    assert sorted_rows(spark.read.parquet(result_path(out, "type_counts"))) == sorted_rows(expected)


def test_hotspot_stream_publishes_the_batch_answer(spark, tmp_dir):
    everything, out = run_twice(spark, tmp_dir, jobs.stream_hotspots)
    grid = hotspots.geo_grid_counts(cleaning.filter_geocoded(cleaning.clean(everything)))
    expected = hotspots.significant_hotspots(grid)
    assert sorted_rows(spark.read.parquet(result_path(out, "significant_hotspots"))) == sorted_rows(expected)


def test_dedupe_passes_each_id_once_across_restarts(spark, tmp_dir):
    everything, out = run_twice(spark, tmp_dir, jobs.stream_dedupe_ids)
    streamed = jobs.first_versions(spark, out)
    assert streamed.count() == streamed.select("Violation_ID").distinct().count() == 120
    expected = records.first_per_id(cleaning.clean(everything, keep=["received_at", "batch_file"]))
    assert sorted_rows(streamed) == sorted_rows(expected)
    assert streamed.filter("Severity = 9").count() == 0


def test_watermarked_windows_drop_rows_behind_the_watermark(spark, tmp_dir):
    source = os.path.join(tmp_dir, "feed")
    out = os.path.join(tmp_dir, "out")
    t0 = datetime.datetime(2026, 3, 2, 0, 0, 0)
    def row(i, hours):
        ts = (t0 + datetime.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
        return (f"id{i}", ts, "A", "T", None, None, None, None, "b", t0)
    land(spark, source, "violation_records_1.parquet", [row(i, i) for i in range(24)])
    run = lambda: jobs.await_all(
        jobs.stream_hourly_windows_watermarked(jobs.feed_stream(spark, source, max_files_per_trigger=1), out, delay="2 hours")
    )
    run()
    land(spark, source, "violation_records_2.parquet", [row(100, 1), row(101, 30), row(102, 23)])
    run()
    windows = {(r.Window_Start - t0).total_seconds() / 3600: (r.Total_Violations, r.Is_Final) for r in jobs.watermarked_windows(spark, out, "2 hours").collect()}
    # The newest row so far is from hour 23, so hour 1 is closed and hour 23 open.
    assert windows == {h: (1, True) for h in range(23)} | {23: (2, True), 30: (1, False)}


def test_late_rows_of_the_feed_are_discarded_batch_by_batch(spark, small_dir):
    feed = spark.read.parquet(os.path.join(small_dir, "violation_records.parquet"))
    rows = cleaning.clean(feed, keep=["received_at"]).select("Timestamp", "received_at").collect()
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    week = lambda t: (t - datetime.timedelta(days=t.weekday())).date()
    counts, newest, watermarks = {}, datetime.datetime(1970, 1, 2), [datetime.datetime.min] * 2
    for delivery in sorted({week(r.received_at) for r in rows}):
        batch = [r.Timestamp for r in rows if week(r.received_at) == delivery]
        for t in batch:
            if hour(t) + datetime.timedelta(hours=1) > watermarks[-2]:
                counts[hour(t)] = counts.get(hour(t), 0) + 1
        newest = max(newest, *batch)
        watermarks.append(newest - datetime.timedelta(hours=6))
    got = stream_reports.stream_hourly_windows_watermarked(spark, small_dir).collect()
    assert {r.Window_Start: r.Total_Violations for r in got} == counts
    assert 0 < sum(counts.values()) < len(rows)
    assert {r.Window_Start for r in got if not r.Is_Final} == {h for h in counts if h + datetime.timedelta(hours=1) > newest - datetime.timedelta(hours=6)}


def test_a_delivery_of_many_rows_lands_in_several_files(spark, small_dir, tmp_dir):
    feed = spark.read.parquet(os.path.join(small_dir, "violation_records.parquet")).repartition(3)
    feed.write.parquet(f"{tmp_dir}/violation_records.parquet")
    first = next(jobs.land_in_arrival_order(feed, f"{tmp_dir}/feed"))
    assert len(glob.glob(f"{first}/part-*.parquet")) == 3
    # The files of a delivery pass through the stream together, so the late rows are the same ones.
    split, whole = (stream_reports.stream_hourly_windows_watermarked(spark, d) for d in (tmp_dir, small_dir))
    assert rows_of(split) == rows_of(whole)


def test_frames_stream_drops_second_copies(spark, tmp_dir):
    source = os.path.join(tmp_dir, "frames")
    out = os.path.join(tmp_dir, "out")
    box = lambda i, c: (i, c, 0.5, 0.0, 0.0, 1.0, 1.0)
    first = [(1, "CAM1", None, "/f/1", [box(10, 2)]), (2, "CAM1", None, "/f/2", [box(20, 0)])]
    land(spark, source, "detections_1.parquet", first, DETECTIONS_SCHEMA)
    land(spark, source, "detections_2.parquet", first[:1] + [(3, "CAM2", None, "/f/3", [box(30, 7), box(31, 7)])], DETECTIONS_SCHEMA)
    run = lambda: jobs.await_all(jobs.stream_image_vehicle_types(jobs.detections_stream(spark, source, max_files_per_trigger=1), out))
    run()
    land(spark, source, "detections_3.parquet", first, DETECTIONS_SCHEMA)
    run()
    got = sorted((r.image_id, tuple(r.Vehicle_Types), r.Vehicle_Boxes) for r in jobs.frame_vehicle_types(spark, out).collect())
    assert got == [(1, ("Car",), 1), (3, ("Truck",), 2)]
    batch = spark.read.parquet(*glob.glob(os.path.join(source, "detections_[12].parquet")))
    assert sorted((r.image_id, tuple(r.Vehicle_Types), r.Vehicle_Boxes) for r in detections.image_vehicle_types(batch).collect()) == got


def test_landing_ingest_resumes_each_file_once(spark, tmp_dir):
    source = os.path.join(tmp_dir, "landing")
    out = os.path.join(tmp_dir, "out")
    schema = "file_name string, received_at timestamp, payload string"
    t = datetime.datetime(2026, 3, 2)
    # Made-up landed files: two good arrays, one truncated file.
    land(spark, source, "landing_files_1.parquet", [("f1", t, '[{"Violation_ID": "a"}, {"Violation_ID": "b"}]')], schema)
    landing.run_incremental_ingest(landing.landing_table_stream(spark, source, 1)(), out)
    land(spark, source, "landing_files_2.parquet", [("f2", t, '[{"Violation_ID": "c"}]'), ("f3", t, '[{"Violation_ID": ')], schema)
    for _ in range(2):
        landing.run_incremental_ingest(landing.landing_table_stream(spark, source, 1)(), out)
    assert sorted(r.Violation_ID for r in landing.ingested_rows(spark, out).collect()) == ["a", "b", "c"]
    assert [(r.file_name, r.Reason) for r in landing.quarantined_files(spark, out).collect()] == [("f3", "not_an_array")]


def test_location_counts_with_ranks_resume(spark, tmp_dir):
    everything, out = run_twice(spark, tmp_dir, jobs.stream_location_counts)
    counts = summaries.location_counts(cleaning.clean(everything))
    expected = {r.Location: r.Total_Violations for r in counts.collect()}
    top = [r.Location for r in summaries.top_locations(counts).collect()]
    got = spark.read.parquet(result_path(out, "location_counts")).collect()
    assert {r.Location: r.Total_Violations for r in got} == expected
    assert {r.Location: r.Top_Rank for r in got if r.Top_Rank is not None} == {loc: i + 1 for i, loc in enumerate(top)}


def test_grid_and_window_counts_resume(spark, tmp_dir):
    everything, out = run_twice(spark, tmp_dir, lambda feed, o: [jobs.stream_grid_counts(feed, o), jobs.stream_hourly_windows(feed, o)])
    clean = cleaning.clean(everything)
    grid = hotspots.geo_grid_counts(cleaning.filter_geocoded(clean))
    assert sorted_rows(jobs.current_counts(spark, result_path(out, "geo_grid_counts"), "Geo_Grid_Cell")) == sorted_rows(grid)
    windows = spark.read.parquet(result_path(out, "hourly_windows")).collect()
    assert sum(r.Total_Violations for r in windows) == clean.count()
    assert all((r.Window_End - r.Window_Start).total_seconds() == 3600 and r.Window_Start.minute == 0 for r in windows)


def test_hourly_counts_resume(spark, tmp_dir):
    everything, out = run_twice(spark, tmp_dir, jobs.stream_hourly_counts)
    expected = summaries.hourly_counts(cleaning.clean(everything))
    assert sorted_rows(spark.read.parquet(result_path(out, "hourly_counts"))) == sorted_rows(expected)


# Each streamed report with the batch report that gives the same rows.
STREAMED = {
    "stream_clean_violations": lambda spark, d: reports.clean_records(spark, d, ["batch_file", "received_at"]),
    "stream_hotspots": reports.significant_hotspots,
    "stream_dedupe_ids": lambda spark, d: records.first_per_id(reports.clean_records(spark, d, ["received_at", "batch_file"])),
    "stream_hourly_counts": reports.hourly_counts,
    "stream_hourly_windows": lambda spark, d: reports.clean_records(spark, d).groupBy(F.date_trunc("hour", "Timestamp").alias("Window_Start")).agg(F.count("*").alias("Total_Violations")),
    "stream_image_vehicle_types": reports.image_vehicle_types,
    "stream_location_counts": reports.location_counts,
    "stream_type_counts": reports.type_counts,
    "stream_grid_counts": reports.geo_grid_counts,
    "stream_landing_files": reports.ingest_landing_files,
}


@pytest.mark.parametrize("name", STREAMED)
def test_tables_in_several_files_are_streamed_whole(spark, small_dir, tmp_dir, name):
    for table in ("violation_records", "detections", "landing_files"):
        spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).repartition(3).write.parquet(f"{tmp_dir}/{table}.parquet")
    expected = STREAMED[name](spark, small_dir)
    streamed = getattr(stream_reports, name)(spark, tmp_dir)
    assert rows_of(streamed.select(expected.columns)) == rows_of(expected) != []


@pytest.mark.parametrize("name", ["stream_hotspots", "stream_dedupe_ids", "stream_hourly_counts", "stream_hourly_windows", "stream_location_counts", "stream_type_counts"])
def test_partitioned_tables_are_streamed_whole(spark, small_dir, tmp_dir, name):
    feed = spark.read.parquet(os.path.join(small_dir, "violation_records.parquet"))
    feed.withColumn("month", F.month("received_at")).write.partitionBy("month").parquet(f"{tmp_dir}/violation_records.parquet")
    # Another table of the folder, made up for the test, with a partition column of its own.
    spark.range(4).selectExpr("id", "id % 2 AS half").write.partitionBy("half").parquet(f"{tmp_dir}/other.parquet")
    expected = STREAMED[name](spark, small_dir)
    streamed = getattr(stream_reports, name)(spark, tmp_dir)
    assert rows_of(streamed.select(expected.columns)) == rows_of(expected) != []


def test_dedupe_runs_on_the_rocksdb_state_store(spark, tmp_dir):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        everything, out = run_twice(spark, tmp_dir, jobs.stream_dedupe_ids)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    expected = records.first_per_id(cleaning.clean(everything, keep=["received_at", "batch_file"]))
    assert sorted_rows(jobs.first_versions(spark, out)) == sorted_rows(expected)


def test_grid_counts_before_any_batch_are_empty(spark, tmp_dir):
    got = jobs.current_counts(spark, result_path(tmp_dir, "geo_grid_counts"), "Geo_Grid_Cell")
    assert got.count() == 0 and got.columns == ["Geo_Grid_Cell", "Total_Violations"]
