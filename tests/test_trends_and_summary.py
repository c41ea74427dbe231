"""Change points, the stored daily summary and the key profile against plain-Python versions."""

import collections
import datetime
import json
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.functions.bloom import bloom_filter, may_hold
from roadwatch.operators import cleaning, trends
from roadwatch.operators.records import latest_per_id
from roadwatch.plans import daily_summary, reports
from roadwatch.schema import CLEAN_SCHEMA, FEED_SCHEMA, RAW_FIELDS

from .helpers import rows_of


def best_split(counts, totals, least):
    """The cheapest split by trying all of them, fewer and earlier ones first."""
    days = len(counts)

    def splits(start):
        yield ()
        for at in range(start + least, days - least + 1):
            yield from ((at, *rest) for rest in splits(at))

    def cost(split):
        ends = [0, *split, days]
        sums = [(sum(counts[a:b]), sum(totals[a:b])) for a, b in zip(ends, ends[1:])]
        return round(sum(-2 * s * math.log(s / t) for s, t in sums if s) + 2 * len(split) * math.log(max(days, 1)), 7)

    return min(splits(0), key=lambda split: (cost(split), len(split), split)) if days >= 2 * least else ()


def test_change_points_are_the_cheapest_split():
    rng, found = random.Random(4), collections.Counter()
    for case in range(150):
        days, least = rng.randrange(0, 24), rng.choice([2, 3, 7])
        totals = [rng.randrange(1, 60) for _ in range(days)]
        rates = [rng.choice([0, 0.1, 0.5, 1]) for _ in range(4)]
        counts = [round(t * rates[i * 4 // days]) for i, t in enumerate(totals)]
        got = trends.change_positions(np.array(counts, np.int64), np.array(totals, np.int64), least)
        assert got == best_split(counts, totals, least), (counts, totals, least)
        found[len(got)] += 1
    assert found[0] and found[1] and found[2]


def test_places_with_changed_shares(spark):
    first = datetime.datetime(2026, 3, 2)
    rows = []
    for day in range(21):
        places = ["steady"] * 4 + ["Unknown"] * 8 + ["moved" if day < 9 else "new"] * 8
        rows += [(f"{day}-{i}", first + datetime.timedelta(days=day), p, "T", None, None, None, None) for i, p in enumerate(places)]
    current = spark.createDataFrame(rows, CLEAN_SCHEMA)
    change = (first + datetime.timedelta(days=9)).date()
    assert rows_of(trends.location_change_points(current)) == [("moved", change, 0.4, 0.0), ("new", change, 0.0, 0.4)]
    assert trends.location_change_points(current.limit(0)).count() == 0


def test_daily_summary_follows_corrections(spark, tmp_dir):
    def delivery(day, *records):
        arrival = datetime.datetime(2026, 3, day, 12)
        return spark.createDataFrame([(i, t, place, kind, None, None, None, None, f"b{day}", arrival) for i, t, place, kind in records], FEED_SCHEMA)

    early = delivery(5, ("a", "2026-03-01 10:00:00", "X", "Speeding"), ("b", "2026-03-01 11:00:00", "X", "Speeding"), ("c", "2026-03-02 10:00:00", None, "Parking"))
    moved = delivery(6, ("c", "2026-03-03 10:00:00", "Y", "Parking"), ("d", None, "Y", "Parking"))
    back = delivery(7, ("c", "2026-03-02 09:00:00", "Y", "Parking"), ("a", "2026-03-01 10:00:00", "X", "Speeding"))
    one, two, three = (datetime.date(2026, 3, d) for d in (1, 2, 3))
    read = lambda base: rows_of(daily_summary.daily_summary(spark, base))
    changes = lambda base: spark.read.parquet(f"{base}/totals")

    base = f"{tmp_dir}/in-order"
    daily_summary.load_delivery(early, base)
    assert read(base) == [(one, "X", "Speeding", 2), (two, "Unknown", "Parking", 1)]
    daily_summary.load_delivery(moved, base)
    assert read(base) == [(one, "X", "Speeding", 2), (three, "Y", "Parking", 1)]
    assert changes(base).where(F.col("Event_Date") == F.lit(one)).count() == 1
    daily_summary.load_delivery(back, base)
    want = [(one, "X", "Speeding", 2), (two, "Y", "Parking", 1)]
    assert read(base) == want
    stored = changes(base).count()
    for again in (early, back, early.limit(0)):
        daily_summary.load_delivery(again, base)
    assert read(base) == want and changes(base).count() == stored

    for again in (back, moved, early):
        daily_summary.load_delivery(again, f"{tmp_dir}/backwards")
    assert read(f"{tmp_dir}/backwards") == want
    daily_summary.load_delivery(early.union(moved).union(back), f"{tmp_dir}/at-once")
    assert read(f"{tmp_dir}/at-once") == want


def test_summary_is_mended_after_a_broken_load(spark, small_dir, tmp_dir, monkeypatch):
    raw = spark.read.parquet(os.path.join(small_dir, "violation_records.parquet"))
    append = daily_summary._append

    def broken(rows, path, date):
        if path.endswith("totals"):
            raise OSError("stopped between the two tables")
        append(rows, path, date)

    monkeypatch.setattr(daily_summary, "_append", broken)
    try:
        daily_summary.load_delivery(raw, tmp_dir)
    except OSError:
        pass
    assert daily_summary.daily_summary(spark, tmp_dir).count() == 0
    monkeypatch.undo()
    daily_summary.load_delivery(raw, tmp_dir)
    current = latest_per_id(cleaning.clean(raw, ["received_at", "batch_file"]))
    want = current.groupBy(F.to_date("Timestamp"), "Location", "Violation_Type").count()
    assert rows_of(daily_summary.daily_summary(spark, tmp_dir)) == rows_of(want)


def test_summary_is_mended_after_half_a_correction_was_logged(spark, tmp_dir, monkeypatch):
    def delivery(day, place):
        return spark.createDataFrame([("a", "2026-03-01 10:00:00", place, "Parking", None, None, None, None, "b", datetime.datetime(2026, 3, day))], FEED_SCHEMA)

    append = daily_summary._append

    def broken(rows, path, date):
        append(rows.where("Records > 0"), path, date)
        raise OSError("stopped before the replaced version was taken off")

    daily_summary.load_delivery(delivery(2, "X"), tmp_dir)
    monkeypatch.setattr(daily_summary, "_append", broken)
    with pytest.raises(OSError):
        daily_summary.load_delivery(delivery(3, "Y"), tmp_dir)
    monkeypatch.undo()
    daily_summary.load_delivery(delivery(3, "Y"), tmp_dir)
    assert rows_of(daily_summary.daily_summary(spark, tmp_dir)) == [(datetime.date(2026, 3, 1), "Y", "Parking", 1)]


def test_a_load_shuffles_few_records_of_other_violations(spark):
    ids = lambda start, end: spark.range(start, end).select(F.concat(F.lit("id-"), "id").alias("entry"))
    words = bloom_filter(ids(0, 4000), 1000).scalar()
    passed = lambda rows: rows.where(may_hold(words, F.col("entry"), 1000)).count()
    assert passed(ids(0, 4000)) == 4000
    assert passed(ids(4000, 104_000)) < 3000


def json_type(value):
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    return names[type(value)]


def test_key_profile_of_landed_files(spark, small_dir, tmp_dir):
    # Made-up files with odd keys beside the landed ones.
    odd = [("x1", '[{"a": 1, "a": "two", "\\u0061b": [1, {"a": 2}], "": null}, 3, null, "{}", {}, {"Severity": 1e400, "A": {"b": 1}}]'), ("x2", '{"a": 1}'), ("x3", None), ("x4", "[]")]
    landed = spark.read.parquet(os.path.join(small_dir, "landing_files.parquet")).select("file_name", "payload")
    files = landed.union(spark.createDataFrame(odd, landed.schema))
    files.write.parquet(f"{tmp_dir}/landing_files.parquet")
    records, seen = collections.Counter(), collections.defaultdict(set)
    for name, payload in files.collect():
        try:
            found = json.loads(payload or "")
        except ValueError:
            continue
        for record in found if isinstance(found, list) else []:
            for key, value in record.items() if isinstance(record, dict) else []:
                records[key, json_type(value)] += 1
                seen[key, json_type(value)].add(name)
    want = {(key, kind, n, len(seen[key, kind]), key in RAW_FIELDS) for (key, kind), n in records.items()}
    assert {tuple(r) for r in reports.landing_key_profile(spark, tmp_dir).collect()} == want
