"""Site matching, name suggestions, zones and histories against plain-Python versions."""

import datetime
import math
import os
import random

from pyspark.sql import functions as F

from roadwatch.operators import cleaning, site_matching, zones
from roadwatch.plans import history, reports
from roadwatch.schema import CLEAN_SCHEMA

SITES = "Location string, Latitude string, Longitude string, district string, site_kind string"


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def site_of(row, register):
    fold = lambda name: name.strip().casefold()
    if row.Location != "Unknown" and row.Location.strip():
        named = [s for s in register if s[0] == row.Location] or [s for s in register if s[0].strip() and fold(s[0]) == fold(row.Location)]
        if named:
            return (*min(named)[:2], "name", None)
    if row.Latitude is not None and row.Longitude is not None and abs(row.Latitude) <= 90 and abs(row.Longitude) <= 180:
        near = [(metres(s[2], (row.Latitude, row.Longitude)), s[0], s[1]) for s in register if s[2]]
        if near and min(near)[0] <= 200:
            found = min(near)
            return (found[1], found[2], "position", round(found[0], 4))
    return (None,) * 4


def check_matches(clean, register):
    known = [(s.Location, s.district, (float(s.Latitude), float(s.Longitude)) if s.Latitude and s.Longitude else None) for s in register.collect()]
    matched = site_matching.match_violations_to_sites(clean, register).collect()
    assert len(matched) == clean.count()
    for r in matched:
        assert (r.Site, r.district, r.Matched_By, r.Distance_Metres and round(r.Distance_Metres, 4)) == site_of(r, known)
    return {r.Matched_By for r in matched}


def test_sites_of_the_feed(spark, small_dir):
    clean = cleaning.clean(spark.read.parquet(os.path.join(small_dir, "violation_records.parquet")))
    assert check_matches(clean, spark.read.parquet(os.path.join(small_dir, "sites.parquet"))) == {"name", "position", None}


def test_sites_at_the_poles_and_the_date_line(spark):
    register = [("Straße 1", "52.1", "5.1", "a", "x"), ("ΟΔΟΣ", None, None, "b", "x"), ("Pole", "89.9999", "10.0", "c", "x"), ("Fiji", "-17.0", "180.0", "d", "x")]
    t = datetime.datetime(2026, 3, 2)
    places = [(" STRASSE 1\t", None, None), ("οδος", None, None), ("x", 89.9999, -170.0), ("x", -17.0, -179.9995), ("Unknown", 52.1001, 5.1001), (" ", 52.11, 5.1), ("x", 91.0, 5.0)]
    rows = [(f"id{i}", t, name, "T", None, None, lat, lon) for i, (name, lat, lon) in enumerate(places)]
    assert check_matches(spark.createDataFrame(rows, CLEAN_SCHEMA), spark.createDataFrame(register, SITES)) == {"name", "position", None}


def test_case_folding_joins_what_unicode_joins(spark):
    chars = [c for c in map(chr, range(0x20, 0x3000)) if c.casefold() != c or c.lower() != c or c.upper() != c]
    folded = {r.c: r.f for r in spark.createDataFrame([(c,) for c in chars], "c string").select("c", site_matching.fold_case(F.col("c")).alias("f")).collect()}
    classes = lambda fold: {frozenset(c for c in chars if fold(c) == f) for f in {fold(c) for c in chars}}
    different = classes(folded.get) ^ classes(str.casefold)
    assert len(different) <= 4, different


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_suggested_names_are_the_nearest(spark, small_dir):
    rng = random.Random(6)
    names = [s.Location for s in spark.read.parquet(os.path.join(small_dir, "sites.parquet")).collect()] + ["A", "Bc", "ab", "abc"]
    typed = {"Unknown", "b", "", "zz"}
    for name in names:
        for _ in range(2):
            text = list(name)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randrange(2)] = rng.choice(["", "x", "É"])
            typed.add("".join(text))
    typed -= set(names)
    counts = spark.createDataFrame([(t, 3) for t in typed], "Location string, Total_Violations bigint")
    register = spark.createDataFrame([(n, None, None, "d", "k") for n in names], SITES)
    want = set()
    for place in typed - {"Unknown"}:
        near = [(edits(place.casefold(), n.casefold()), n) for n in names]
        want |= {(place, 3, n, d) for d, n in near if d == min(near)[0] <= 2}
    got = [tuple(r) for r in site_matching.site_name_suggestions(counts, register).collect()]
    assert len(got) == len(want) and set(got) == want


def test_long_chains_of_cells_are_one_zone(spark):
    chain = [(f"{i / 1000}_0.{i % 2:03d}", 5) for i in range(1, 60)] + [("0.1_0.1", 9), ("0.102_0.1", 9), ("-0.001_0.0", 7), ("1.0E40_0.0", 8)]
    grid = spark.createDataFrame(chain, "Geo_Grid_Cell string, Total_Violations bigint")
    found = {r.Zone: (len(r.Cells), r.Total_Violations) for r in zones.hotspot_zones(grid).collect()}
    assert found == {"0.001_0.001": (59, 295), "0.1_0.1": (1, 9), "0.102_0.1": (1, 9), "-0.001_0.0": (1, 7), "1.0E40_0.0": (1, 8)}
    assert zones.hotspot_zones(grid.limit(0)).count() == zones.neighbourhood_hotspots(grid.limit(0)).count() == 0


def test_history_reads_as_of_any_instant(spark, small_dir, tmp_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "violation_records.parquet"))
    periods = reports.violation_history(spark, small_dir).cache()
    history.load_delivery(raw, f"{tmp_dir}/once")
    key = lambda df: sorted(map(str, df.collect()))
    assert key(history.violation_history(spark, f"{tmp_dir}/once")) == key(periods)
    instant = raw.select(F.timestamp_micros(F.median(F.unix_micros("received_at")).cast("bigint"))).first()[0]
    from roadwatch.operators.records import latest_per_id

    then = latest_per_id(cleaning.clean(raw.where(F.col("received_at") <= F.lit(instant)), ["received_at", "batch_file"])).drop("received_at")
    assert key(history.as_of(periods, instant)) == key(then)
    assert history.violation_history(spark, f"{tmp_dir}/once").where("Valid_To IS NULL").count() == cleaning.clean(raw).select("Violation_ID").distinct().count()
