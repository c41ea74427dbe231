import datetime

from pyspark.sql import functions as F

from roadwatch.functions import grid_key, parse_coordinate, parse_event_time, parse_int, rounded_coordinate
from roadwatch.operators import cleaning, features
from roadwatch.schema import FEED_SCHEMA, RAW_FIELDS


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def feed(spark, rows):
    """Raw feed rows: the eight fields, then batch_file and received_at."""
    received = datetime.datetime(2026, 3, 2, 12, 0, 0)
    full = [tuple(r) + ("batch-1", received) if len(r) == 8 else tuple(r) for r in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_blank_handling_trims_only_spaces(spark):
    df = one_column(spark, [" a ", "", "  ", "a\t", " b", None])
    got = [r[0] for r in cleaning.normalize_blanks(df, ["v"]).collect()]
    assert got == ["a", None, None, "a\t", " b", None]


def test_normalize_is_idempotent(spark):
    df = one_column(spark, ["  x  ", " ", "y"])
    once = cleaning.normalize_blanks(df, ["v"])
    assert once.collect() == cleaning.normalize_blanks(once, ["v"]).collect()


def test_event_time_shapes(spark):
    good = ["2024-01-06 23:59:59", "2024-01-07T00:00:00Z", "2024-01-07t00:00:00z"]
    bad = [
        "2024-01-07T00:00:00",
        "2024-01-07T00:00:00.123Z",
        "2024-01-07T00:00:00+02:00",
        "2024-01-07",
        "2024-1-7 3:04:05",
        "2024-02-30 10:00:00",
        "2024-01-07 24:00:00",
        "1704585600000",
        "2024/01/07 10:00",
        "2024-01-07 10:00:00Z",
        "12024-01-07 10:00:00",
    ]
    df = one_column(spark, good + bad).select(parse_event_time(F.col("v")).alias("t"))
    got = [r.t for r in df.collect()]
    assert got[: len(good)] == [
        datetime.datetime(2024, 1, 6, 23, 59, 59),
        datetime.datetime(2024, 1, 7),
        datetime.datetime(2024, 1, 7),
    ]
    assert got[len(good):] == [None] * len(bad)


def test_severity_integers_only(spark):
    values = ["+3", "9", "007", "-1", "0", "7", "high", "3.7", "99999999999", "3 4", "3\t", None]
    got = [r[0] for r in one_column(spark, values).select(parse_int(F.col("v"))).collect()]
    assert got == [3, 9, 7, -1, 0, 7, None, None, None, None, None, None]


def test_coordinates_decimal_and_named_values(spark):
    values = ["52.1181", "-4.5", "1e2", ".5", "NaN", "nan", "-Infinity", "inf", "+Inf", "52,1181", "N/A", "0x1p3", "1d", "52.1\t"]
    got = [r[0] for r in one_column(spark, values).select(parse_coordinate(F.col("v"))).collect()]
    assert got[:4] == [52.1181, -4.5, 100.0, 0.5]
    assert all(x != x for x in got[4:6])
    assert got[6:9] == [float("-inf"), float("inf"), float("inf")]
    assert got[9:] == [None] * 5


def test_grid_key_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(0.5005, 41.0), (-0.0004, 52.27955), (4.89565, -74.0445), (12345678.9, 0.0)], "Latitude double, Longitude double"
    )
    got = [r[0] for r in df.select(grid_key(F.col("Latitude"), F.col("Longitude"), 3)).collect()]
    assert got == ["0.501_41.0", "0.0_52.28", "4.896_-74.045", "12345678.9_0.0"]
    rounded = [r[0] for r in df.select(rounded_coordinate(F.col("Latitude"), 3)).collect()]
    assert rounded[:3] == [0.501, 0.0, 4.896]


def test_clean_drops_only_incomplete_rows(spark):
    rows = [
        ("id1", "2024-01-07 10:00:00", None, "Speeding", "Car", "3", "52.1", "4.9"),
        ("id1", "2024-01-07 10:00:00", "  ", "Speeding", "Car", "3", "52.1", "4.9"),
        (" ", "2024-01-07 10:00:00", "A", "Speeding", "Car", "3", "52.1", "4.9"),
        ("id2", "not-a-time", "A", "Speeding", "Car", "3", "52.1", "4.9"),
        ("id3", "2024-01-07 10:00:00", "A", "", "Car", "3", "52.1", "4.9"),
        ("id4", "2024-01-07T11:00:00Z", "A", "speeding", None, "high", "NaN", "4.9"),
    ]
    clean = cleaning.clean(feed(spark, rows))
    got = sorted(clean.collect(), key=lambda r: (r.Violation_ID, r.Location))
    assert [r.Violation_ID for r in got] == ["id1", "id1", "id4"]
    assert [r.Location for r in got] == ["Unknown", "Unknown", "A"]
    assert got[2].Severity is None and got[2].Latitude != got[2].Latitude
    quality = cleaning.quality_report(feed(spark, rows)).collect()[0]
    assert (quality.Rows_Read, quality.Rows_Kept, quality.Rows_Dropped, quality.Rows_Geocoded) == (6, 3, 3, 2)
    rejected = cleaning.quarantine_rejected_rows(feed(spark, rows)).collect()
    assert sorted((r.No_Id, r.No_Type, r.No_Timestamp) for r in rejected) == [
        (False, False, True),
        (False, True, False),
        (True, False, False),
    ]


def test_filter_geocoded_excludes_non_finite_and_keeps_out_of_range(spark):
    rows = [
        ("a", "2024-01-07 10:00:00", "A", "T", None, None, "52.1", None),
        ("b", "2024-01-07 10:00:00", "A", "T", None, None, "Infinity", "4.9"),
        ("c", "2024-01-07 10:00:00", "A", "T", None, None, "0.0", "0.0"),
        ("d", "2024-01-07 10:00:00", "A", "T", None, None, "152.118", "4.9"),
    ]
    geo = cleaning.filter_geocoded(cleaning.clean(feed(spark, rows)))
    assert sorted(r.Violation_ID for r in geo.collect()) == ["c", "d"]


def test_time_labels(spark):
    rows = [
        (f"id{d}", f"2024-01-0{d} {h:02d}:30:00", "A", "T", None, None, None, None)
        for d, h in [(5, 2), (6, 3), (7, 23), (8, 12)]
    ]
    got = sorted(features.time_features(cleaning.clean(feed(spark, rows))).collect(), key=lambda r: r.Violation_ID)
    assert [r.Time_Window_3Hr for r in got] == ["0", "3", "21", "12"]
    assert [r.Day_Type for r in got] == ["Weekday", "Weekend", "Weekend", "Weekday"]
    assert [r.Violation_DayOfWeek for r in got] == ["Fri", "Sat", "Sun", "Mon"]


def test_raw_fields_order():
    assert RAW_FIELDS[0] == "Violation_ID" and RAW_FIELDS[-1] == "Longitude"


def test_cleaning_is_the_same_with_ansi_mode_off(spark, small_dir):
    import os

    raw = spark.read.parquet(os.path.join(small_dir, "violation_records.parquet"))
    before = sorted(map(repr, cleaning.clean(raw).collect()))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = sorted(map(repr, cleaning.clean(raw).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after


def test_values_ending_in_a_line_break_are_not_parsed(spark):
    row = spark.range(1).select(
        *[parse_int(F.lit(f"3{end}")) for end in ("\n", "\r\n")],
        *[parse_coordinate(F.lit(f"{value}\n")) for value in ("52.1", "NaN", "inf", "-inf")],
        parse_event_time(F.lit("2026-03-02 10:00:00\n")),
    ).first()
    assert set(row) == {None}
