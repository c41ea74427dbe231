import os

from pyspark.sql import functions as F

from roadwatch.plans import landing
from roadwatch.schema import RAW_FIELDS, RAW_SCHEMA
from roadwatch.sources import raw_json, storage


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)


# Made-up landed files for the test: a good array, JSON Lines, a truncated
# array, an empty array, an empty file and a record with odd values.
FILES = {
    "a.json": '[{"Violation_ID": "v1", "Severity": 3, "Latitude": 52.1, "Extra": {"x": [1, 2]}}, {"Violation_ID": "v2", "violation_type": "lower"}]',
    "b.json": '{"Violation_ID": "l1"}\n{"Violation_ID": "l2"}\n',
    "c.json": '[{"Violation_ID": "t1", "Timestamp": "2024-',
    "d.json": "[]",
    "e.json": "",
    "f.json": '[\n  {"Violation_ID": " pad ", "Location": "caf\\u00e9\\t", "Vehicle_Type": null}\n]',
}


def landing_table(spark):
    rows = [(name, None, text) for name, text in FILES.items()] + [("g.json", None, None)]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, payload string")


def by_id(rows):
    return {r.Violation_ID: r for r in rows}


def test_whole_file_reader_matches_spark_json_reader(spark, tmp_dir):
    write_files(tmp_dir, FILES)
    from_files = raw_json.read_raw_json(spark, tmp_dir).collect()
    from_table = raw_json.parse_whole_files(landing_table(spark)).collect()
    strip = lambda rows: sorted((os.path.basename(r.file_name),) + tuple(r[c] for c in RAW_FIELDS) for r in rows)
    engine = spark.read.schema(RAW_SCHEMA).option("multiLine", True).json(tmp_dir).select(F.col("_metadata.file_path").alias("file_name"), *RAW_FIELDS)
    assert strip(from_files) == strip(from_table) == strip(engine.collect())
    ids = by_id(from_table)
    assert ids["v1"].Severity == "3" and ids["v1"].Latitude == "52.1"
    assert ids["v2"].Violation_Type is None
    assert "l1" in ids and "l2" not in ids
    assert ids[" pad "].Location == "café\t"
    assert sum(1 for r in from_table if all(r[c] is None for c in RAW_FIELDS)) == 1


def test_line_mode_reads_every_record(spark, tmp_dir):
    write_files(tmp_dir, {"b.json": FILES["b.json"]})
    assert raw_json.read_raw_json(spark, tmp_dir).count() == 1
    assert raw_json.read_raw_json(spark, tmp_dir, multi_line=False).count() == 2


def test_strict_ingest_quarantines_non_arrays(spark, tmp_dir):
    rows = landing.ingest_landing_files(landing_table(spark), f"{tmp_dir}/raw", f"{tmp_dir}/quarantine").collect()
    assert sorted(r.Violation_ID for r in rows) == [" pad ", "v1", "v2"]
    bad = {r.file_name: r.Reason for r in landing.quarantined_files(spark, tmp_dir).collect()}
    assert bad == {"b.json": "not_an_array", "c.json": "not_an_array", "e.json": "empty", "g.json": "missing"}


def test_json_lines_export_round_trips_exactly(spark, tmp_dir):
    # Made-up values with edge spaces, tabs, quotes and non-Latin text.
    values = [" lead", "trail ", "\ttab", "quote \"x\"", "non breaking", "日本語", "back\\slash", "line\nbreak", None]
    rows = [tuple(v if i % 2 == 0 else None for i in range(8)) for v in values]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    raw_json.write_raw_json(df, f"{tmp_dir}/out")
    back = raw_json.read_raw_json(spark, f"{tmp_dir}/out", multi_line=False).select(RAW_FIELDS)
    key = lambda r: tuple((x is None, x or "") for x in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)


def test_missing_result_table_is_none(spark, tmp_dir):
    assert storage.load_result(spark, tmp_dir, "type_counts") is None
    empty = storage.load_result_or_empty(spark, tmp_dir, "type_counts")
    assert empty.count() == 0 and empty.columns == ["Violation_Type", "Total_Violations"]


def test_json_folder_stream_ingests_each_file_once(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "drops")
    out = os.path.join(tmp_dir, "out")
    write_files(folder, {"a.json": FILES["a.json"], "b.json": FILES["b.json"]})
    landing.run_incremental_ingest(landing.json_folder_stream(spark, folder, 1), out)
    write_files(folder, {"f.json": FILES["f.json"]})
    landing.run_incremental_ingest(landing.json_folder_stream(spark, folder, 1), out)
    landing.run_incremental_ingest(landing.json_folder_stream(spark, folder, 1), out)
    assert sorted(r.Violation_ID for r in landing.ingested_rows(spark, out).collect()) == [" pad ", "v1", "v2"]
    assert [os.path.basename(r.file_name) for r in landing.quarantined_files(spark, out).collect()] == ["b.json"]


# Made-up records: numbers whose text a parser would rewrite, nested ones too, and a string that holds JSON.
EXACT = '[{"Latitude": 52.10, "Longitude": -0.00001, "Severity": 1e2, "Location": {"b": [1.50, "7"], "a": 2.0}, "Vehicle_Type": "say \\"9.0\\" -1"}]'
EXACT_ROW = (None, None, '{"b":[1.50,"7"],"a":2.0}', None, 'say "9.0" -1', "1e2", "52.10", "-0.00001")
HIDDEN = '["{\\"Violation_ID\\":\\"x\\"}", {"Severity": 3.0}]'
HIDDEN_ROWS = [(None,) * 8, (None,) * 5 + ("3.0", None, None)]


def test_numbers_and_strings_arrive_as_written(spark, tmp_dir):
    files = {"exact.json": EXACT, "hidden.json": HIDDEN}
    land = spark.createDataFrame([(k, None, v) for k, v in files.items()], "file_name string, received_at timestamp, payload string")
    write_files(f"{tmp_dir}/drops", files)
    landing.run_incremental_ingest(landing.json_folder_stream(spark, f"{tmp_dir}/drops"), f"{tmp_dir}/stream")
    write_files(f"{tmp_dir}/files", {"exact.json": EXACT})
    write_files(f"{tmp_dir}/lines", {"exact.json": EXACT[1:-1] + "\n"})
    batch = landing.ingest_landing_files(land, f"{tmp_dir}/raw", f"{tmp_dir}/quarantine")
    found = lambda df, name: [tuple(r[c] for c in RAW_FIELDS) for r in df.collect() if os.path.basename(r.file_name) == name]
    for df in (batch, landing.ingested_rows(spark, f"{tmp_dir}/stream")):
        assert found(df, "exact.json") == [EXACT_ROW]
        assert sorted(found(df, "hidden.json"), key=str) == sorted(HIDDEN_ROWS, key=str)
    whole = raw_json.parse_whole_files(land), raw_json.read_raw_json(spark, f"{tmp_dir}/files"), raw_json.read_raw_json(spark, f"{tmp_dir}/lines", multi_line=False)
    assert all(found(df, "exact.json") == [EXACT_ROW] for df in whole)


def test_nothing_landed_gives_no_rows(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/drops")
    landing.run_incremental_ingest(landing.json_folder_stream(spark, f"{tmp_dir}/drops"), f"{tmp_dir}/out")
    assert landing.ingested_rows(spark, f"{tmp_dir}/out").count() == landing.quarantined_files(spark, f"{tmp_dir}/out").count() == 0


def test_everything_but_one_array_is_quarantined(spark):
    # Made-up landed files, each named for what is wrong with it.
    texts = {
        "comma": '[{"Violation_ID": "a"}],[{"Violation_ID": "b"}]',
        "bracket": '[{"Violation_ID": "a"}]]',
        "tail": '[{"Violation_ID": "a"}] oops ]',
        "quotes": "[{'Violation_ID': 'a'}]",
        "nan": '[{"Latitude": NaN}]',
        "mixed": '[1, {"Violation_ID": "m"}]',
        "text": '["x"]',
        "nested": "[[1, 2]]",
    }
    df = spark.createDataFrame([(k, None, v) for k, v in texts.items()], "file_name string, received_at timestamp, payload string")
    good, bad = raw_json.parse_landing_arrays(df)
    assert sorted((r.file_name, r.Violation_ID or "") for r in good.collect()) == [("mixed", ""), ("mixed", "m"), ("nested", ""), ("text", "")]
    assert {r.file_name for r in bad.collect()} == {"comma", "bracket", "tail", "quotes", "nan"}


def test_corrupt_result_table_is_none(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/type_counts.parquet")
    write_files(f"{tmp_dir}/type_counts.parquet", {"part-0.parquet": "made-up bytes that are no Parquet file"})
    assert storage.load_result(spark, tmp_dir, "type_counts") is None
    assert storage.load_result_or_empty(spark, tmp_dir, "type_counts").count() == 0


def test_back_to_back_arrays_are_quarantined(spark, tmp_dir):
    # Made-up landed files: two arrays in one file, and a bracket pair inside a string.
    rows = [
        ("two.json", None, '[{"Violation_ID": "x1"}][{"Violation_ID": "x2"}]'),
        ("spaced.json", None, '[{"Violation_ID": "y1"}]\n[{"Violation_ID": "y2"}]'),
        ("inside.json", None, '[{"Violation_ID": "z1", "Location": "Gate ] [ 4"}]'),
        ("nested.json", None, '[{"Violation_ID": "n1", "Extra": [[1], [2]]}]'),
    ]
    df = spark.createDataFrame(rows, "file_name string, received_at timestamp, payload string")
    good, bad = raw_json.parse_landing_arrays(df)
    assert sorted(r.Violation_ID for r in good.collect()) == ["n1", "z1"]
    assert {r.file_name: r.Reason for r in bad.collect()} == {"two.json": "malformed", "spaced.json": "malformed"}
