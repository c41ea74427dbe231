"""Landing-file parsing compared with a plain-Python reading of every payload."""

import json
import os

import pytest

from roadwatch.plans import reports
from roadwatch.schema import RAW_FIELDS


def field_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def record_row(file_name, element):
    if not isinstance(element, dict):
        return (file_name,) + (None,) * len(RAW_FIELDS)
    return (file_name,) + tuple(field_text(element.get(c)) for c in RAW_FIELDS)


def strict_rows(file_name, payload):
    if payload is None or not payload.strip():
        return []
    try:
        doc = json.loads(payload)
    except ValueError:
        return []
    if not isinstance(doc, list):
        return []
    return [record_row(file_name, e) for e in doc]


def whole_file_rows(file_name, payload):
    if payload is None or not payload.strip():
        return []
    try:
        doc, _ = json.JSONDecoder().raw_decode(payload.lstrip())
    except ValueError:
        return [(file_name,) + (None,) * len(RAW_FIELDS)]
    if isinstance(doc, list):
        return [record_row(file_name, e) for e in doc]
    return [record_row(file_name, doc)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    table = os.path.join(path, "landing_files.parquet")
    if not os.path.exists(table):
        pytest.skip("landing_files not present")
    return path, [(r.file_name, r.payload) for r in spark.read.parquet(table).collect()]


def key(row):
    return tuple((x is None, x or "") for x in row)


def spark_rows(df):
    return sorted((tuple(r) for r in df.select(["file_name"] + RAW_FIELDS).collect()), key=key)


def test_strict_ingest_matches_python(spark, landed):
    path, files = landed
    expected = sorted((row for name, text in files for row in strict_rows(name, text)), key=key)
    assert spark_rows(reports.ingest_landing_files(spark, path)) == expected


def test_whole_file_reader_matches_python(spark, landed):
    path, files = landed
    expected = sorted((row for name, text in files for row in whole_file_rows(name, text)), key=key)
    assert spark_rows(reports.read_raw_json(spark, path)) == expected


def test_incremental_and_streamed_ingest_match_python(spark, landed):
    from roadwatch.streaming import reports as stream_reports

    path, files = landed
    expected = sorted((row for name, text in files for row in strict_rows(name, text)), key=key)
    assert spark_rows(reports.resume_landing_ingest(spark, path)) == expected
    assert spark_rows(stream_reports.stream_landing_files(spark, path)) == expected
