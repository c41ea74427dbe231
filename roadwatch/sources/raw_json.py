"""JSON sources and sinks of raw violation records.

Files are read under the fixed all-string schema: keys match exactly (case
counts), unknown keys are ignored, a missing key or JSON null gives null, a
string keeps its text, and a number, boolean or object arrives as its JSON
text.

Two forms of input are supported:

* files in a folder (:func:`read_raw_json`);
* a table of landed files with one payload text per row
  (:func:`parse_whole_files`, :func:`parse_landing_arrays`).

Both are parsed with ``from_json``. It rewrites numbers (52.10 becomes 52.1),
so these are first turned into marked strings, which keep their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.schema import RAW_FIELDS, RAW_SCHEMA

ARRAY_OF_RECORDS = T.ArrayType(RAW_SCHEMA)

#: Stands before a number that was made a string. No text that is interchanged contains this code point.
NUMBER_MARK = "\uffff"
_STRING = r'"(?:[^"\\]|\\[\s\S])*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?![0-9.eE+-]|\s*+:)"
#: The next number outside of strings. It must follow the one before, so that no string is entered half-way.
NEXT_NUMBER = rf'\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)({_NUMBER})'

# Text that is only white space: an empty file.
BLANK_SHAPE = r"^\s*$"
# Text that starts with '[' and ends with ']', white space aside.
ARRAY_SHAPE = r"^\s*\[[\s\S]*\]\s*$"
# JSON proper: no single quotes and no bare NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARK = "end of file"


def read_raw_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Reads JSON files of raw records under the fixed schema.

    ``multi_line=True`` reads each file whole, as one JSON array (or one
    object); a JSON Lines file then yields only its first record and a
    malformed file one all-null row. ``multi_line=False`` reads JSON Lines,
    which Spark can split across tasks. ``file_name`` gives each row's
    source file.
    """
    files = spark.read.text(path, wholetext=multi_line)
    return parse_whole_files(files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("payload")))


def write_raw_json(df: DataFrame, path: str) -> None:
    """Writes raw records as JSON Lines into ``path``, replacing its content.

    Null fields are left out, which reads back as null; strings are escaped
    by the writer and read back exactly.
    """
    df.select(RAW_FIELDS).write.mode("overwrite").json(path)


def _with_marked_numbers(payload: Column) -> Column:
    """The JSON text with every number as a string behind ``NUMBER_MARK``."""
    return F.regexp_replace(payload, NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')


def _record(parsed: Column) -> Column:
    """A parsed record whose marked strings are numbers again, also inside nested values."""

    def field(name: str) -> Column:
        value = parsed[name]
        nested = F.regexp_replace(value, f'"{NUMBER_MARK}([^"]*)"', "$1")
        text = F.when(value.startswith(NUMBER_MARK), F.substr(value, F.lit(2))).when(value.contains(NUMBER_MARK), nested).otherwise(value)
        return text.alias(name)

    return F.struct(*map(field, RAW_FIELDS))


def _records(payload: Column) -> Column:
    return F.transform(F.from_json(_with_marked_numbers(payload), ARRAY_OF_RECORDS), _record)


def parse_whole_files(landing: DataFrame) -> DataFrame:
    """Raw records of landed files, read the way the whole-file reader reads them.

    A JSON array gives one row per element and an object its one row (only
    the first of a JSON Lines file); '[]', an empty file and a missing
    payload give none; text that is not JSON gives one all-null row.
    """
    payload = F.col("payload")
    parsed = _records(payload)
    all_null = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in RAW_FIELDS]))
    records = F.when(payload.isNull() | payload.rlike(BLANK_SHAPE), F.array().cast(ARRAY_OF_RECORDS)).otherwise(
        F.coalesce(parsed, all_null)
    )
    return landing.select("file_name", F.inline(records))


def _is_one_array(payload: Column) -> Column:
    """Whether the text is exactly one JSON array.

    The parser stops after the first value, so the text is parsed as the
    first element of an outer array that a mark closes: anything after the
    array would be a further element or an error.
    """
    wrapped = F.from_json(F.concat(F.lit("["), payload, F.lit(f', "{END_MARK}"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == END_MARK), F.lit(False))


def classify_payload() -> Column:
    """Quarantine reason of a landed file, null when it is one complete JSON array."""
    payload = F.col("payload")
    return (
        F.when(payload.isNull(), F.lit("missing"))
        .when(payload.rlike(BLANK_SHAPE), F.lit("empty"))
        .when(~payload.rlike(ARRAY_SHAPE), F.lit("not_an_array"))
        .when(~_is_one_array(payload), F.lit("malformed"))
    )


def _elements(payload: Column) -> Column:
    """One record per array element; an element that is no object gives an all-null record."""
    nothing = F.struct(*[F.lit(None).cast("string").alias(c) for c in RAW_FIELDS])
    marked = _with_marked_numbers(payload)
    # Parsed as strings, an object and a string that holds its text look alike, so the kinds are taken from a second reading.
    kinds = F.transform(F.from_json(marked, "array<variant>"), lambda v: F.schema_of_variant(v))
    mixed = F.zip_with(
        F.from_json(marked, "array<string>"),
        kinds,
        lambda text, kind: F.coalesce(F.when(kind.startswith("OBJECT"), _record(F.from_json(text, RAW_SCHEMA))), nothing),
    )
    return F.coalesce(_records(payload), mixed)


def tag_payloads(landing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each landed file with its quarantine reason (null when it is one complete
    JSON array) and its parsed records; the payload text itself is dropped.
    """
    reason = classify_payload()
    return landing.select(
        "file_name", *(keep or []), reason.alias("Reason"), F.when(reason.isNull(), _elements(F.col("payload"))).alias("records")
    )


def split_tagged(tagged: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The parsed records of well-formed files, and the quarantined files with their reason."""
    extra = list(keep or [])
    good = tagged.filter(F.col("Reason").isNull()).select("file_name", *extra, F.inline("records"))
    bad = tagged.filter(F.col("Reason").isNotNull()).select("file_name", *extra, "Reason")
    return good, bad


def parse_landing_arrays(landing: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Splits landed files into parsed records and quarantined files.

    Only a payload that is one complete JSON array is parsed, one row per
    element ('[]' gives none). Every other file (JSON Lines, truncated,
    empty, missing) gives no rows and is returned in the second frame with
    file_name and Reason.
    """
    return split_tagged(tag_payloads(landing, keep), keep)


def key_profile(landing: DataFrame) -> DataFrame:
    """The keys of landed records by type of value: Key, JSON_Type, Records, Files, In_Schema.

    Covers the objects in files that are one complete JSON array, and of these
    only their own keys. A key that is repeated within an object counts once,
    with its last value.
    """
    elements = landing.where(classify_payload().isNull()).select("file_name", F.explode(F.from_json("payload", "array<variant>")).alias("element"))
    objects = elements.where(F.schema_of_variant("element").startswith("OBJECT"))
    pairs = objects.select("file_name", F.explode(F.col("element").cast("map<string, variant>")).alias("Key", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    json_type = F.coalesce(F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[kind], F.when(kind != "", "number"), F.lit("null"))
    per_file = pairs.groupBy("file_name", "Key", json_type.alias("JSON_Type")).agg(F.count(F.lit(1)).alias("n"))
    totals = per_file.groupBy("Key", "JSON_Type").agg(F.sum("n").alias("Records"), F.count(F.lit(1)).alias("Files"))
    return totals.withColumn("In_Schema", F.col("Key").isin(RAW_FIELDS))


# Reference SQL (DuckDB dialect): the raw fields a JSON Lines export must read back as.
EXPORT_RAW_JSON_SQL = "SELECT " + ", ".join(f'"{c}"' for c in RAW_FIELDS) + " FROM violation_records"
