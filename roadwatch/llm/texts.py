"""Helpers shared by the text operators: words, let-bindings, stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import table_path

#: White space between words: the space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


#: Characters of text that a Python worker handles at a time.
BATCH_SIZE = 1 << 20


def by_bytes(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of about ``BATCH_SIZE`` characters each."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_SIZE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def whole_text(name: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, as an array without empty strings."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(values: Column) -> Column:
    """The sum of an array of whole numbers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def spans_of(text: Column, pattern: str) -> Column:
    """Where ``pattern`` matches: an array of (start, end, found), ends exclusive, in code points.

    The pattern must not match the empty string. The pieces between the
    matches give the offsets, so any built-in engine function that finds
    all matches is enough.
    """
    step = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start: int, end: int, found: string>>) as spans)")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    return F.aggregate(F.filter(step, lambda p: p["found"].isNotNull()), empty, add, lambda state: state["spans"])


def many_spans_of(text: Column, pattern: str, block: int = 256) -> Column:
    """As :func:`spans_of`, for texts with thousands of matches.

    Adding to an array copies it. The offsets are therefore added up within
    blocks of matches, and then over the blocks.
    """
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start: int, end: int, found: string>>) as spans)")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        return F.struct(end.alias("at"), F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"))).alias("spans"))

    def in_blocks(found: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(found) / block).cast("int"))
        return F.transform(numbers, lambda b: F.aggregate(F.slice(found, b * block + 1, F.lit(block)), empty, add))

    def joined(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, b: F.array_append(ends, F.element_at(ends, -1) + b["at"]))

        def moved(b: Column, before: Column) -> Column:
            return F.transform(b["spans"], lambda s: F.struct((s["start"] + before).alias("start"), (s["end"] + before).alias("end"), s["found"].alias("found")))

        return F.flatten(F.zip_with(blocks, F.slice(ends, F.lit(1), F.size(blocks)), moved))

    return let(let(F.filter(pieces, lambda p: p["found"].isNotNull()), in_blocks), joined)


def span_list(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of every span, by start and then by the order of ``kinds``, comma-joined.

    ``spans`` is an array of structs with the fields kind, start and end.
    """
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    return F.array_join(
        F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
