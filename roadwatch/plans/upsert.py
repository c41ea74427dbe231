"""A clean table keyed by violation id, to which deliveries are merged.

The table is a folder of deliveries. A merge cleans one delivery, keeps the
latest version of each of its ids and appends those rows, so its cost follows
the delivery and not the history. Readers take the latest version of every id
over all deliveries. Because "latest" is a total order over versions, merging
the same input again, or in several batches in any order, gives the same
table. Raw rows that fail cleaning never reach the merge, so they cannot
replace or remove a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators.cleaning import clean
from roadwatch.operators.records import latest_per_id, latest_per_id_with_batch


def merge_into(raw: DataFrame, table: str) -> None:
    """Merges a delivery of raw rows into ``table``, which the first merge creates."""
    latest_per_id_with_batch(clean(raw, keep=["received_at", "batch_file"])).write.mode("append").parquet(table)


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """One row per id, its latest version: the eight clean columns and received_at."""
    return latest_per_id(spark.read.parquet(table))


def compact(spark: SparkSession, table: str, output: str) -> None:
    """Writes ``table`` to the new folder ``output`` with one row per id, for later merges and faster reads."""
    latest_per_id_with_batch(spark.read.parquet(table)).write.parquet(output)
