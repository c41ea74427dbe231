"""All versions of each violation with the period in which each was current.

The stored table is a folder of deliveries. Of each delivery it keeps, per id
and time of arrival, the version that was current from then on; the periods
follow from these rows whenever they are read. Loading a delivery again, or
several deliveries in any split, therefore gives the same history, and the
cost of a load follows the delivery.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.operators.cleaning import CLEAN_COLUMNS_SQL, clean, with_clean
from roadwatch.operators.records import VERSION_ORDER
from roadwatch.schema import CLEAN_COLUMNS

_LATER = [c for c in VERSION_ORDER if c != "received_at"]


def _arrivals(rows: DataFrame) -> DataFrame:
    """Per id and time of arrival the greatest version."""
    best = rows.groupBy("Violation_ID", "received_at").agg(F.max(F.struct(*_LATER)).alias("v"))
    return best.select("Violation_ID", "received_at", *[F.col(f"v.{c}").alias(c) for c in _LATER])


def load_delivery(raw: DataFrame, table: str) -> None:
    """Adds a delivery of raw rows to ``table``, which the first one creates."""
    _arrivals(clean(raw, keep=["received_at", "batch_file"])).write.mode("append").parquet(table)


def violation_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per id and period with unchanged columns: these, Valid_From, and Valid_To, which is null for the last one."""
    in_order = Window.partitionBy("Violation_ID").orderBy("received_at")
    version = F.struct(*CLEAN_COLUMNS)
    begins = ~version.eqNullSafe(F.lag(version).over(in_order))
    changes = _arrivals(spark.read.parquet(table)).withColumn("begins", begins).where("begins")
    return changes.select(*CLEAN_COLUMNS, F.col("received_at").alias("Valid_From"), F.lead("received_at").over(in_order).alias("Valid_To"))


def as_of(history: DataFrame, instant: datetime.datetime) -> DataFrame:
    """The clean table, one row per id, as it stood at ``instant``."""
    at = F.lit(instant)
    return history.where((F.col("Valid_From") <= at) & (F.col("Valid_To").isNull() | (F.col("Valid_To") > at))).select(CLEAN_COLUMNS)


# Reference SQL (DuckDB dialect) over ``violation_records``.

_VERSION_SQL = ", ".join(f'"{c}" DESC NULLS LAST' for c in _LATER)
VIOLATION_HISTORY_SQL = with_clean(
    f"""SELECT {CLEAN_COLUMNS_SQL}, received_at AS Valid_From, lead(received_at) OVER (PARTITION BY Violation_ID ORDER BY received_at) AS Valid_To
FROM (SELECT *, lag(row({CLEAN_COLUMNS_SQL})) OVER (PARTITION BY Violation_ID ORDER BY received_at) AS old
      FROM (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY Violation_ID, received_at ORDER BY {_VERSION_SQL}) = 1) AS a) AS b
WHERE old IS DISTINCT FROM row({CLEAN_COLUMNS_SQL})"""
)
