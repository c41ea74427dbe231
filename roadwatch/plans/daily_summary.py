"""A stored summary of violations per date, place and type, kept current delivery by delivery.

Two tables lie under one folder. ``versions`` is a log of what became current: a
version that does so adds a row with 1, and the one it replaces a row with -1.
The records of a date are thus the sum of that date's rows, also after a
correction has moved some of them to another date, and no history has to be
grouped by violation. ``totals`` is a log of counts: a load adds the counts that
it changed, and readers take the last one.

To find the earlier versions of its violations, a load scans the log with a Bloom
filter of their ids. Only the rows that pass are shuffled, so what a load moves
follows the delivery and the size of the summary, not the number of records so far.

A load writes nothing for other dates. It compares the counts with those in
the log, so it can be repeated after a failure at any point, and deliveries can
come in any order or twice. Only one load may run at a time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.bloom import bloom_filter, may_hold
from roadwatch.operators.cleaning import clean
from roadwatch.operators.records import UPSERT_CLEAN_VIOLATIONS_SQL, VERSION_ORDER
from roadwatch.schema import CLEAN_SCHEMA, COUNT
from roadwatch.sources.storage import stored_rows

_TYPES = {f.name: f.dataType.simpleString() for f in CLEAN_SCHEMA} | {"received_at": "timestamp", "batch_file": "string"}
_VERSION = ", ".join(f"{c}: {_TYPES[c]}" for c in VERSION_ORDER)
VERSIONS_SCHEMA = f"Violation_ID string, version struct<{_VERSION}>, Records bigint, Seen_Date date"
TOTALS_SCHEMA = f"Location string, Violation_Type string, {COUNT} bigint, Change bigint, Event_Date date"
KEYS = ["Event_Date", "Location", "Violation_Type"]
#: Violations per 64-bit block of the filter, and its most blocks (16 MB). Beyond that more rows pass, which the join drops.
IDS_PER_BLOCK, MOST_BLOCKS = 4, 2**21


def _versions(spark: SparkSession, base: str) -> DataFrame:
    return stored_rows(spark, f"{base}/versions", VERSIONS_SCHEMA)


def _last_totals(spark: SparkSession, base: str) -> DataFrame:
    """The last count of every date, place and type; 0 where no record is left."""
    log = stored_rows(spark, f"{base}/totals", TOTALS_SCHEMA)
    return log.groupBy(*KEYS).agg(F.max_by(COUNT, "Change").alias(COUNT), F.max("Change").alias("Change"))


def _append(rows: DataFrame, path: str, date: str) -> None:
    """Adds rows sorted by date, so that readers can skip other dates, in as few files as their size allows."""
    rows.hint("rebalance", date).sortWithinPartitions(date).write.mode("append").parquet(path)


def _known_versions(new: DataFrame, base: str) -> DataFrame:
    """The log's rows of the violations in ``new``."""
    blocks = min(new.count() // IDS_PER_BLOCK + 1, MOST_BLOCKS)
    ids = bloom_filter(new.select(F.col("Violation_ID").alias("entry")), blocks).scalar()
    likely = _versions(new.sparkSession, base).where(may_hold(ids, F.col("Violation_ID"), blocks))
    return likely.join(new.select("Violation_ID"), "Violation_ID", "left_semi")


def _note_versions(raw: DataFrame, base: str) -> list:
    """Logs what a delivery changes in ``versions``; returns every date that its violations were ever reported on."""
    rows = clean(raw, keep=["received_at", "batch_file"])
    new = rows.groupBy("Violation_ID").agg(F.max(F.struct(*VERSION_ORDER)).alias("version")).persist(StorageLevel.MEMORY_AND_DISK)
    both = _known_versions(new, base).drop("Seen_Date").unionByName(new.withColumn("Records", F.lit(0).cast("bigint")))
    newest = both.withColumn("newest", F.max("version").over(Window.partitionBy("Violation_ID")))
    noted = newest.groupBy("Violation_ID", "version", (F.col("version") == F.col("newest")).cast("bigint").alias("due")).agg(F.sum("Records").alias("noted"))
    changes = noted.select("Violation_ID", "version", (F.col("due") - F.col("noted")).alias("Records"), F.to_date("version.Timestamp").alias("Seen_Date"))
    changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = [r.Seen_Date for r in changes.select("Seen_Date").distinct().collect()]  # calendar dates: few, whatever the volume
        _append(changes.where("Records != 0"), f"{base}/versions", "Seen_Date")
    finally:
        changes.unpersist()
        new.unpersist()
    return dates


def load_delivery(raw: DataFrame, base: str) -> None:
    """Merges a delivery of raw rows into the summary under ``base``, which the first one creates."""
    spark, base = raw.sparkSession, base.rstrip("/")
    dates = _note_versions(raw, base)
    if not dates:
        return
    of_dates = _versions(spark, base).where(F.col("Seen_Date").isin(dates))
    counted = of_dates.groupBy(F.col("Seen_Date").alias("Event_Date"), "version.Location", "version.Violation_Type").agg(F.sum("Records").alias("now"))
    before = _last_totals(spark, base).where(F.col("Event_Date").isin(dates)).withColumnRenamed(COUNT, "before")
    both = counted.unionByName(before, allowMissingColumns=True).groupBy(*KEYS)
    number = lambda c: F.coalesce(F.max(c), F.lit(0)).cast("bigint")
    compared = both.agg(number("now").alias(COUNT), number("before").alias("before"), (number("Change") + 1).alias("Change"))
    _append(compared.where(F.col(COUNT) != F.col("before")).drop("before"), f"{base}/totals", "Event_Date")


def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Current violations per Event_Date, Location and Violation_Type."""
    return _last_totals(spark, base.rstrip("/")).where(F.col(COUNT) > 0).select(*KEYS, COUNT)


# Reference SQL (DuckDB dialect) over ``violation_records``.

DAILY_SUMMARY_SQL = (
    'SELECT CAST("Timestamp" AS DATE) AS Event_Date, Location, Violation_Type, count(*) AS Total_Violations '
    f"FROM ({UPSERT_CLEAN_VIOLATIONS_SQL}) AS u GROUP BY ALL"
)
