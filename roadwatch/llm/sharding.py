"""Balanced shards that keep equal documents together.

Documents start in shards by the hash of their row. Every group of equal texts
asks for the shard where most of its documents start; a shard accepts groups
up to its quota, and the others ask again elsewhere for a few rounds. Documents without links
then fill the shards, so that their counts differ by one at most.

Groups larger than a small share of a shard are placed before the others, each
as a whole: in one shard if one has room, else in as few as possible. Their
rows are numbered in parts, so that no task has to take a whole group.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.texts import whole_text
from roadwatch.sources.storage import stored

ROUNDS = 3
#: Rows of one group that a task numbers at most; larger groups are placed first.
MAX_PART = 20_000
#: Rows that one bucket of the numbering holds on average.
BUCKET_ROWS = 10_000
#: Buckets by which a shard accepts or refuses groups.
QUOTA_BUCKETS = 256


def _at(values: list[int], index: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)


def place_large(sizes: dict[int, int], room: list[int]) -> list[dict[str, int]]:
    """Shards for large groups (group: rows), largest first; takes the rows out of ``room``.

    Rows ``first`` to ``end`` (exclusive) of a group go to ``shard``. A group
    lies in the fullest shard that can take it whole. If none can, it fills
    the emptiest shards in turn until one can take what is left.
    """
    pieces = []
    for group, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        first = 0
        while first < size:
            fitting = [s for s in range(len(room)) if room[s] >= size - first]
            shard = min(fitting, key=room.__getitem__) if fitting else max(range(len(room)), key=room.__getitem__)
            end = min(size, first + room[shard])
            pieces.append({"group": group, "first": first, "end": end, "shard": shard})
            room[shard] -= end - first
            first = end
    return pieces


def _place_by_votes(nodes: DataFrame, room: list[int]) -> DataFrame:
    """Adds ``shard`` to linked groups (node, votes: array of (n, shard)); null where no shard had room.

    Takes the placed rows out of ``room``.
    """
    shards = len(room)
    placed = nodes.withColumn("shard", F.lit(None).cast("int"))
    quota = F.pmod(F.xxhash64("node", F.lit("quota")), F.lit(QUOTA_BUCKETS)).cast("int")
    for turn in range(ROUNDS):
        # The neighbours' shard with most links that has room; without one, any shard by hash.
        open_votes = F.filter("votes", lambda v: _at(room, v["shard"]) >= F.col("size"))
        elsewhere = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(shards)).cast("int")
        wish = F.when(F.col("shard").isNull(), F.coalesce(F.array_max(open_votes)["shard"], elsewhere))
        asked = stored(placed.withColumns({"wish": wish, "quota": quota}), "shard-wishes")
        # At most shards x buckets rows: how many documents ask for each shard, by bucket.
        demand = {(r.wish, r.quota): r.n for r in asked.where("wish is not null").groupBy("wish", "quota").agg(F.sum("size").alias("n")).collect()}
        limits = []
        for shard in range(shards):
            limit = 0
            while limit < QUOTA_BUCKETS and demand.get((shard, limit), 0) <= room[shard]:
                room[shard] -= demand.get((shard, limit), 0)
                limit += 1
            limits.append(limit)
        accepted = F.when(F.col("quota") < _at(limits, F.col("wish")), F.col("wish"))
        placed = asked.withColumn("shard", F.coalesce("shard", accepted)).drop("wish", "quota")
    return placed


def _numbered(rows: DataFrame, by: list[str], buckets: int, name: str) -> DataFrame:
    """Numbers the rows of each value of ``by`` from 0 without gaps, groups of equal ``node`` mostly in a row.

    Rows are counted by bucket first, so no task sees more than a bucket.
    """
    rows = rows.withColumn("bucket", F.pmod("node", F.lit(buckets)))
    counts = rows.groupBy(*by, "bucket").count()  # one small row per bucket
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*by, "bucket").orderBy("node", "id")
    return rows.withColumn("rank", F.row_number().over(inside) - 1).join(offsets, [*by, "bucket"]).withColumn(name, F.col("rank") + F.col("offset")).drop("rank", "offset", "bucket")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, size (UTF-8 bytes plus 1), text_crc32, shard (from 0) and slot (from 0 without gaps in each shard).

    Shards differ by at most one row. Equal texts share a shard as far as
    that allows. A null text counts as empty. Every row is placed once, also
    rows with equal or null keys.
    """
    whole = whole_text(text)
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        F.xxhash64(whole, F.crc32(whole)).alias("group"),
        F.monotonically_increasing_id().alias("id"),
    )
    rows = stored(rows, "shard-rows")
    total = rows.count()
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    part_rows = max(1, min(MAX_PART, total // shards // 4))
    buckets = max(64, total // BUCKET_ROWS)

    start = F.pmod(F.xxhash64("id", F.lit("start")), F.lit(shards)).cast("int")
    copies = stored(rows.groupBy("group").count().where("count > 1"), "shard-groups")
    parts = F.ceil(F.col("count") / part_rows)
    linked = rows.join(copies, "group", "left").withColumns({
        "linked": F.col("count").isNotNull(),
        "large": F.coalesce(F.col("count") > part_rows, F.lit(False)),
        "node": F.when(F.col("count").isNull(), F.xxhash64("group", "id")).otherwise(F.xxhash64("group", F.pmod(F.xxhash64("id"), parts))),
        "start": start,
    })
    linked = stored(linked.drop("count"), "shard-links")
    room = list(capacity)
    # Few rows: a large group has more than part_rows documents.
    pieces = place_large({r["group"]: r["count"] for r in copies.where(F.col("count") > part_rows).collect()}, room)
    listed = F.from_json(F.lit(json.dumps(pieces)), "array<struct<group: long, first: long, end: long, shard: int>>")
    plan = docs.sparkSession.range(1).select(F.inline(listed)).withColumnRenamed("group", "planned")
    inside = (F.col("group") == F.col("planned")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("end"))
    large = _numbered(linked.where("large"), ["group"], buckets, "place").join(F.broadcast(plan), inside)

    others = linked.where("not large")
    votes = others.where("linked").groupBy("node", "start").count()
    nodes = votes.groupBy("node").agg(F.sum("count").alias("size"), F.collect_list(F.struct(F.col("count").alias("n"), F.col("start").alias("shard"))).alias("votes"))
    homes = _place_by_votes(nodes, room).where(F.col("shard").isNotNull()).select("node", "shard")
    columns = ["key", "size", "text_crc32", "id", "node", "shard"]
    homed = stored(others.join(homes, "node", "left").select(*columns).union(large.select(*columns)), "shard-homes")

    settled = _numbered(homed.where(F.col("shard").isNotNull()), ["shard"], buckets, "slot")
    taken = [capacity[s] - room[s] for s in range(shards)]
    # The rest is numbered throughout and fills what each shard has left.
    ends = [sum(room[: s + 1]) for s in range(shards)]
    rest = _numbered(homed.where(F.col("shard").isNull()).withColumn("all", F.lit(0)), ["all"], buckets, "place").drop("all")
    shard = sum((F.col("place") >= end).cast("int") for end in ends)
    filled = rest.withColumn("shard", shard).withColumn("slot", F.col("place") - _at([0, *ends[:-1]], F.col("shard")) + _at(taken, F.col("shard")))
    columns = [F.col("key").alias(key), "size", "text_crc32", "shard", "slot"]
    return settled.select(*columns).union(filled.select(*columns))
