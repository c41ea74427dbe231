"""A trie of conversations: what several of them have in common from the first turn on.

Every conversation is cut into blocks of a few turns. A digest of all turns up
to the end of a block tells which conversations still agree there, so they are
first grouped by the digests of successive blocks. Only where blocks with the
same past differ are their turns looked at one by one, to find where they part.
Copies have become one row with a count by then.

Digests are the exclusive or of 128-bit hashes of the turns, each hashed with
its place. Texts are hashed before the first shuffle and take no part in any.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.sources.storage import stored

BLOCK_TURNS = 4
#: The digest of no turns at all, which is the root's.
ROOT = "struct(0L as a, 0L as b)"


def _joined(one: Column, other: Column) -> Column:
    """The digest of the turns behind both digests."""
    return F.struct(one["a"].bitwiseXOR(other["a"]).alias("a"), one["b"].bitwiseXOR(other["b"]).alias("b"))


def conversation_blocks(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Every conversation in blocks: ``before`` and ``after`` are the digests up to its two ends, ``turns`` what lies between.

    A conversation without turns has one block with none.
    """
    said, who = F.coalesce(F.col(text).cast("string"), F.lit("")), F.coalesce(F.col(role).cast("string"), F.lit(""))
    rows = conversations.select(
        F.col(key).cast("long").alias("conv"),
        F.col(turn).alias("turn"),
        (~(F.isnull(turn) & F.isnull(role) & F.isnull(text))).cast("int").alias("counts"),
        F.xxhash64(who, said).alias("a"),
        F.xxhash64(said, F.lit("b"), who).alias("b"),
        F.octet_length(said).cast("long").alias("bytes"),
    )
    place = F.sum("counts").over(Window.partitionBy("conv").orderBy("turn", "a", "b").rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("depth", place).select(
        "conv",
        F.expr(f"int(greatest(depth - 1, 0) div {BLOCK_TURNS})").alias("block"),
        F.when(F.col("counts") == 1, F.struct("depth", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "depth", "a").alias("b"), "bytes")).alias("turn"),
    )
    own = F.struct(*[F.coalesce(F.bit_xor(f"turn.{half}"), F.lit(0).cast("long")).alias(half) for half in "ab"])
    blocks = placed.groupBy("conv", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"), own.alias("own"))
    in_order = Window.partitionBy("conv").orderBy("block")
    up_to = in_order.rowsBetween(Window.unboundedPreceding, 0)
    after = F.struct(*[F.bit_xor(f"own.{half}").over(up_to).alias(half) for half in "ab"])
    ends = blocks.select("conv", "turns", "own", after.alias("after"), F.lead("block").over(in_order).isNull().alias("last"))
    return ends.select("conv", _joined(F.col("after"), F.col("own")).alias("before"), "after", "turns", "last")


def _places(before: Column, turns: Column) -> Column:
    """A block's turns as (depth, digest, parent, bytes): the digests of all turns up to each, and up to the one before."""
    root = F.expr("cast(array() as array<struct<depth: bigint, digest: struct<a: bigint, b: bigint>, parent: struct<a: bigint, b: bigint>, bytes: bigint>>)")

    def add(found: Column, turn: Column) -> Column:
        parent = F.when(F.size(found) > 0, F.get(found, F.size(found) - 1)["digest"]).otherwise(before)
        return F.array_append(found, F.struct(turn["depth"].alias("depth"), _joined(parent, turn).alias("digest"), parent.alias("parent"), turn["bytes"].alias("bytes")))

    return F.aggregate(turns, root, add)


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """The nodes below the root: ``digest``, ``parent``, ``depth``, ``bytes``, ``first`` (least key), ``n_convs`` and ``n_ends``."""
    grouped = stored(
        blocks.where(F.size("turns") > 0)
        .groupBy("after")
        .agg(
            F.count("*").alias("n_convs"),
            F.min("conv").alias("first"),
            F.count_if("last").alias("n_ends"),
            F.any_value("before").alias("before"),
            F.any_value("turns").alias("turns"),
        ),
        "different-blocks",
    )
    # The first blocks all follow the root, so they count as different without being joined to it.
    parting = grouped.where(f"before != {ROOT}").groupBy("before").count().where("count > 1").select(F.col("before").alias("parted"))
    checked = grouped.where(f"before != {ROOT}").join(parting, F.col("before") == F.col("parted"), "left").withColumn("alone", F.col("parted").isNull()).drop("parted")
    checked = checked.union(grouped.where(f"before = {ROOT}").withColumn("alone", F.lit(False)))
    each = checked.select("alone", "after", "n_convs", "first", "n_ends", F.inline(_places(F.col("before"), F.col("turns"))))
    each = each.withColumn("n_ends", F.when(F.col("digest") == F.col("after"), F.col("n_ends")).otherwise(0)).drop("after")
    columns = ["digest", "parent", "depth", "bytes", "first", "n_convs", "n_ends"]
    shared = each.where("not alone").groupBy("digest", "parent", "depth", "bytes")
    shared = shared.agg(F.min("first").alias("first"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"))
    return each.where("alone").select(columns).union(shared.select(columns))


def _end_digests(blocks: DataFrame) -> DataFrame:
    """For each node where conversations end the SHA-256 of their keys in order; keys pass through the hash one by one."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == node:
                    digest.update(f",{conv}".encode())
                    continue
                if digest:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(str(conv).encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, digest.hexdigest())))], schema)

    ends = blocks.where("last").select("after.a", "after.b", "conv").repartition("a", "b").sortWithinPartitions("a", "b", "conv")
    return ends.mapInArrow(digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("end"), "ends_sha256")


def conversation_trie(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for every different beginning of the conversations, the empty one included.

    ``key`` is the smallest key of the ``n_convs`` conversations that begin so,
    ``depth`` the number of turns and ``parent_<key>`` the same for the
    beginning without its last turn. ``n_children`` beginnings are one turn
    longer. ``n_leaves`` and ``saved_bytes`` cover all that begin with this
    one: how many are not continued, and the bytes of text that need not be
    stored or computed again because conversations share them.
    ``ends_sha256`` is a digest of the keys of those that end here.

    Turns are taken by ``turn``, nulls first; rows with equal numbers in an
    order that their content decides. A null role or text is empty. A row
    without turn, role and text only says that its conversation exists. Keys
    are whole numbers, none of them null. No conversations give no rows.
    """
    blocks = stored(conversation_blocks(conversations, key, turn, role, text).where("conv is not null"), "conversation-blocks")
    top = blocks.agg(F.min("conv").alias("first"), F.count_distinct("conv").alias("n_convs"), F.count_if(F.size("turns") == 0).alias("n_ends")).where("n_convs > 0")
    root = top.select(
        F.expr(ROOT).alias("digest"),
        F.expr(f"if(n_convs > 0, null, {ROOT})").alias("parent"),
        *[F.lit(0).cast("long").alias(c) for c in ("depth", "bytes")],
        *top.columns,
    )
    # A conversation that is the smallest of a node is also the smallest of all further nodes on its way: its own stretch.
    on_way = Window.partitionBy("first").orderBy(F.desc("depth"))
    below = on_way.rowsBetween(Window.unboundedPreceding, 0)
    nodes = root.union(trie_nodes(blocks)).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    nodes = nodes.select(
        "*",
        F.sum("saved").over(below).alias("own_saved"),
        F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).over(below).alias("own_leaves"),
        F.lag("depth").over(on_way).isNotNull().cast("long").alias("own_children"),
        F.lead("depth").over(on_way).isNull().alias("begins"),
    )
    nodes = stored(nodes, "trie-nodes")

    # Each stretch adds its sums to the nodes that its conversation passes before.
    stretches = nodes.where("begins and depth > 0").select("first", F.col("depth").alias("begin"), "own_saved", "own_leaves")
    passed = blocks.join(stretches, F.col("conv") == F.col("first")).select("begin", "own_saved", "own_leaves", F.inline(_places(F.col("before"), F.col("turns"))))
    passed = passed.where("depth <= begin").groupBy(F.col("parent").alias("passed"))
    passed = passed.agg(
        F.sum("own_saved").alias("more_saved"), F.sum("own_leaves").alias("more_leaves"), F.count_if(F.col("depth") == F.col("begin")).alias("more_children")
    )
    parents = nodes.select(F.col("digest").alias("above"), F.col("first").alias("first_above"))
    inner = nodes.where("not begins or depth = 0").select("digest", F.when(F.col("depth") > 0, F.col("first")).alias("parent_first"))
    starts = nodes.where("begins and depth > 0").select("digest", "parent").join(parents, F.col("parent") == F.col("above"))
    parent_first = inner.union(starts.select("digest", "first_above"))

    def plus(own: str, more: str) -> Column:
        return F.col(own) + F.coalesce(more, F.lit(0))

    whole = nodes.join(parent_first, "digest").join(passed, F.col("digest") == F.col("passed"), "left")
    return whole.join(_end_digests(blocks), F.col("digest") == F.col("end"), "left").select(
        F.col("first").alias(key),
        "depth",
        F.col("parent_first").alias(f"parent_{key}"),
        "n_convs",
        plus("own_children", "more_children").alias("n_children"),
        plus("own_leaves", "more_leaves").alias("n_leaves"),
        plus("own_saved", "more_saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
