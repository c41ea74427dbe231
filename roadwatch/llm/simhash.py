"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Two fingerprints that differ in at most three bits agree on one of any four
blocks of bits. So fingerprints are grouped by a shared masked bit pattern,
one group per block; a group that is too large is split again by four blocks
of its remaining bits, which bounds every group however skewed the data is.
Inside a group a hierarchy over the codes in Gray order finds the links:
neighbours in Gray order share most bits, each node keeps the bits that all
codes below it share, and two nodes that already differ in more bits than
allowed are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.shingles import shingle_hashes
from roadwatch.llm.texts import whole_text
from roadwatch.operators.components import connected
from roadwatch.sources.storage import stored

MAX_GROUP = 2048
FAN_OUT = 16
EDGES = "a long, b long"


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text as a signed number; 0 for a text without words. A-Z count as lower case."""
    hashes = shingle_hashes(text.encode().lower(), shingle_words)
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of every text."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return F.pandas_udf(each, "long")(text)


def split_mask(mask: int, blocks: int) -> list[int]:
    """``mask`` extended by each of ``blocks`` equal parts of the bits it lacks."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    parts = [free[len(free) * k // blocks : len(free) * (k + 1) // blocks] for k in range(blocks)]
    return [mask | sum(1 << bit for bit in part) for part in parts]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j), i < j, of codes in Gray order that differ in at most ``distance`` bits."""
    # From the codes up: which bits all codes below a node share, and their values.
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    while len(levels[-1][0]) > FAN_OUT:
        shared, values = levels[-1]
        starts = np.arange(0, len(values), FAN_OUT)
        ones, zeros = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
        shared = np.bitwise_and.reduceat(shared, starts) & ~(ones ^ zeros)
        levels.append((shared, ones & shared))
    left, right = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        shared, values = levels[depth]
        differing = np.bitwise_count((values[left] ^ values[right]) & shared[left] & shared[right])
        left, right = left[differing <= distance], right[differing <= distance]
        if depth:
            below = len(levels[depth - 1][0])
            step = np.arange(FAN_OUT)
            shape = (len(left), FAN_OUT, FAN_OUT)
            down_left = np.broadcast_to((left * FAN_OUT)[:, None, None] + step[:, None], shape).ravel()
            down_right = np.broadcast_to((right * FAN_OUT)[:, None, None] + step[None, :], shape).ravel()
            inside = (down_left <= down_right) & (down_right < below)
            left, right = down_left[inside], down_right[inside]
    return left[left < right], right[left < right]


def group_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the close pairs of a group connect: each code with the first of its class."""
    codes = codes[np.argsort(gray_rank(codes))]
    left, right = close_pairs(codes, distance)
    first = np.arange(len(codes))
    while True:
        low = np.minimum(first[left], first[right])
        new = first.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == first).all():
            break
        first = new
    linked = np.flatnonzero(first != np.arange(len(codes)))
    return codes[linked], codes[first[linked]]


def link_codes(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the distinct codes in the column ``code``, enough to connect all within ``distance`` bits."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [group_links(np.asarray(c, np.int64).view(np.uint64), distance) for c in batch["codes"]]
            ends = [np.concatenate([pair[k] for pair in found] or [np.empty(0, np.uint64)]).view(np.int64) for k in (0, 1)]
            yield pd.DataFrame({"a": ends[0], "b": ends[1]})

    masks, rows, links = [0], codes.select(F.lit(0).cast("long").alias("mask"), "code"), []
    while masks:
        # One row per code and block; the pattern is what the group shares under its mask.
        children = {m: split_mask(m, distance + 1) for m in masks}
        choice = F.coalesce(*[F.when(F.col("mask") == _signed(m), F.array(*[F.lit(_signed(c)) for c in kids])) for m, kids in children.items()])
        rows = rows.select(F.explode(choice).alias("mask"), "code").withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        rows = stored(rows, "codes-by-pattern")
        large = stored(rows.groupBy("mask", "pattern").count().where(F.col("count") > MAX_GROUP).drop("count"), "large-patterns")
        small = rows.join(large, ["mask", "pattern"], "left_anti").groupBy("mask", "pattern").agg(F.collect_list("code").alias("codes"))
        links.append(stored(small.where(F.size("codes") > 1).select("codes").mapInPandas(search, EDGES), "links"))
        masks = [r.mask % (1 << 64) for r in large.select("mask").distinct().collect()]
        rows = rows.join(large, ["mask", "pattern"], "left_semi").select("mask", "code").distinct()
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found.distinct()


def component_minima(coded: DataFrame, order: Column, distance: int) -> DataFrame:
    """For every fingerprint in the column ``code`` the least ``order`` of all rows in its component: code and component."""
    codes = stored(coded.groupBy("code").agg(F.min(order).alias("first")), "codes")
    member = connected(link_codes(codes, distance))
    rooted = codes.join(member, codes.code == member.node, "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rooted.join(smallest, "root").select("code", "component")


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (signed) and ``component``: the smallest key that near-duplicate links reach.

    A null text is empty; all empty texts have the fingerprint 0 and so
    belong together. Rows with a null key take part, and their component's
    smallest key is null only if it has no other. Every row is kept.
    """
    coded = stored(docs.select(F.col(key).alias("key"), fingerprints(whole_text(text), shingle_words).alias("code")), "fingerprints")
    components = component_minima(coded, F.col("key"), distance)
    return coded.join(components, "code").select(F.col("key").alias(key), F.col("code").alias("fingerprint"), "component")


def keep_one_of_each(docs: DataFrame, shingle_words: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Exactly one row of every near-duplicate component, with the columns of ``docs``: the one with the smallest key.

    Rows are told apart by a number of their own, so keys may repeat or be
    null: of rows with the same key in a component one stays, and different
    texts under one key do not displace each other. A row with a null key is
    kept only if its component has no other.
    """
    numbered = docs.select(
        F.struct("*").alias("row"), fingerprints(whole_text(text), shingle_words).alias("code"), F.monotonically_increasing_id().alias("id")
    )
    rows = stored(numbered, "numbered-documents")
    coded = rows.select("code", "id", F.col("row")[key].alias("key"))
    kept = component_minima(coded, F.struct(F.col("key").isNull(), "key", "id"), distance).select("code", F.col("component.id").alias("kept"))
    repeats = coded.join(kept, "code").where("id != kept").select("id")
    return rows.join(repeats, "id", "left_anti").select("row.*")
