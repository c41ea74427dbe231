"""A blocked Bloom filter: it tells which values a column surely does not hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that one entry sets, all in one 64-bit block of the filter.
BITS_PER_ENTRY = 4


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks)).cast("int")


def _bits(entry: Column) -> Column:
    """The 64-bit mask an entry sets in its block, from a hash independent of the block's."""
    mixed = F.xxhash64(F.lit("bits"), entry)
    mask = F.lit(0).cast("long")
    for k in range(BITS_PER_ENTRY):
        shift = F.shiftrightunsigned(mixed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), shift))
    return mask


def bloom_filter(entries: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter of the column ``entry``: an array of ``blocks`` 64-bit words.

    Its size depends on ``blocks`` alone, however many entries there are.
    """
    words = entries.groupBy(_block(F.col("entry"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("entry"))).alias("word"))
    every = entries.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(words, "block", "left")
    ordered = F.sort_array(F.collect_list(F.struct("block", F.coalesce("word", F.lit(0).cast("long")).alias("word"))))
    return every.agg(F.transform(ordered, lambda w: w["word"]).alias("filter"))


def may_hold(words: Column, entry: Column, blocks: int) -> Column:
    """False only if ``entry`` is not among the entries of the filter ``words``."""
    return F.get(words, _block(entry, blocks)).bitwiseAND(_bits(entry)) == _bits(entry)
