"""Token ids in files of fixed-width bit packing.

Each id takes the fewest bits that the vocabulary needs. Files are Parquet
tables of blocks, so that they can lie in any store Spark writes to and each
file is committed whole. A block holds whole documents: their keys, their
lengths, the offset of its first id and the packed ids, which numpy unpacks
at once. Files and blocks follow the order of the keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.bpe import encoder, token_strings
from roadwatch.llm.texts import whole_text

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 16
BLOCKS = "bits int, start long, keys array<long>, lengths array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the one at ``first``, without touching those before it."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, first * bits // 8).astype("<u4")
    start = first * bits
    part = np.frombuffer(packed, np.uint8)[start // 8 : -(-(start + count * bits) // 8)]
    each = np.unpackbits(part, bitorder="little")[start % 8 : start % 8 + count * bits].reshape(count, bits)
    wide = np.pad(each, ((0, 0), (0, 32 - bits)))
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_ids(docs: DataFrame, tokenizer_path: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text, adds ``end_id``, and writes the ids in ascending key order to the new folder ``path``.

    A null text is empty and gives the end id alone. Null keys come first;
    rows with equal keys follow each other in text order. Only whole numbers
    serve as keys.
    """
    bits = max(len(token_strings(tokenizer_path)) - 1, end_id).bit_length()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        start, keys, parts, size = 0, [], [], 0

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            lengths = [len(p) // 4 for p in parts]
            return pd.DataFrame({"bits": [bits], "start": [start], "keys": [keys], "lengths": [lengths], "packed": [pack(ids, bits)]})

        for batch in batches:
            for doc, ids in zip(batch["key"].astype(object).where(batch["key"].notna(), None), words.encode(batch["text"])):
                keys.append(doc)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield block()
                    start, keys, parts, size = start + size, [], [], 0
        if keys:
            yield block()

    texts = docs.select(F.col(key).cast("long").alias("key"), whole_text(text).alias("text"))
    ordered = texts.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInPandas(blocks, BLOCKS).withColumn("part", F.spark_partition_id()).write.parquet(path)


def open_ids(spark: SparkSession, path: str) -> DataFrame:
    """The blocks in ``path``; ``start`` counts the ids of all files and blocks before each."""
    found = spark.read.parquet(path)
    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = found.groupBy("part").agg(F.sum(ids).alias("ids"))  # one row per file
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The offsets are as few as the files, so they go to the blocks and no block moves.
    return found.join(F.broadcast(parts.select("part", before.alias("before"))), "part").withColumn("start", F.col("start") + F.col("before")).drop("before", "part")


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document in ``path``: its key, ``start`` (ids before it) and ``ids`` as little-endian unsigned 32-bit numbers."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ends = np.cumsum(block.lengths)
                ids = unpack(block.packed, block.bits, 0, int(ends[-1]))
                firsts = ends - block.lengths
                each = [ids[a:b].tobytes() for a, b in zip(firsts, ends)]
                yield pd.DataFrame({"key": pd.array(block.keys, dtype="Int64"), "start": block.start + firsts, "ids": each})

    return open_ids(spark, path).mapInPandas(documents, "key long, start long, ids binary").withColumnRenamed("key", key)


def ids_at(spark: SparkSession, path: str, first: int, count: int) -> np.ndarray:
    """``count`` ids from position ``first`` of the whole corpus; reads only the blocks that hold them."""
    end = F.col("start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    found = open_ids(spark, path).where((F.col("start") < first + count) & (end > first)).orderBy("start")
    parts = [np.empty(0, "<u4")]
    for block in found.toLocalIterator():
        a, b = max(first - block.start, 0), min(first + count - block.start, sum(block.lengths))
        parts.append(unpack(bytes(block.packed), block.bits, a, b - a))
    return np.concatenate(parts)
