"""Benchmark decontamination: test items that appear inside longer documents.

An item is in a document if the document holds at least a given share of the
item's word shingles. Items are partitioned by size. Of each item its
smallest shingle hashes are kept, as many as its partition needs for one of
them to be in every document that contains the item. Documents that hold one
become candidates, and their shared shingles are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.shingles import shingle_hashes
from roadwatch.llm.texts import whole_text
from roadwatch.sources.storage import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: 64-bit words of the filter that documents' shingles pass first. Its size is fixed; more items only let more through.
FILTER_WORDS = 1 << 16

PUNCTUATION = b"!\"'(),.:;?[]"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def normal_words(text: str) -> bytes:
    """The text in UTF-8 with A-Z in lower case and without punctuation."""
    return text.encode().translate(LOWER, PUNCTUATION)


def item_shingles(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Each item's different shingles: item, words (their length), hash, rank by hash, and the item's number of them.

    Items shorter than a shingle are one shingle of their own length; items
    without words have none and are never found.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [normal_words(t) for t in batch["text"]]
            hashes = [np.unique(shingle_hashes(t, SHINGLE_WORDS)).view(np.int64).tolist() for t in texts]
            words = [min(SHINGLE_WORDS, len(t.split())) for t in texts]
            yield pd.DataFrame({"item": batch["item"], "words": words, "hashes": hashes})

    kind = dict(items.dtypes)[item]
    found = items.select(F.col(item).alias("item"), whole_text(text).alias("text")).mapInPandas(cut, f"item {kind}, words int, hashes array<long>")
    return found.select("item", "words", F.size("hashes").alias("n"), F.posexplode(F.sort_array("hashes")).alias("rank", "hash"))


def min_hashes_needed(n_shingles: Column, containment: float) -> Column:
    """How many of an item's smallest hashes its size partition keeps.

    Partitions hold items from a power of two up to the next. If a document
    may lack k shingles of the largest item of a partition, k + 1 hashes are
    enough for every item in it.
    """
    largest = F.pow(F.lit(2.0), F.floor(F.log2(n_shingles.cast("double"))) + 1)
    return F.floor((1 - containment) * largest + 1e-9) + 1


def _filter_of(shingles: DataFrame) -> np.ndarray:
    """A bit per hash value modulo the filter's size; at most ``FILTER_WORDS`` rows reach the driver."""
    spot = F.pmod("hash", F.lit(64 * FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))
    words = np.zeros(FILTER_WORDS, np.int64)
    for row in shingles.groupBy(F.floor(spot / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).collect():
        words[row.word] = row.bits
    return np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").astype(bool)


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row (key, item, containment) per document and item that it contains; ``items`` has the columns ``item`` and text.

    A null text is empty. A document or item that is listed twice with the
    same key counts once, with the shingles of all its rows. Rows with null
    keys find nothing.
    """
    shingles = stored(item_shingles(items, item), "item-shingles")
    lengths = sorted(r.words for r in shingles.select("words").distinct().collect())  # at most SHINGLE_WORDS of them
    listed = docs.sparkSession.sparkContext.broadcast(_filter_of(shingles))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = np.uint64(64 * FILTER_WORDS)
        for batch in batches:
            keys, hits = [], [np.empty(0, np.uint64)]
            for doc, whole in zip(batch["doc"], batch["text"]):
                words = normal_words(whole)
                hashes = np.concatenate([np.empty(0, np.uint64), *(shingle_hashes(words, n) for n in lengths)])
                found = np.unique(hashes[listed.value[hashes % size]])
                keys += [doc] * len(found)
                hits.append(found)
            yield pd.DataFrame({"doc": pd.Series(keys, dtype=batch["doc"].dtype), "hash": np.concatenate(hits).view(np.int64)})

    kind = dict(docs.dtypes)[key]
    texts = docs.select(F.col(key).alias("doc"), whole_text(text).alias("text")).where(F.col("doc").isNotNull())
    hits = stored(texts.mapInPandas(look, f"doc {kind}, hash long").join(shingles.select("hash").distinct(), "hash", "left_semi"), "item-hits")
    hits = hits.distinct()
    smallest = shingles.where(F.col("rank") < min_hashes_needed(F.col("n"), containment)).select("item", "hash")
    candidates = hits.join(smallest, "hash").select("doc", "item").distinct()
    sizes = shingles.groupBy("item").agg(F.countDistinct("hash").alias("n"))
    shared = candidates.join(shingles.select("item", "hash").distinct(), "item").join(hits, ["doc", "hash"]).groupBy("doc", "item").count()
    contained = shared.join(sizes, "item").withColumn("containment", F.col("count") / F.col("n"))
    return contained.where(F.col("containment") >= containment).select(F.col("doc").alias(key), F.col("item").alias(item), "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents that contain no item, with the columns of ``docs``; equal texts are judged alike."""
    digest = F.md5(whole_text(text))
    texts = docs.select(digest.alias("digest"), F.col(text).alias("text"))
    found = find_items(texts, items, key="digest", item=item).select("digest").distinct()
    return docs.join(found, digest == found["digest"], "left_anti")
