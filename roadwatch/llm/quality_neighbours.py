"""A quality classifier by votes of the most similar labelled texts.

A text is described by how often each run of three characters occurs in it,
with all small letters alike, all capitals alike and all digits alike, so that
the description shows the make-up of a text whatever its language. The
directions in which labelled texts differ most span a small space of latent
vectors. A bounded number of labelled vectors goes to every worker, which
compares all its documents with all of them, block by block. The nearest vote
on the quality, the more similar with the more weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import by_bytes, whole_text

#: Labelled texts that are learned from, at most. The vectors of all workers have this bound: 1 MB.
MAX_EXAMPLES = 4096
#: Counters that the runs of three characters are dealt to, and latent directions.
TERMS = 1024
DIRECTIONS = 64
NEIGHBOURS = 15
#: Similarity counts with this power, a power of two, in a vote.
SHARPNESS = 8
#: Documents compared at a time, and characters counted at a time.
BLOCK = 256
PIECE = 1 << 20


def character_kinds() -> np.ndarray:
    """A number under 64 for every character below U+3000: small letter, capital, digit, or the ASCII character itself."""
    kinds = np.zeros(0x3000, np.uint32)
    for code in range(len(kinds)):
        char = chr(code)
        kinds[code] = 1 if char.islower() else 2 if char.isupper() else 3 if char.isdigit() else 4 + code % 60 if code < 128 else 0
    return kinds


def term_counts(text: str, kinds: np.ndarray) -> np.ndarray:
    """How often the runs of three characters occur, each dealt to one of ``TERMS`` counters."""
    counts = np.zeros(TERMS, np.float32)
    for at in range(0, max(len(text) - 2, 0), PIECE):
        codes = np.frombuffer(text[at : at + PIECE + 2].encode("utf-32-le", "replace"), "<u4")
        kind = kinds[np.minimum(codes, len(kinds) - 1)]
        runs = (kind[:-2] << 12) | (kind[1:-1] << 6) | kind[2:]
        counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(22), minlength=TERMS)
    return counts


@dataclass
class Voters:
    """Labelled latent vectors, and what turns a text into such a vector."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def learn(cls, counts: np.ndarray, labels: np.ndarray) -> Voters:
        """From the term counts and labels (0 to 1) of the examples."""
        weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        _, directions = np.linalg.eigh(np.cov(_unit(np.log1p(counts) * weights).T, bias=True) if len(counts) > 1 else np.eye(TERMS))
        voters = cls(weights, directions[:, -DIRECTIONS:].astype(np.float32), np.empty((0, DIRECTIONS), np.float32), labels.astype(np.float32))
        voters.vectors = voters.latent(counts)
        return voters

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The weighted vote on each text; equally near neighbours all vote."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        likeness = np.maximum(self.latent(counts) @ self.vectors.T, 0)
        nearest = min(NEIGHBOURS, len(self.labels))
        bound = np.partition(likeness, -nearest, axis=1)[:, -nearest, None]
        vote = likeness.copy()
        for _ in range(SHARPNESS.bit_length() - 1):
            vote *= vote
        vote = np.where(likeness >= bound, vote + np.float32(1e-12), 0)
        return np.clip((vote @ self.labels) / vote.sum(axis=1), 0, 1).astype(float)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def examples(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``MAX_EXAMPLES`` different labelled texts, evenly drawn by their hash: columns text and label.

    A text that occurs often counts once, with the mean of its labels.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("label is not null")
    hashed = docs.select(F.col(key).alias("key"), F.xxhash64(whole_text(text)).alias("hash"))
    drawn = hashed.join(known, "key").groupBy("hash").agg(F.min("key").alias("key"), F.avg("label").alias("label")).orderBy("hash").limit(MAX_EXAMPLES)
    texts = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    found = texts.join(F.broadcast(drawn), "key").where(F.xxhash64("text") == F.col("hash"))
    return found.dropDuplicates(["hash"]).select("hash", "text", "label")


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> Voters:
    """Learns from the labelled documents; only the term counts of the bounded examples reach the driver."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = character_kinds()
        for batch in batches:
            yield pd.Series([term_counts(t, kinds).tobytes() for t in batch], dtype=object)

    rows = examples(docs, labels, label, key, text).select("hash", F.pandas_udf(count, "binary")("text").alias("counts"), "label").collect()
    rows.sort(key=lambda r: r.hash)
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.float32).reshape(-1, TERMS)
    return Voters.learn(counts, np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, voters: Voters, text: str = "text") -> DataFrame:
    """``docs`` with the column ``score``: from 0 to 1, the higher the likelier the text is good.

    Whole texts are scored, and nothing else of a row. Texts under three
    characters, null ones included, resemble no example and get the mean label
    of all; without any examples every score is 0.5. A column that is already
    called score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = character_kinds()
        for batch in batches:
            found = [np.empty(0)]
            for group in by_bytes(batch):
                for at in range(0, len(group), BLOCK):
                    found.append(shared.value.score(np.array([term_counts(t, kinds) for t in group[at : at + BLOCK]])))
            yield pd.Series(np.concatenate(found))

    return docs.withColumn("score", F.pandas_udf(score, "double")(whole_text(text)))
