"""The neighbours' votes against a plain version, on held-out texts, and on odd rows."""

import os
import random

import numpy as np

from roadwatch.llm import quality_neighbours as neighbours


def test_votes_match_a_plain_version():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 5, (60, neighbours.TERMS)).astype(np.float32)
    labels = rng.integers(0, 2, 60).astype(float)
    voters = neighbours.Voters.learn(counts, labels)
    new = np.concatenate([counts[:5], rng.integers(0, 5, (20, neighbours.TERMS)).astype(np.float32)])
    for vector, score in zip(voters.latent(new).astype(float), voters.score(new)):
        alike = [max(0.0, float(vector @ v)) for v in voters.vectors.astype(float)]
        nearest = sorted(range(60), key=lambda i: -alike[i])[: neighbours.NEIGHBOURS]
        weights = {i: alike[i] ** neighbours.SHARPNESS for i in nearest}
        assert abs(score - sum(w * labels[i] for i, w in weights.items()) / sum(weights.values())) < 1e-3


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "The Cat 12, ünd!" * 50
    whole = neighbours.term_counts(text, neighbours.character_kinds())
    monkeypatch.setattr(neighbours, "PIECE", 7)
    assert (neighbours.term_counts(text, neighbours.character_kinds()) == whole).all() and whole.sum() == len(text) - 2


def test_held_out_accuracy_on_labelled_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    voters = neighbours.learn_quality(docs, labels.where("doc_id % 4 != 1"))
    judged = neighbours.score_quality(docs, voters).join(labels, "doc_id").where("doc_id % 4 = 1").collect()
    assert sum((r.score >= 0.7) == r.quality for r in judged) >= 0.95 * len(judged)
