"""Near duplicates, benchmark items and shards against brute-force versions."""

import numpy as np

from roadwatch.llm import sharding, simhash


def classes(codes, distance):
    """The smallest index that links of close codes reach, by repeated comparison of all pairs."""
    first = np.arange(len(codes))
    close = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= distance
    while True:
        new = np.array([first[row].min() for row in close])
        if (new == first).all():
            return first
        first = new


def test_crowded_patterns_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_GROUP", 20)
    rng = np.random.default_rng(5)
    flips = np.uint64(1) << rng.integers(0, 64, (4, 400)).astype(np.uint64)
    codes = np.unique(np.concatenate([np.bitwise_xor.reduce(flips, axis=0), rng.integers(0, 2**63, 50).astype(np.uint64)]))
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    root = {r.node: r.root for r in simhash.connected(simhash.link_codes(table, 3)).collect()}
    want = classes(codes, 3)
    got = [root.get(int(c), int(c)) for c in codes.view(np.int64)]
    assert len({*zip(got, want.tolist())}) == len(set(got)) == len(set(want.tolist()))


def test_large_groups_take_as_few_shards_as_possible(spark):
    texts = ["third"] * 320 + ["most of a shard"] * 50 + ["half a shard"] * 30 + [f"single {i}" for i in range(560)]
    rows = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 16).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(16) for k in range(60)]
    homes = {t: len({r.shard for r in rows if texts[r.doc_id] == t}) for t in ("third", "most of a shard", "half a shard")}
    assert homes == {"third": 6, "most of a shard": 1, "half a shard": 1}
