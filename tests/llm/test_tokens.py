"""Token counts, BPE ids and packed files against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from roadwatch.llm import bpe, packed_ids


def test_lexicon_finds_its_words_and_no_others():
    entries = {"a": [1], "at": [2, 3], "bat": [4], "cat": [5, 6], "cats": []}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(entries, entries.values()))
    places = lexicon.find([w.encode() for w in [*entries, "", "b", "catsx", "x"]]).tolist()
    assert [np.frombuffer(lexicon.tokens(p), "<u4").tolist() for p in places[:5]] == list(entries.values())
    assert places[5:] == [-1] * 4
    assert bpe.Lexicon(bpe.compile_lexicon([], [])).find([b"a"]).tolist() == [-1]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype("<u4")
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (packed_ids.unpack(packed, bits, 333, 41) == ids[333:374]).all()


def test_plain_words_are_those_of_the_pattern():
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice(["a", "é", "bc", " ", "\n", ",", ".", ". ", ", ", "7", "'s", "!"][: rng.choice([8, 12])]) for _ in range(rng.randrange(12)))
        assert bpe.plain_words(text) == bpe.WORD.findall(text)
