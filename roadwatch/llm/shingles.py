"""Word shingles of whole texts as 64-bit hashes, computed inside Python workers."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """The XXH64 of every run of ``size`` words, joined by spaces, repeats included.

    Fewer words than ``size`` make one shingle; no words make none. Words end
    at the ASCII white space, which is what ``bytes.split`` splits at.
    """
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    return np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs], np.uint64)
