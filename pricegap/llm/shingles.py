"""Word shingles of whole texts, as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z lower-cased.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    # Without an argument bytes.split() splits on the six ASCII white-space characters.
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    run = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        run = (run ^ hashes[i:i + len(run)]) * ODD
        run ^= run >> np.uint64(29)
    return np.unique(mix(run))
