"""Word shingles of whole texts as sorted arrays of 64-bit codes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(32)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all 64-bit numbers, one to one."""
    codes = (codes ^ (codes >> SHIFT)) * MULTIPLIER
    codes = (codes ^ (codes >> SHIFT)) * MULTIPLIER
    return codes ^ (codes >> SHIFT)


def shingle_codes(text: bytes | None, words: int) -> np.ndarray:
    """Distinct ``words``-word shingles of a text with A-Z lower-cased, ascending by code.

    A shorter text is one shingle; a text without words has none. Words end at spaces and
    U+0009 to U+000D.
    """
    found = text.lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    words = min(words, len(found))
    size = len(codes) - words + 1
    joined = codes[:size]
    for i in range(1, words):
        joined = mixed(joined) + codes[i:i + size]
    # The length goes in, so that a short text never equals a shingle of a longer one.
    return np.unique(mixed(joined + np.uint64(words)))
