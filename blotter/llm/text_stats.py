"""Counts over one whole text that the quality operators share.

Words are maximal runs of characters other than space and U+0009 to U+000D,
which is how ``bytes.split()`` divides UTF-8 text, so all work is on bytes.
"""

from __future__ import annotations

from operator import eq

import numpy as np

WINDOW = 8
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SYMBOLS = b"#*$%&|<>"
# Bytes that do not start a character inside a word: deleting them leaves one byte per word character.
NOT_WORD_STARTS = WHITE_SPACE + bytes(range(0x80, 0xC0))

# Odd 64-bit multipliers by the width of the windows they join.
FACTORS = {2**i: (0x9E3779B97F4A7C15 * (2 * i + 1)) % 2**64 for i in range(6)}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a ``window``-word sequence that the text holds at least twice.

    Windows are compared by 64-bit hashes of their words in order. ``window``
    must be a power of two: hashes of neighbouring windows are combined pairwise.
    """
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    width = 1
    while width < window:
        codes = codes[:-width] * np.uint64(FACTORS[width]) + (codes[width:] ^ (codes[width:] >> np.uint64(29)))
        width *= 2
    ordered = np.sort(codes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(codes, twice)
    edges = np.zeros(len(words) + 1, np.int32)
    edges[:starts] += found
    edges[window:] -= found
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def stuttered_words(text: bytes | None) -> int:
    """How many words equal the word before them."""
    words = (text or b"").split()
    return sum(map(eq, words, words[1:]))


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """(words, word characters, symbols, repeated lines, repeated words) of a text; all 0 for None.

    A repeated line holds a word and equals an earlier line exactly.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.translate(None, NOT_WORD_STARTS)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))
