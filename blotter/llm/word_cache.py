"""Encode each distinct word of a text collection once per worker.

Subword tokenizers divide text at spaces before they merge characters, so a word's tokens don't depend on
its neighbours. Most words of a collection are repeats; a worker keeps what it has encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from itertools import islice

import pyarrow as pa

MOST_WORDS = 600_000
BATCH_CHARACTERS = 4_000_000


class WordCache:
    """Values of words by a function over lists of new words, at most about ``limit`` of them.

    When full, it keeps the words it met first: frequent words turn up early.
    """

    def __init__(self, encode: Callable[[list], list], limit: int = MOST_WORDS):
        self.encode, self.limit, self.known = encode, limit, {}

    def values(self, texts: list[list[Hashable]]) -> Iterator[list]:
        """The values of each text's words in order."""
        known = self.known
        new = set().union(*texts).difference(known)
        if new and self._make_room(len(new)):
            new = set().union(*texts).difference(known)
        if new:
            known.update(zip(new, self.encode(list(new))))
        get = known.__getitem__
        return (list(map(get, words)) for words in texts)

    def distinct_values(self, words: list[Hashable]) -> list:
        """The values of words of which no two are equal, in order."""
        values = list(map(self.known.get, words))
        places = [i for i, value in enumerate(values) if value is None]
        if places:
            new = [words[i] for i in places]
            self._make_room(len(new))
            encoded = self.encode(new)
            self.known.update(zip(new, encoded))
            for i, value in zip(places, encoded):
                values[i] = value
        return values

    def _make_room(self, new: int) -> bool:
        """Forget later words if ``new`` more would be too many; whether that was so."""
        if len(self.known) + new <= self.limit:
            return False
        kept = dict(islice(self.known.items(), self.limit // 2))
        self.known.clear()
        self.known.update(kept)
        return True


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                 characters: int = BATCH_CHARACTERS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with at most about ``characters`` of text each; NULL reads as empty."""
    for batch in batches:
        start, held, texts = 0, 0, []
        for i, value in enumerate(batch.column(column)):
            texts.append(value.as_py() or "")
            held += len(texts[-1])
            if held > characters:
                yield batch.slice(start, len(texts)), texts
                start, held, texts = i + 1, 0, []
        if texts:
            yield batch.slice(start), texts
