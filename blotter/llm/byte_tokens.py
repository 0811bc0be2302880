"""Whole texts to ids of a byte-level BPE vocabulary, by the tokenizers library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.word_cache import WordCache

VOCABULARY = "byte_bpe_50k.json"
CHAIN = 200  # words encoded as one text

SPACE = "\u0120"  # how the vocabulary spells a space
MARKS = frozenset(".,;:!?")
LETTERS = MARKS.union(ascii_letters, " ", SPACE)


def vocabulary_path(name: str = VOCABULARY) -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _spaced_singly(text: str) -> bool:
    """Whether all white space is single and between two other characters."""
    return len(" ".join(text.split())) == len(text)


def divided(text: str) -> list:
    """Parts whose tokens don't depend on each other.

    A string follows a space, unless it begins with a line feed; a 1-tuple holds all of its part.

    Byte-level pre-tokenization always starts a token at a single white space between two other characters.
    Around longer white space it looks ahead, so such parts stay together.
    """
    first, *rest = text.split(" ")
    parts: list = [(first,)]
    last = first
    for part in rest:
        if last and part and not last[-1].isspace() and not part[0].isspace():
            parts.append(part)
        elif len(parts) == 1:
            parts[0] = (f"{parts[0][0]} {part}",)
        else:
            parts[-1] = f"{parts[-1]} {part}"
        last = part
    return parts


class ByteTokenizer:
    """Ids of texts as little-endian 32-bit numbers.

    The names of special tokens in a text are ordinary text, or the tokens themselves with ``special``.
    """

    def __init__(self, path: str, special: bool = False):
        # One task per core already: the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.lengths = self.byte_lengths()
        self.begins_word = np.zeros(len(self.lengths), bool)
        self.begins_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        # The same merges for words already spelled as the vocabulary spells them, which spares them the general division.
        self.spelled = Tokenizer.from_file(path)
        self.spelled.pre_tokenizer = CharDelimiterSplit(" ")
        self.letters_are_text = not any(set(token.content) <= LETTERS for token in self.tokenizer.get_added_tokens_decoder().values())
        self.cache = WordCache(self._encode)

    def _encode(self, words: list) -> list[bytes]:
        """Ids of each part. Parts are encoded many at a time, which costs less than one by one, and cut apart by length."""
        results, plain, marked, chained, alone = [b""] * len(words), [], [], [], []
        for i, word in enumerate(words):
            if isinstance(word, tuple):
                alone.append((i, word[0]))
            elif self.letters_are_text and word.isascii() and word.isalpha():
                plain.append(i)
            elif self.letters_are_text and word.isascii() and word[-1:] in MARKS and word[:-1].isalpha():
                marked.append(i)
            else:
                text = word if word[:1] == "\n" else " " + word
                # Only one white space and a word can follow any other word without a change to its tokens.
                if text[1:2].isspace() or text[-1].isspace():
                    alone.append((i, text))
                else:
                    chained.append((i, text))
        for (i, _), found in zip(alone, self.tokenizer.encode_batch_fast([text for _, text in alone], add_special_tokens=False)):
            results[i] = array("I", found.ids).tobytes()
        for start in range(0, len(chained), CHAIN):
            places, texts = zip(*chained[start:start + CHAIN])
            ids = self._ids(self.tokenizer, "".join(texts))
            ends = np.cumsum([len(text.encode()) for text in texts])
            self._cut(ids, np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="right"), places, results)
        for places, spell in (plain, str), (marked, lambda word: f"{word[:-1]} {word[-1]}"):
            for start in range(0, len(places), CHAIN):
                part = places[start:start + CHAIN]
                ids = self._ids(self.spelled, SPACE + f" {SPACE}".join([spell(words[i]) for i in part]))
                # A word begins with the only space in it.
                self._cut(ids, np.append(np.flatnonzero(self.begins_word[ids])[1:], len(ids)), part, results)
        return results

    @staticmethod
    def _ids(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    @staticmethod
    def _cut(ids: np.ndarray, ends: np.ndarray, places: Sequence[int], results: list[bytes]) -> None:
        """Deal the ids of a chain, which end at ``ends``, to the places of its words."""
        data, cuts = ids.tobytes(), (4 * ends).tolist()
        for i, start, end in zip(places, [0, *cuts], cuts):
            results[i] = data[start:end]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        even, uneven = [], []
        for i, text in enumerate(texts):
            (even if _spaced_singly(text) else uneven).append(i)
        results = dict(zip(even, self._encode_even([texts[i] for i in even])))
        results.update(zip(uneven, map(b"".join, self.cache.values([divided(texts[i]) for i in uneven]))))
        return (results[i] for i in range(len(texts)))

    def _encode_even(self, texts: list[str]) -> list[bytes]:
        """Ids of texts whose white space is single. Arrow numbers their words, so each distinct one is looked up once."""
        parted = [text.replace("\n", " \n").partition(" ") for text in texts]
        split = pc.split_pattern(pa.array([rest or None for _, _, rest in parted], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = self.cache.distinct_values(distinct)
        (firsts,) = self.cache.values([[(first,) for first, _, _ in parted]])
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
        starts, places = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        lengths = sizes[places]
        ends = np.append(0, np.cumsum(lengths))
        ids = np.frombuffer(b"".join(values), np.uint32)
        data = ids[np.repeat(starts[places] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[np.cumsum(pc.list_value_length(split).fill_null(0).to_numpy())]).tolist()
        return [first + data[start:end] for first, start, end in zip(firsts, [0, *cuts], cuts)]

    def byte_lengths(self) -> np.ndarray:
        """UTF-8 bytes that each id stands for: the vocabulary writes one character per byte."""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            lengths[i] = len(token)
        return lengths


@lru_cache(maxsize=2)
def byte_tokenizer(path: str, special: bool = False) -> ByteTokenizer:
    """The worker's tokenizer for a vocabulary file, kept between tasks."""
    return ByteTokenizer(path, special)
