"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

Words (a space and what follows it) merge independently, so each distinct word is encoded once per worker.
All new words of a batch lie in one flat array of symbols. Every round finds, per word, the best-ranked
neighbouring pair, the leftmost of equals, merges that pair in all words at once and closes the gaps; words
without a pair left drop out. One merge per word and round keeps the library's order of merges exactly.
Characters outside the vocabulary become their UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.word_cache import WordCache, text_batches

MODEL = "piece_bpe_32k.model"
ID_WORDS = 300_000
SPACE = "▁"  # how pieces write a space
# Longer words would need as many rounds over few symbols; they are merged one by one with a heap.
LONG_WORD = 100
NO_PAIR = 2**31 - 1
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def model_path(name: str = MODEL) -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceCodec:
    """Encodes and decodes with the pieces, scores and special ids of a SentencePiece BPE model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = {pieces[i]: i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.end_id = model.eos_id()
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.written = [str(i).encode() for i in range(size)]
        self.spelled = [b""] * size
        for piece, i in plain.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([byte])

        self.characters = np.full(0x110000, -1, np.int32)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        ranks = dict(zip(plain, np.unique([-model.get_score(i) for i in plain.values()], return_inverse=True)[1].tolist()))
        pairs = {(plain[piece[:cut]], plain[piece[cut:]]): (ranks[piece], i) for piece, i in plain.items()
                 for cut in range(1, len(piece)) if piece[:cut] in plain and piece[cut:] in plain}
        self.size, self.pairs = size, pairs
        keys = np.array([left * size + right for left, right in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([rank for rank, _ in pairs.values()], np.int64)[order]
        self.pair_pieces = np.array([piece for _, piece in pairs.values()], np.int64)[order]
        self.cache = WordCache(self._encode_words)
        # Bare ids take a fraction of the memory, and fewer words are held too.
        self.id_cache = WordCache(lambda words: [np.array(ids, np.int32).tobytes() for ids in self.word_ids(words)], ID_WORDS)

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; ``NO_PAIR`` if the vocabulary lacks it."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[at], NO_PAIR), self.pair_pieces[at]

    def merge_rounds(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words to the end; ``words`` numbers each symbol's word, ascending. Returns both, compacted."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), NO_PAIR, np.int64)
        merged = np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(words[1:] == words[:-1])
        ranks[inner], merged[inner] = self._find(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            best = np.minimum.reduceat(ranks * len(symbols) + np.arange(len(symbols)), starts)
            open_words = best < NO_PAIR * len(symbols)
            if not open_words.all():
                stays = np.repeat(open_words, np.diff(np.append(starts, len(symbols))))
                done.append((symbols[~stays], words[~stays]))
                symbols, words, ranks, merged = symbols[stays], words[stays], ranks[stays], merged[stays]
                best = best[open_words] % len(stays) - np.cumsum(~stays)[best[open_words] % len(stays)]
            else:
                best %= len(symbols)
            if not len(symbols):
                break
            symbols[best] = merged[best]
            keep = np.ones(len(symbols), bool)
            keep[best + 1] = False
            at = best - np.arange(len(best))  # one symbol went per word before this one
            symbols, words, ranks, merged = symbols[keep], words[keep], ranks[keep], merged[keep]
            for left in (at[at > 0] - 1, at):
                inside = left + 1 < len(symbols)
                inside[inside] = words[left[inside]] == words[left[inside] + 1]
                ranks[left[~inside]] = NO_PAIR
                left = left[inside]
                ranks[left], merged[left] = self._find(symbols[left], symbols[left + 1])
        symbols, words = (np.concatenate(part) for part in zip(*done)) if done else (symbols, words)
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, from a heap of pairs."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        heap = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0 and (found := self.pairs.get((symbols[left], symbols[after[left]]))):
                heapq.heappush(heap, (found[0], left, symbols[left], symbols[after[left]], found[1]))

        gone = [False] * len(symbols)
        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, left, first, second, piece = heapq.heappop(heap)
            right = after[left]
            if gone[left] or right < 0 or symbols[left] != first or symbols[right] != second:
                continue
            symbols[left], gone[right], after[left] = piece, True, after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [symbol for symbol, away in zip(symbols, gone) if not away]

    def word_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; a word is written without the space that begins it."""
        texts = [SPACE + word.replace(" ", SPACE) for word in words]
        results: list[list[int]] = [[]] * len(words)
        short = [i for i, text in enumerate(texts) if len(text) <= LONG_WORD]
        for i, text in enumerate(texts):
            if len(text) > LONG_WORD:
                results[i] = self._with_bytes(self.merge_long(self._symbols(text).tolist()))
        if short:
            symbols = self._symbols("".join([texts[i] for i in short]))
            numbers = np.repeat(np.arange(len(short)), [len(texts[i]) for i in short])
            symbols, numbers = self.merge_rounds(symbols, numbers)
            cuts = np.append(np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])), len(symbols)).tolist()
            unknown = np.logical_or.reduceat(symbols < 0, cuts[:-1]).tolist()
            symbols = symbols.tolist()
            for i, start, end, raw in zip(short, cuts, cuts[1:], unknown):
                results[i] = self._with_bytes(symbols[start:end]) if raw else symbols[start:end]
        return results

    def _symbols(self, text: str) -> np.ndarray:
        """Ids of single characters; -1 less the code point for characters outside the vocabulary."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        found = self.characters[points].astype(np.int64)
        return np.where(found < 0, -1 - points, found)

    def _with_bytes(self, symbols: list[int]) -> list[int]:
        ids: list[int] = []
        for symbol in symbols:
            ids.extend([symbol] if symbol >= 0 else [self.byte_ids[byte] for byte in chr(-1 - symbol).encode()])
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """UTF-8 text of ids; the space that encoding puts first is taken off, control ids say nothing."""
        return b"".join([self.spelled[i] for i in ids])[1:].decode("utf-8", "replace").encode()

    def _encode_words(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        """Per word, its ids in decimal and the text they decode to."""
        written, spelled = self.written, self.spelled
        return [(b" ".join([written[i] for i in ids]), b"".join([spelled[i] for i in ids])) for ids in self.word_ids(words)]

    def encoded(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Per text, its ids in decimal, joined by spaces and without an end id, and the text decoded from them."""
        for values in self.cache.values([words_of(text) for text in texts]):
            yield b" ".join([ids for ids, _ in values]), b"".join([text for _, text in values])[1:]

    def encoded_ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Per text, its ids and the end id."""
        end = np.array([self.end_id], np.int32).tobytes()
        for values in self.id_cache.values([words_of(text) for text in texts]):
            yield np.frombuffer(b"".join([*values, end]), np.int32)


def words_of(text: str) -> list[str]:
    """The text cut before every run of spaces, each word without its first space."""
    if not text:
        return []
    parts = text.replace(SPACE, " ").split(" ")
    if "" not in parts:
        return parts
    words, spaces = [], 0
    for part in parts[:-1]:
        if part:
            words.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    return [*words, " " * spaces + parts[-1]]


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The worker's codec for a model file, kept between tasks."""
    return PieceCodec(path)


def _digesting(path: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        end = codec.written[codec.end_id]
        for batch, texts in text_batches(batches):
            rows = []
            for ids, text in codec.encoded(texts):
                ids = ids + b" " + end if ids else end
                rows.append((ids.count(b" ") + 1, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))
            counts, ids_digests, text_digests = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def piece_digests(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Encode every whole text with an end id, decode it again, and return counts and digests of both.

    ``n_tokens`` counts the end id; ``ids_sha256`` is over the decimal ids joined by spaces, ``decoded_sha256``
    over the decoded text in UTF-8. Takes ``doc_id`` and ``text``. Empty and NULL texts have the end id alone and
    decode to nothing. Repeated rows come back repeated. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_digesting(model or model_path()), SCHEMA)


def encoded_documents(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` with an end id, for training files."""
    path = model or model_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([*codec.encoded_ids(texts)], pa.list_(pa.int32()))],
                                             names=["doc_id", "ids"])
        codec.id_cache.known.clear()  # workers live on, and what they remember would take memory from later jobs

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")
