"""How the tokens of two tokenizers correspond, over whole documents.

Side A is a byte-level BPE vocabulary given as ranks, side B a SentencePiece model; both spell a space and the text. In every batch
each token start finds the other side's covering token (``merge_asof``, keyed by document). Both directions together
are all overlaps. Where two overlapping tokens end at the same byte, both sides can be cut: the tokens between two
cuts form a group, and every A token of a group is linked with every B token of it.

How many documents link a pair of ids is counted over all documents and brought back to each of them. Documents
travel in blocks that name each of their pairs once, so a pair that nearly all documents hold is one row per block.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.byte_tokens import byte_tokenizer, vocabulary_path
from blotter.llm.sentence_pieces import SPACE, model_path, words_of
from blotter.llm.staging import staged
from blotter.llm.word_cache import WordCache, text_batches

RANKS = "byte_bpe_50k.tiktoken"
# How byte-level BPE vocabularies divide a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BITS = 20  # ids of either side are below 2**20
BLOCK_CHARACTERS = 16_000_000
BATCH_CHARACTERS = 2_000_000
BLOCKS_PER_TASK = 2**24

ALIGNED_SCHEMA = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                  "places binary, times binary, pairs array<long>, holders array<int>")
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
               "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}


def _table(schema: str, columns: list) -> pa.RecordBatch:
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, ARROW_TYPES[kind]) for column, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


class TokenPair:
    """Both tokenizers of one worker: ids of whole texts, and how many bytes the ids stand for."""

    def __init__(self, ranks: str, model: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(ranks, "rb") as lines:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_side = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        pieces = SentencePieceProcessor(model_file=model)
        space = [pieces.piece_to_id(SPACE)]  # an empty word is the space before it, which the library leaves out
        self.words = WordCache(lambda words: [array("I", ids or space).tobytes() for ids in pieces.encode(words, num_threads=1)])
        self.widths = (np.array([len(token) for token in sorted(tokens, key=tokens.get)]),
                       np.array([1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace(SPACE, " ").encode())
                                 for i in range(pieces.vocab_size())]))
        sizes = [len(widths) for widths in self.widths]
        self.pieces_from = 2 * sizes[0]
        # An id as written inside its side of a group, and as the last one of it.
        self.written = [f"{i}{end}".encode() for size, last in zip(sizes, "|;") for end in ("," + last) for i in range(size)]

    def _encode_bytes(self, text: str) -> np.ndarray:
        try:
            return self.bytes_side.encode_to_numpy(text, allowed_special=set(), disallowed_special=())
        except ValueError:  # white space so long that it exceeds the stack of the regular expression
            ids = byte_tokenizer(vocabulary_path()).tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, np.uint32)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """A's ids of a space and the text, and B's of the text, which adds the space itself."""
        return ([self._encode_bytes(" " + text) for text in texts],
                [np.frombuffer(b"".join(ids), np.uint32) for ids in self.words.values([words_of(text) for text in texts])])


@lru_cache(maxsize=2)
def token_pair(ranks: str, model: str) -> TokenPair:
    return TokenPair(ranks, model)


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, the place of the other side's token that covers its start."""
    return pd.merge_asof(tokens[["document", "start"]], others[["document", "start", "token"]],
                         on="start", by="document")["token"].to_numpy()


def closes_group(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of either side end where one of the other side does.

    Both tables hold ``document, start, end, token`` in order; ``token`` counts from 0. Tokens with equal ends
    overlap, so the covering tokens of both directions show them all.
    """
    closed = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for own, (tokens, others) in enumerate(((a, b), (b, a))):
        over = covering(tokens, others)
        equal = tokens["end"].to_numpy() == others["end"].to_numpy()[over]
        closed[own][equal] = True
        closed[1 - own][over[equal]] = True
    return closed


def _side(ids: list[np.ndarray], widths: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """All ids in a row, and the spans of their bytes with the documents laid end to end."""
    flat = np.concatenate(ids).astype(np.int64)
    ends = np.cumsum(widths[flat])
    return flat, pd.DataFrame({"document": np.repeat(np.arange(len(ids)), [len(x) for x in ids]),
                               "start": ends - widths[flat], "end": ends, "token": np.arange(len(flat))}, copy=False)


def _counted(group: np.ndarray, ids: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(group, id, times)`` in order of groups. In groups with ``several`` tokens on both sides equal ids are one row."""
    many = several[group]
    keys, times = np.unique(group[many] << ID_BITS | ids[many], return_counts=True)
    groups = np.concatenate([group[~many], keys >> ID_BITS])
    order = np.argsort(groups, kind="stable")
    return (groups[order], np.concatenate([ids[~many], keys & (1 << ID_BITS) - 1])[order],
            np.concatenate([np.ones(np.count_nonzero(~many), np.int64), times])[order])


class Alignment:
    """Groups and links of a batch of documents, all of which have tokens that spell the same text on both sides."""

    def __init__(self, pair: TokenPair, a_ids: list[np.ndarray], b_ids: list[np.ndarray]):
        count = len(a_ids)
        (a, a_spans), (b, b_spans) = (_side(ids, widths) for ids, widths in zip((a_ids, b_ids), pair.widths))
        a_closes, b_closes = closes_group(a_spans, b_spans)
        a_group, b_group = (np.cumsum(closes) - closes for closes in (a_closes, b_closes))
        documents = a_spans["document"].to_numpy()
        of_group = documents[a_closes]
        sizes = np.bincount(a_group), np.bincount(b_group)
        self.n_groups = np.bincount(of_group, minlength=count)
        self.n_links = np.zeros(count, np.int64)
        np.add.at(self.n_links, of_group, sizes[0] * sizes[1])

        # A group's A ids come before its B ids.
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.append(0, np.cumsum(sizes[1]))[a_group]] = a + a_closes * len(pair.widths[0])
        codes[np.arange(len(b)) + np.cumsum(sizes[0])[b_group]] = pair.pieces_from + b + b_closes * len(pair.widths[1])
        written, ends = pair.written, np.cumsum([len(x) + len(y) for x, y in zip(a_ids, b_ids)])
        self.digests = [hashlib.sha256(b"".join([written[i] for i in part.tolist()])[:-1]).hexdigest()
                        for part in np.split(codes, ends[:-1])]

        several = (sizes[0] > 1) & (sizes[1] > 1)
        (a_group, a, a_times), (b_group, b, b_times) = _counted(a_group, a, several), _counted(b_group, b, several)
        partners = np.bincount(b_group)[a_group]
        first = np.searchsorted(b_group, a_group)
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) + np.repeat(first - np.cumsum(partners) + partners, partners)
        # One number names a document and a pair of ids, so that a single sort brings equal ones together.
        links = of_group[a_group[left]] << 2 * ID_BITS | a[left] << ID_BITS | b[right]
        order = np.argsort(links)
        links, times = links[order], (a_times[left] * b_times[right])[order]
        new = np.flatnonzero(np.append(True, links[1:] != links[:-1]))
        cuts = np.searchsorted(links[new], np.arange(1, count) << 2 * ID_BITS)
        self.pairs = np.split(links[new] & (1 << 2 * ID_BITS) - 1, cuts)
        self.times = np.split(np.add.reduceat(times, new), cuts)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs: that width, then all first bytes, all second ones, and so on."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + planes.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :data[0]] = planes.T
    return numbers.view("<i8").ravel()


def _aligning(ranks: str, model: str, block_characters: int):
    def block_rows(block: int, documents: list[tuple]) -> Iterator[pa.RecordBatch]:
        held = [pairs for *_, pairs, _ in documents]
        pairs, holders = np.unique(np.concatenate(held), return_counts=True)
        rows = [(block, *columns, packed(np.diff(np.searchsorted(pairs, own), prepend=0)), packed(times), None, None)
                for *columns, own, times in documents]
        yield _table(ALIGNED_SCHEMA, list(zip(*rows)))
        yield _table(ALIGNED_SCHEMA, [[block], *[[None]] * 8, [pairs], [holders]])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, nothing = token_pair(ranks, model), np.empty(0, np.int64)
        block, held, documents = TaskContext.get().partitionId() * BLOCKS_PER_TASK, 0, []
        for batch, texts in text_batches(batches, characters=BATCH_CHARACTERS):
            a_ids, b_ids = pair.encode(texts)
            # Pieces write some characters as a space; such a text is not spelled again.
            spelled = [i for i, (text, a, b) in enumerate(zip(texts, a_ids, b_ids))
                       if text and pair.widths[0][a].sum() == pair.widths[1][b].sum()]
            rows = [[doc_id, 0, 0, 0, 0, "", nothing, nothing] for doc_id in batch.column("doc_id").to_pylist()]
            if spelled:
                found = Alignment(pair, [a_ids[i] for i in spelled], [b_ids[i] for i in spelled])
                for place, i in enumerate(spelled):
                    rows[i][1:] = (len(a_ids[i]), len(b_ids[i]), int(found.n_groups[place]), int(found.n_links[place]),
                                   found.digests[place], found.pairs[place], found.times[place])
            documents += rows
            held += sum(map(len, texts))
            if held > block_characters:
                yield from block_rows(block, documents)
                block, held, documents = block + 1, 0, []
        if documents:
            yield from block_rows(block, documents)

    return align


def _summing(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of every document's links, within one block."""
    count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), bool)
    places = counts.column("place").to_numpy()
    count[places], best[places] = counts.column("count").to_numpy(), counts.column("best").to_numpy()
    sums = []
    for own, times in zip(documents.column("places"), documents.column("times")):
        own, times = np.cumsum(unpacked(own.as_py())), unpacked(times.as_py())
        sums.append((int(times[best[own]].sum()), int((times * count[own]).sum())))
    n_best, count_sum = zip(*sums)
    return pa.table({**{name: documents.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
                     "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64()),
                     "groups_sha256": documents.column("groups_sha256")})


def aligned_documents(documents: DataFrame, ranks: str | None = None, model: str | None = None,
                      block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Groups of tokens that match, packed in blocks; see ``pair_counts`` and ``align_tokens`` for what they hold."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    align = _aligning(ranks or vocabulary_path(RANKS), model or model_path(), block_characters)
    return staged(texts.mapInArrow(align, ALIGNED_SCHEMA), "aligned-documents")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``block, place, a_id, count``: in how many documents of the corpus a pair of a block is linked."""
    held = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "holders"))).select(
        "block", F.col("pos").alias("place"), "col.pairs", "col.holders")
    return held.select("block", "place", F.shiftright("pairs", ID_BITS).alias("a_id"),
                       F.sum("holders").over(Window.partitionBy("pairs")).alias("count"))


def align_tokens(documents: DataFrame, ranks: str | None = None, model: str | None = None,
                 block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """How two tokenizers divide each document, and how usual its links are among all documents.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. A pair's count is the number of
    documents that link it. ``count_sum`` adds up the counts of a document's links, ``n_best`` is how many of them have
    the highest count of their A id. ``groups_sha256`` is over ``a1,a2|b1;a3|b2,b3``: decimal ids, group by group.

    Takes ``doc_id`` and ``text``. Special tokens in a text are plain text. NULL and empty texts and those that a side
    doesn't spell again byte by byte have no tokens: zeros, and no digest. Repeated rows count and come back repeated.
    An empty table gives an empty result.
    """
    aligned = aligned_documents(documents, ranks, model, block_characters)
    counts = staged(pair_counts(aligned), "pair-counts")
    # One row per id of the vocabulary.
    highest = counts.groupBy("a_id").agg(F.max("count").alias("highest"))
    replies = counts.join(F.broadcast(highest), "a_id").select(
        "block", "place", "count", (F.col("count") == F.col("highest")).alias("best"))
    return aligned.where("pairs is null").drop("pairs", "holders").groupBy("block").cogroup(
        replies.groupBy("block")).applyInArrow(_summing, RESULT_SCHEMA)
