"""The best documents for each item of a query set, ranked by the words they share.

Most documents use few of the words that the items hold. Restricted to those words, many documents become equal bags:
the same counts of the same words, and the same weight ``m`` of the document's length. Grouping compares whole bags,
so each distinct bag is scored once, by adding the weights of its words to every item that holds them. Only the best
bags are then expanded into their documents, in ascending order of ``doc_id``.

Items are searched in blocks of bounded text, so what every task holds of them has a fixed limit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from blotter.llm.staging import staged

TOP = 20
BLOCK_CHARACTERS = 4_000_000
# Cells of (bag, item) or of (bag, word, item) that a task scores at once.
CELLS = 4_000_000
LONGEST_SCALE = 10**9

# Terms are runs of letters, digits and anything beyond ASCII.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TERM_BYTES = bytes(0x20 if byte in SEPARATORS else byte + 32 if 0x41 <= byte <= 0x5A else byte for byte in range(256))

BAG_SCHEMA = "doc_id long, n long, terms array<int>, counts array<int>"
SCORED_SCHEMA = "item int, bag long, score long"

BEST_DOCUMENTS_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM counts, totals GROUP BY term, docs
),
item_terms AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words)))) AS BIGINT) AS score
  FROM item_terms JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


class ItemBlock:
    """Items as an inverted index: the vocabulary, and for each of its terms the items that hold it."""

    def __init__(self, texts: list[bytes | None]):
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        found = [(number(term, len(self.vocabulary)), item, times)
                 for item, text in enumerate(texts) for term, times in Counter(terms_of(text)).items()]
        terms, self.items, self.times = np.array(sorted(found), np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(terms, np.arange(len(self.vocabulary) + 1))
        self.count = len(texts)


def _bagging(vocabulary: dict[bytes, int]):
    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                known = np.fromiter((vocabulary[word] for word in words if word in vocabulary), np.int32)
                found, times = np.unique(known, return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(times.astype(np.int32))
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, lists), pa.array(counts, lists)],
                names=["doc_id", "n", "terms", "counts"])

    return bag


class _Best:
    """The ``top`` bags per item by descending score, then by ascending bag."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.item, self.bag, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, bags: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        item, bag, score = (np.concatenate(pair) for pair in (
            (self.item, item), (self.bag, bags[row]), (self.score, scores[row, item])))
        order = np.lexsort((bag, -score, item))
        item, bag, score = item[order], bag[order], score[order]
        first = np.searchsorted(item, np.arange(len(self.least) + 1))
        kept = np.arange(len(item)) - first[item] < self.top
        full = np.flatnonzero(np.diff(first) >= self.top)
        self.least[full] = score[first[full] + self.top - 1]
        self.item, self.bag, self.score = item[kept], bag[kept], score[kept]


def _scoring(block: ItemBlock, weights: np.ndarray, top: int):
    holders = np.diff(block.starts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(block.count, top)
        for batch in batches:
            bags, m = (batch.column(name).to_numpy() for name in ("bag", "m"))
            lengths = batch.column("terms").value_lengths().to_numpy()
            terms, tf = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            values = weights[terms] * ((LONGEST_SCALE * tf) // (1000 * tf + 12 * np.repeat(m, lengths)))
            ends = np.cumsum(lengths)
            work = np.cumsum(np.add.reduceat(holders[terms], ends - lengths) + block.count)
            start = 0
            while start < len(bags):
                done = work[start - 1] if start else 0
                stop = max(int(np.searchsorted(work, done + CELLS, side="right")), start + 1)
                part = slice(ends[start] - lengths[start], ends[stop - 1])
                each = holders[terms[part]]
                row = np.repeat(np.repeat(np.arange(stop - start), lengths[start:stop]), each)
                at = np.arange(len(row)) + np.repeat(block.starts[terms[part]] - np.cumsum(each) + each, each)
                scores = np.zeros((stop - start) * block.count, np.int64)
                np.add.at(scores, row * block.count + block.items[at], np.repeat(values[part], each) * block.times[at])
                best.add(bags[start:stop], scores.reshape(-1, block.count))
                start = stop
        yield pa.RecordBatch.from_arrays([pa.array(best.item, pa.int32()), pa.array(best.bag), pa.array(best.score)],
                                         names=["item", "bag", "score"])

    return score


def _first(frame: DataFrame, group: str, order: list, top: int) -> DataFrame:
    """The ``top`` rows of each group, numbered in ``rank``. Tasks drop what can't be among them before the shuffle."""
    return frame.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= top)


def _search_block(texts: DataFrame, items: list[Row], top: int) -> DataFrame | None:
    """``item_id, rank, doc_id, score`` for one block of items; None if no document shares a term with them."""
    spark = texts.sparkSession
    block = ItemBlock([item["text"] for item in items])
    bags = staged(texts.mapInArrow(_bagging(block.vocabulary), BAG_SCHEMA).where("n > 0"), "term-bags")
    documents, words = bags.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(block.vocabulary), np.int64)
    # One row per term of the block's vocabulary.
    for term, holders in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    if not documents or not weights.any():
        return None
    bags = bags.where(F.size("terms") > 0).select(
        "doc_id", F.expr(f"75 + (25 * n * {documents}L) div {words}L").alias("m"), "terms", "counts")
    # Grouping hashes the bags and compares those with equal hashes.
    distinct = bags.groupBy("m", "terms", "counts").agg(F.min("doc_id").alias("bag"))
    best = staged(_first(distinct.mapInArrow(_scoring(block, weights, top), SCORED_SCHEMA),
                         "item", [F.desc("score"), "bag"], top).drop("rank"), "best-bags")
    # At most ``top`` bags per item of the block, which every task may get.
    chosen = bags.join(F.broadcast(best.select("bag").distinct()), F.col("doc_id") == F.col("bag")).select(
        "bag", "m", "terms", "counts").distinct()
    members = _first(bags.join(F.broadcast(chosen), ["m", "terms", "counts"]).select("bag", "doc_id"), "bag", ["doc_id"], top)
    names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], "item int, item_id long")
    ranked = _first(best.join(members.drop("rank"), "bag"), "item", [F.desc("score"), "doc_id"], top)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, top: int = TOP, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Each item's ``top`` documents with a score above 0: ``item_id, rank, doc_id, score``.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the items. A document scores for every
    term it shares with the item, more for rare terms, for frequent use and for short documents. Equal scores rank by
    ascending ``doc_id``. Texts that are NULL or hold no term match nothing and don't count as documents. Documents
    without a ``doc_id`` are left out; repeated rows are ranked each. Items may repeat or lack an ``item_id``: each
    row has its own ranks. Empty tables give an empty result.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_characters)
    found = (_search_block(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect(), top)
             for block in range(blocks))
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, (frame for frame in found if frame is not None), empty)
