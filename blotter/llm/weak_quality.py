"""Quality classifier trained without labels: heuristics vote, a weak-label model weighs them, a scorer learns.

1. Several heuristics vote good, bad or nothing on every document. Their votes overlap and err.
2. Expectation-maximisation estimates how often each heuristic votes what on good and on bad documents. Votes
   are counted per pattern over the whole collection first; there are at most ``3 ** heuristics`` patterns, so the
   model sees every document through a small table.
3. Which class explains a document's votes better is its label, however rare bad documents are. The labels train a linear scorer over hashed features of the text: its three-byte
   sequences and its rounded statistics. Training uses at most ``TRAINING_DOCUMENTS`` documents, half of each class,
   chosen by a hash of their id. The scorer then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import staged
from blotter.llm.text_stats import stuttered_words, text_counts

TRAINING_DOCUMENTS = 4_000
BUCKETS = 2**14
# A document goes if the scorer finds it less likely to be good than this.
LEAST_SCORE = 0.5
EM_ROUNDS = 100
TRAINING_ROUNDS = 300
GOOD, BAD, NOTHING = 1, 0, 2
# Chances of a bad and of a good vote, if cast, on bad documents and on good ones.
EXPECTED = ((0.25, 0.75), (0.001, 0.999))
# How many documents of each class these chances weigh as much as, in a collection of any size.
EXPECTED_WEIGHT = 100


class TextProfile(NamedTuple):
    """Shares and averages over a whole text."""

    words: int
    word_length: float
    symbols: float
    repeated_lines: int
    repeats: float
    capitals: float
    stutters: float


CAPITALS = bytes(range(65, 91))


def profile(text: bytes) -> TextProfile:
    words, characters, symbols, lines, repeats = text_counts(text)
    return TextProfile(words, characters / max(words, 1), symbols / max(characters, 1), lines, repeats / max(words, 1),
                       (len(text) - len(text.translate(None, CAPITALS))) / max(len(text), 1),
                       stuttered_words(text) / max(words, 1))


def _vote(value: float, good_below: float, bad_above: float) -> int:
    return GOOD if value < good_below else BAD if value > bad_above else NOTHING


def votes(text: TextProfile) -> tuple[int, ...]:
    """One vote per heuristic. Few words say little, so very short texts get votes on length and symbols alone."""
    long_enough = text.words >= 20
    return (
        _vote(text.symbols, 0.03, 0.08),
        _vote(text.repeats, 0.3, 0.4) if long_enough else NOTHING,
        _vote(text.repeated_lines, 2, 3) if long_enough else NOTHING,
        _vote(abs(text.word_length - 5.5), 1.3, 2.0) if long_enough else NOTHING,
        _vote(text.capitals, 0.1, 0.3),
        _vote(text.stutters, 0.1, 0.2) if long_enough else NOTHING,
        BAD if text.words < 3 else GOOD if text.words >= 50 else NOTHING,
    )


HEURISTICS = len(votes(profile(b"")))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Probability that a document of each vote pattern is good if both classes are as common, by expectation-maximisation.

    A heuristic that votes nothing says nothing. Each looks for one kind of bad text and misses the others, so
    good votes on bad documents are common and bad votes on good documents rare. The estimates start from that
    assumption (``EXPECTED``) and keep it as evidence of a fixed weight, which many documents outweigh. The share of
    bad documents matters for the estimates only: in the result it would turn all rare junk into good documents.
    """
    tables = np.repeat(np.array(EXPECTED)[:, None, :], patterns.shape[1], axis=1)
    share = 0.5
    columns = np.arange(patterns.shape[1])
    for _ in range(rounds):
        chances = np.where(patterns == NOTHING, 1.0, tables[:, columns, np.minimum(patterns, 1)])
        bad, good = np.log(chances).sum(2)
        beliefs = 1 / (1 + np.exp(np.clip(bad - good + np.log((1 - share) / share), -50, 50)))
        for side, belief in enumerate((1 - beliefs, beliefs)):
            cast = np.array([np.bincount(column, belief * counts, minlength=3)[:2] for column in patterns.T])
            tables[side] = cast + EXPECTED_WEIGHT * np.array(EXPECTED[side])
        tables /= tables.sum(2, keepdims=True)
        share = (beliefs @ counts + 1) / (counts.sum() + 2)
    return 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))


def features(text: bytes, about: TextProfile) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text: buckets, ascending, and their values."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS)
    if len(data) > 2:
        codes = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761)
        counts += np.sqrt(np.bincount(codes >> np.uint32(32 - 14), minlength=BUCKETS) / (len(data) - 2))
    stats = (("length", about.word_length if about.words >= 20 else 5),
             ("symbols", 20 * about.symbols),
             ("lines", np.log2(about.repeated_lines + 1)), ("repeats", 5 * about.repeats), ("capitals", 10 * about.capitals),
             ("stutters", 5 * about.stutters))
    for name, value in stats:
        counts[crc32(f"{name} {round(value)}".encode()) % BUCKETS] += 0.5
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def train_scorer(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = TRAINING_ROUNDS,
                 decay: float = 1e-4) -> np.ndarray:
    """Weights per bucket, then a bias, of a logistic model fitted to labels, 1 for good and 0 for bad."""
    rows = np.repeat(np.arange(len(examples)), [len(buckets) for buckets, _ in examples])
    buckets = np.concatenate([b for b, _ in examples]) if examples else np.empty(0, np.int64)
    values = np.concatenate([v for _, v in examples]) if examples else np.empty(0)
    weights, speed, drift = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for turn in range(1, rounds + 1 if examples else 1):
        scores = np.bincount(rows, weights[buckets] * values, minlength=len(examples)) + weights[-1]
        errors = 1 / (1 + np.exp(-scores)) - labels
        slope = np.append(np.bincount(buckets, errors[rows] * values, minlength=BUCKETS), errors.sum()) / len(examples)
        slope[:-1] += decay * weights[:-1]
        drift = 0.9 * drift + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        weights -= 0.05 * (drift / (1 - 0.9**turn)) / (np.sqrt(speed / (1 - 0.99**turn)) + 1e-8)
    return weights


def _voting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        patterns = [int("".join(map(str, votes(profile(text.as_py() or b"")))), 3) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(patterns, pa.int32())], names=["doc_id", "pattern"])


def _featuring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(text, profile(text)) for text in (value.as_py() or b"" for value in batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
             pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32()))], names=["good", "buckets", "values"])


def _training(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        labels += batch.column("good").to_pylist()
        examples += [(b.values.to_numpy(), v.values.to_numpy()) for b, v in zip(batch.column("buckets"), batch.column("values"))]
    weights = train_scorer(examples, np.array(labels, float))
    yield pa.RecordBatch.from_arrays([pa.array([weights], pa.list_(pa.float64()))], names=["weights"])


def _scoring(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for value in batch.column("text"):
                text = value.as_py() or b""
                buckets, amounts = features(text, profile(text))
                scores.append(1 / (1 + np.exp(-(weights[buckets] @ amounts + weights[-1]))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return score


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def vote_posteriors(voted: DataFrame) -> dict[int, float]:
    """``fit_votes`` per vote pattern; reads one count per pattern, at most ``3 ** HEURISTICS``."""
    counted = sorted((row["pattern"], row["count"]) for row in voted.groupBy("pattern").count().collect())
    if not counted:
        return {}
    codes, counts = np.array(counted, np.int64).T
    patterns = codes[:, None] // 3 ** np.arange(HEURISTICS - 1, -1, -1) % 3
    return dict(zip(codes.tolist(), fit_votes(patterns, counts).tolist()))


def fit_scorer(documents: DataFrame, training: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """The scorer's weights, learned from the labels of at most ``training`` documents."""
    spark, texts = documents.sparkSession, _texts(documents)
    voted = staged(texts.mapInArrow(_voting, "doc_id long, pattern int"), "quality-votes")
    posteriors = spark.createDataFrame(list(vote_posteriors(voted).items()), "pattern int, good double")
    labelled = voted.dropDuplicates(["doc_id"]).join(F.broadcast(posteriors), "pattern").select(
        "doc_id", F.round("good").alias("good"))
    sides = [labelled.where(side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training // 2) for side in ("good = 1", "good = 0")]
    chosen = staged(sides[0].unionByName(sides[1]), "quality-examples")  # at most ``training`` rows
    examples = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(_featuring, "good double, buckets array<int>, values array<float>")
    fitted = examples.repartition(1).mapInArrow(_training, "weights array<double>").collect()
    return np.array(fitted[0]["weights"]) if fitted else np.zeros(BUCKETS + 1)


def classify_quality(documents: DataFrame, least_score: float = LEAST_SCORE, training: int = TRAINING_DOCUMENTS) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (probability of good quality) and ``kept``.

    Takes ``doc_id`` and ``text``. Empty and NULL texts are scored as texts without words. Repeated rows are scored each,
    alike. An empty table gives an empty result.
    """
    weights = fit_scorer(documents, training)
    return _texts(documents).mapInArrow(_scoring(weights), "doc_id long, score double").withColumn(
        "kept", F.col("score") >= least_score)
