"""Quality rules: fixed limits on repetition and length, then robust outlier rejection.

Each document becomes a vector of five transformed counts (typical word length,
share of symbols, repeated lines, share of repeated words, share of words equal
to the word before). Per language and
source, a minimum-covariance-determinant estimate gives the centre and spread of
the closest three quarters of the documents, and a document is rejected when its
Mahalanobis distance from that centre exceeds ``MAX_DISTANCE``.

A few documents can't tell which of them is the outlier. So each estimate is blended with that of the
whole language, and that one with the estimate of all documents, by the number of documents.

The estimate runs over all documents as concentration steps: measure every
document against the current centre and spread, keep the closest share, estimate
again. Each step is one aggregation that combines before the shuffle, so a source
holding a third of all rows costs a few hundred partial rows per task. Vectors are
whole numbers of 1/1024, which makes every sum exact and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import staged
from blotter.llm.text_stats import stuttered_words, text_counts

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

CLOSEST_SHARE = 0.75
STEPS = 4
MAX_DISTANCE = 6.0
# How many documents of its own outweigh the estimate that a group leans on. Far below this, an outlier that is a
# third of its group, or all of it, would set the spread it is measured by.
LEAN = 100

UNIT = 1024
STATISTICS = ("length", "symbols", "lines", "repeats", "stutters")
# Spread below which a difference has no meaning for quality, per statistic. Most documents hold no
# symbol and no repeated line, so the plain covariance would have no inverse. A text with one repeated
# line whose repeated words stay within the rule above stays within the distance too.
LEAST_SPREAD = (0.05, 0.05, 0.3, 0.12, 0.08)
# Groups of scope 0 are sources of a language, of scope 1 languages, of scope 2 all documents.
GROUP = ("scope", "lang", "source")
PAIRS = tuple(combinations_with_replacement(range(len(STATISTICS)), 2))
# Short texts have few words to average: each text is read together with 50 words of five letters.
PRIOR_WORDS, PRIOR_LENGTH = 50, 5

COUNTS_SCHEMA = ("doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
                 "n_dup_lines long, n_repeat_words long, n_stutters long")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [(*text_counts(text), stuttered_words(text)) for text in batch.column("text").to_pylist()]
        columns = [pa.array(column, pa.int64()) for column in zip(*counts)] or [pa.array([], pa.int64())] * 6
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *columns],
                                         names=[part.split()[0] for part in COUNTS_SCHEMA.split(", ")])


def document_counts(documents: DataFrame) -> DataFrame:
    """The base counts of every whole text, with ``base_failed``; a NULL text counts as empty."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                             F.col("source").cast("string").alias("source"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_count_batches, COUNTS_SCHEMA).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _vector() -> list[Column]:
    values = (
        F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_LENGTH) / (F.col("n_words") + PRIOR_WORDS)),
        F.sqrt(F.col("n_symbols") / F.col("word_chars")),
        F.log1p(F.col("n_dup_lines")),
        F.sqrt(F.col("n_repeat_words") / F.col("n_words")),
        F.sqrt(F.col("n_stutters") / F.col("n_words")),
    )
    return [F.round(value * UNIT).cast("long").alias(name) for name, value in zip(STATISTICS, values)]


def _inverse(centre: np.ndarray, covariance: np.ndarray) -> list[float]:
    """Centre, then the upper triangle of the inverse of the covariance with the least spread added."""
    precision = np.linalg.inv(covariance + np.diag(np.square(LEAST_SPREAD)))
    return [*map(float, centre), *(float(precision[i, j]) for i, j in PAIRS)]


def _start(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First estimate of a group: medians, and spreads from the quartiles."""
    for frame in groups:
        quartiles = np.array([np.stack(frame[name]) for name in STATISTICS], float).reshape(len(STATISTICS), -1, 3) / UNIT
        spread = (quartiles[:, :, 2] - quartiles[:, :, 0]) / 1.349
        frame["model"] = [_inverse(quartiles[:, i, 1], np.diag(spread[:, i] ** 2)) for i in range(len(frame))]
        yield frame[[*GROUP, "n", "model"]]


def trimming_factor(share: float, size: int = len(STATISTICS)) -> float:
    """What the covariance of the closest ``share`` of normal data must be multiplied by."""
    def below(x: float, dimension: int) -> float:
        """Distribution function of chi-square."""
        tail = (i / 2 for i in range(dimension % 2, dimension, 2))
        return (math.erf(math.sqrt(x / 2)) if dimension % 2 else 1) - math.exp(-x / 2) * sum(
            (x / 2) ** i / math.gamma(i + 1) for i in tail)

    low, high = 0.0, 200.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle, size) < share else (low, middle)
    return share / below(low, size + 2)


def _estimate(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and spread of each group's closest documents, from their exact sums."""
    factor = trimming_factor(CLOSEST_SHARE)
    for frame in groups:
        models = []
        for row in frame.to_dict("records"):
            centre = np.array([row[name] for name in STATISTICS], float) / row["inside"] / UNIT
            square = np.zeros((len(STATISTICS),) * 2)
            for i, j in PAIRS:
                square[i, j] = square[j, i] = row[f"square_{i}{j}"] / row["inside"] / UNIT**2
            models.append(_inverse(centre, factor * (square - np.outer(centre, centre))))
        frame["model"] = models
        yield frame[[*GROUP, "n", "model"]]


def _leaning(own: np.ndarray, n: int, larger: np.ndarray, centred: tuple[str, ...] = STATISTICS) -> np.ndarray:
    """A model blended with that of a larger group; statistics not in ``centred`` keep their own centre."""
    size = len(STATISTICS)

    def covariance(model: np.ndarray) -> np.ndarray:
        precision = np.zeros((size, size))
        for (i, j), value in zip(PAIRS, model[size:]):
            precision[i, j] = precision[j, i] = value
        return np.linalg.inv(precision)

    weight = n / (n + LEAN)
    shares = np.array([weight if name in centred else 1.0 for name in STATISTICS])
    precision = np.linalg.inv(weight * covariance(own) + (1 - weight) * covariance(larger))
    return np.array([*(shares * own[:size] + (1 - shares) * larger[:size]), *(precision[i, j] for i, j in PAIRS)])


def _blend(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in groups:
        models = []
        for row in frame.to_dict("records"):
            # How long words are depends on the language.
            language = _leaning(row["lang_model"], row["lang_n"], row["all_model"], STATISTICS[1:])
            models.append(_leaning(row["model"], row["n"], language).tolist())
        frame["model"] = models
        yield frame[[*GROUP, "n", "model"]]


MODEL_SCHEMA = "scope int, lang string, source string, n long, model array<double>"


def _distance(model: Column) -> Column:
    """Mahalanobis distance of a document's vector under its group's model."""
    apart = [F.col(name) / UNIT - model[i] for i, name in enumerate(STATISTICS)]
    terms = [(1 if i == j else 2) * model[len(STATISTICS) + k] * apart[i] * apart[j] for k, (i, j) in enumerate(PAIRS)]
    return F.sqrt(F.greatest(sum(terms[1:], terms[0]), F.lit(0.0)))


def _measured(vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Every vector with its distance; groups match on NULL language or source too."""
    own = models.select(*(F.col(name).alias(f"model_{name}") for name in GROUP), "n", "model")
    same = [F.col(name).eqNullSafe(F.col(f"model_{name}")) for name in GROUP]
    return vectors.join(own, same, "left").withColumn("distance", _distance(F.col("model")))


def robust_models(vectors: DataFrame) -> DataFrame:
    """A model per language and source: centre and inverse covariance of its closest documents, blended with larger groups.

    The closest share is cut at a bin of the distance (an eighth of a doubling), so it holds at least
    ``CLOSEST_SHARE`` of the group and ties stay together.
    """
    nothing = F.lit(None).cast("string")
    scopes = [F.struct(F.lit(scope).alias("scope"), lang.alias("lang"), source.alias("source")) for scope, (lang, source) in enumerate(
        ((F.col("lang"), F.col("source")), (F.col("lang"), nothing), (nothing, nothing)))]
    vectors = vectors.select(F.explode(F.array(*scopes)).alias("group"), *STATISTICS).select("group.*", *STATISTICS)
    quartiles = [F.percentile(name, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(name) for name in STATISTICS]
    models = staged(vectors.groupBy(*GROUP).agg(F.count("*").alias("n"), *quartiles)
                    .mapInPandas(_start, MODEL_SCHEMA), "outlier-models")
    sums = [F.sum(name).alias(name) for name in STATISTICS]
    squares = [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"square_{i}{j}") for i, j in PAIRS]
    total = [F.sum(c).alias(c) for c in (*STATISTICS, *(f"square_{i}{j}" for i, j in PAIRS))]
    nearest_first = Window.partitionBy(*GROUP).orderBy("bin")
    for _ in range(STEPS):
        bins = (_measured(vectors, models)
                .withColumn("bin", F.floor(8 * F.log2(F.col("distance") + 2.0**-10)))
                .groupBy(*GROUP, "bin").agg(F.max("n").alias("n"), F.count("*").alias("inside"), *sums, *squares)
                .withColumn("before", F.sum("inside").over(nearest_first) - F.col("inside")))
        closest = bins.where(F.col("before") < CLOSEST_SHARE * F.col("n"))
        models = staged(closest.groupBy(*GROUP).agg(F.max("n").alias("n"), F.sum("inside").alias("inside"), *total)
                        .mapInPandas(_estimate, MODEL_SCHEMA), "outlier-models")
    languages = models.where("scope = 1").select(F.col("lang").alias("own_lang"), F.col("n").alias("lang_n"), F.col("model").alias("lang_model"))
    everything = models.where("scope = 2").select(F.col("model").alias("all_model"))
    return (models.where("scope = 0").join(languages, F.col("lang").eqNullSafe(F.col("own_lang")))
            .crossJoin(F.broadcast(everything)).mapInPandas(_blend, MODEL_SCHEMA))


def judge_quality(documents: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """One row per document: base counts, ``base_failed``, ``distance`` and ``kept``.

    Takes ``doc_id``, ``lang``, ``source`` and ``text``; other columns are ignored. Documents that fail
    a base rule are not part of the estimates, have no distance and are not kept. Empty and NULL texts
    fail for want of words. A NULL language or source is a group of its own. Repeated rows are judged
    each, alike. An empty table gives an empty result.
    """
    counted = staged(document_counts(documents), "document-counts")
    vectors = counted.where(~F.col("base_failed")).select("*", F.lit(0).alias("scope"), *_vector())
    judged = _measured(vectors, robust_models(vectors)).select(*counted.columns, "distance")
    failed = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias("kept"))
