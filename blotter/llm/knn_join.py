"""Exact top-k search by inner product as a Voronoi join of queries and data.

Adding one component, ``sqrt(M^2 - |x|^2)`` with M the largest norm, to every data vector and 0 to every
query turns the largest inner product into the smallest Euclidean distance, so the triangle inequality
holds. Then:

1. Every vector goes to the nearest of a few pivots; per cell, a summary keeps the distances of its
   closest members, and per query group the radius.
2. The summaries bound how far the k-th neighbour of any query of a group can be. A data vector is
   copied to a group only if its distance from the group's pivot leaves a chance to be that near.
   Small groups travel together, so a vector that several of them need is copied once for all. It is
   still compared only with queries of the groups it may be near to.
3. Groups are solved in blocks of queries and data, and the block winners are merged per query.

Bounds use floating point with a margin; scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import staged

TOP = 5
SCALE = 256
# Pivots come from the rows with the smallest hash of their id; any choice gives exact results.
PIVOTS = 16
DATA_BLOCK = 50_000
QUERY_BLOCK = 50_000
MARGIN = 1e-6
# Up to this absolute sum of products, float64 arithmetic on whole numbers is exact.
EXACT = 2.0**53


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL and holds only finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``; unusable vectors and rows without id are left out."""
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return own.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def one_per_id(whole: DataFrame) -> DataFrame:
    """The vectors with each ``vec_id`` once; of unlike vectors under one id, the smallest in array order stays."""
    if whole.groupBy("vec_id").count().where("count > 1").isEmpty():
        return whole
    return staged(whole.groupBy("vec_id").agg(F.min("vector").alias("vector")), "single-vectors")


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; missing components of shorter vectors are 0."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.asarray(vectors.value_lengths())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width), values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def _distances(rows: np.ndarray, lift: np.ndarray, pivots: np.ndarray, pivot_lift: np.ndarray) -> np.ndarray:
    """Euclidean distances to the pivots, one added component included."""
    squares = (np.square(rows).sum(1) + lift**2)[:, None] + np.square(pivots).sum(1) + pivot_lift**2
    return np.sqrt(np.maximum(squares - 2 * (rows @ pivots.T + np.outer(lift, pivot_lift)), 0))


def _placing(width: int, largest: float, pivots: np.ndarray, is_query: bool) -> Callable:
    pivot_lift = np.sqrt(np.maximum(largest - np.square(pivots).sum(1), 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch.column("vector"), width).astype(float)
            lift = np.zeros(len(rows)) if is_query else np.sqrt(np.maximum(largest - np.square(rows).sum(1), 0))
            apart = _distances(rows, lift, pivots, pivot_lift)
            away = pa.FixedSizeListArray.from_arrays(pa.array(apart.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(apart.argmin(1), pa.int32()), pa.array(apart.min(1)), away],
                names=["vec_id", "vector", "cell", "near", "away"])

    return place


PLACED_SCHEMA = "vec_id long, vector array<long>, cell int, near double, away array<double>"


def _reaches(placed: DataFrame, queries: DataFrame, pivots: np.ndarray, largest: float, top: int) -> tuple[dict[int, float], dict[int, int]]:
    """Per query group, how far from its pivot a data vector may lie and still be a neighbour; and the group's queries.

    Reads ``top + 1`` distances per cell and one radius per group: a query may be among its own closest.
    """
    closest = Window.partitionBy("cell").orderBy("near")
    summary = (placed.select("cell", "near").withColumn("place", F.row_number().over(closest))
               .where(F.col("place") <= top + 1).select("cell", "near").collect())
    lift = np.sqrt(np.maximum(largest - np.square(pivots).sum(1), 0))
    between = _distances(pivots, lift, pivots, lift)
    reaches, sizes = {}, {}
    for cell, radius, sizes[cell] in queries.groupBy("cell").agg(F.max("near"), F.count("*")).orderBy("cell").collect():
        bounds = sorted(radius + between[cell, row["cell"]] + row["near"] for row in summary)
        neighbour = bounds[top] if len(bounds) > top else np.inf
        reaches[cell] = (radius + neighbour) * (1 + MARGIN) + MARGIN
    return reaches, sizes


def shared_trips(sizes: dict[int, int], most: int) -> tuple[dict[int, int], list[int]]:
    """Which groups travel together, as a trip per group, and how many query blocks every trip has.

    Groups share a trip as long as their queries fit into one block of ``most``; a larger group has several blocks.
    """
    trips, loads = {}, []
    for group, size in sizes.items():
        if not loads or loads[-1] + size > most:
            loads.append(0)
        loads[-1] += size
        trips[group] = len(loads) - 1
    return trips, [-(-load // most) for load in loads]


def best_rows(scores: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` largest scores, ties to the smaller position."""
    if len(scores) <= top:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - top)[len(scores) - top]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:top - len(above)]])


def _searching(width: int, top: int) -> Callable:
    def search(queries: pa.Table, data: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and data.num_rows:
            data = data.sort_by("vec_id")
            ids, rows = data.column("vec_id").to_numpy(), as_matrix(data.column("vector"), width)
            asked, wanted = queries.column("vec_id").to_numpy(), as_matrix(queries.column("vector"), width)
            if float(np.abs(rows).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * width < EXACT:
                rows, wanted = rows.astype(float), wanted.astype(float)
            cells, reached = queries.column("cell").to_numpy(), data.column("reached").combine_chunks()
            owners, reached = np.repeat(np.arange(len(ids)), np.asarray(reached.value_lengths())), reached.flatten().to_numpy()
            for cell in np.unique(cells):
                near, own = owners[reached == cell], np.flatnonzero(cells == cell)
                near_ids, near_rows = ids[near], rows[near]
                for start in range(0, len(own), 64):
                    part = own[start:start + 64]
                    for query, scores in zip(asked[part], wanted[part] @ near_rows.T):
                        best = best_rows(scores, top + 1)
                        best = best[near_ids[best] != query]
                        found.append((np.full(len(best), query), near_ids[best], scores[best].astype(np.int64)))
        columns = [np.concatenate(c) if found else np.empty(0, np.int64) for c in (zip(*found) if found else ((),) * 3)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def top_by_inner_product(vectors: DataFrame, is_query: Column, top: int = TOP, scale: int = SCALE,
                         pivots: int = PIVOTS) -> DataFrame:
    """The ``top`` rows of largest inner product for every query row: ``(query_id, rank, vec_id, score)``.

    Takes ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. A row is never its own
    neighbour; ties go to the smaller ``vec_id``; repeated rows count once, as query and as neighbour; with fewer candidates, all are returned. Vectors that are
    NULL or hold NULL or non-finite components take no part; missing components of shorter vectors count
    as 0. An empty table gives an empty result.
    """
    whole = one_per_id(staged(whole_vectors(vectors, scale), "whole-vectors"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, width, largest = whole.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    width = max(width or 1, 1)
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toArrow()
    centres = np.unique(as_matrix(chosen.column("vector"), width).astype(float), axis=0) if count else np.zeros((1, width))
    largest = (largest or 0.0) * (1 + MARGIN)

    placed = whole.mapInArrow(_placing(width, largest, centres, False), PLACED_SCHEMA)
    queries = whole.where(is_query).mapInArrow(_placing(width, largest, centres, True), PLACED_SCHEMA)
    reaches, sizes = _reaches(placed, queries, centres, largest, top)
    trips, query_blocks = shared_trips(sizes, QUERY_BLOCK)
    data_blocks = -(-count // DATA_BLOCK) or 1

    def by_position(values: list, kind: str) -> Column:
        return F.array(*map(F.lit, values)).cast(f"array<{kind}>")

    def numbers(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    trip_of = by_position([trips.get(i, -1) for i in range(len(centres))], "int")
    blocks = F.get(by_position(query_blocks, "int"), F.col("trip"))
    reach = by_position([float(reaches.get(i, -1.0)) for i in range(len(centres))], "double")
    reached = F.filter(F.sequence(F.lit(0), F.lit(len(centres) - 1)), lambda i: F.get("away", i) <= F.get(reach, i))

    copies = (placed.withColumn("reached", reached).withColumn("trip", F.explode(F.array_distinct(F.transform("reached", lambda i: F.get(trip_of, i)))))
              .withColumn("query_block", numbers(blocks))
              .withColumn("data_block", F.pmod(F.xxhash64("vec_id"), F.lit(data_blocks)).cast("int")))
    asked = (queries.withColumn("trip", F.get(trip_of, F.col("cell")))
             .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
             .withColumn("data_block", numbers(F.lit(data_blocks))))
    keys = ["trip", "query_block", "data_block"]
    found = (asked.select(*keys, "vec_id", "vector", "cell").groupBy(*keys)
             .cogroup(copies.select(*keys, "vec_id", "vector", "reached").groupBy(*keys))
             .applyInArrow(_searching(width, top), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")
