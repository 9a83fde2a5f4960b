"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, and each half is quantised with its own centroids.
A cell of the index is a pair of centroids, so few centroids make many fine cells. A
query visits cells by the summed distance of its halves to the two centroids, and the
vectors in the cells it visited are ranked by their exact scores.

Distance alone would favour short vectors where the inner product favours long ones. So
each half gets one more component that brings all of them to the same length, and that
is zero in queries: the nearest half is then the one with the largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors on which centroids are fitted, chosen by a hash of their ids.
FIT_ROWS = 20_000
CENTROIDS = 32
# Share of all vectors whose cells a query visits. Vectors without cluster structure,
# with neighbours spread over many cells, need about two thirds for a recall above 0.9
# even when they are few; for clustered vectors a small share is enough.
SHARE = 0.65
# Vectors and queries that one task compares at once.
BLOCK = 8192


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not missing, finite throughout and not all zeros."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centroids of k-means from seeded starts; fewer than ``count`` if there are fewer points."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.random.default_rng(7).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = distances(points, centroids).argmin(1)
        for i in np.unique(nearest):
            centroids[i] = points[nearest == i].mean(0)
    return centroids


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own squared length."""
    return (centroids ** 2).sum(1) - 2 * points @ centroids.T


def of_one_length(points: np.ndarray, longest: float) -> np.ndarray:
    """Points with one more component, which brings each to the squared length ``longest``."""
    missing = np.maximum(longest - (points ** 2).sum(1), 0)
    return np.column_stack([points, np.sqrt(missing)])


def as_queries(points: np.ndarray) -> np.ndarray:
    """Points with a zero where those of one length have their added component."""
    return np.column_stack([points, np.zeros(len(points))])


def _squared_length(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> Iterator[tuple[int, int]]:
    """Cells by the sum of their two distances, until those yielded hold ``enough`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of its halves. A
    heap holds the pairs next in turn: a pair enters once both pairs that must come
    before it, one rank lower in either half, have left.
    """
    order_a, order_b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b = first[order_a].tolist(), second[order_b].tolist()
    heap = [(a[0] + b[0], 0, 0)]
    left = np.zeros(len(a), int).tolist()  # per rank in the first half, the pairs that have left
    held = 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        left[i] = j + 1
        cell = order_a[i], order_b[j]
        if size := int(sizes[cell]):
            held += size
            yield cell
        if i + 1 < len(a) and left[i + 1] == j:
            heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
        if j + 1 < len(b) and (i == 0 or left[i - 1] > j + 1):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
            centroids: int = CENTROIDS, share: float = SHARE) -> DataFrame:
    """Rows ``(query_id, rank, key, score)``: for each query the ``k`` largest inner products found.

    ``queries`` is a condition that picks the queries among the vectors; a query is not
    its own neighbour. Scores are in double precision, ties go to the smaller key. All
    vectors with a key are indexed but those that are missing, all zeros, hold a missing or
    non-finite component, or differ in length from the most common one. A query with
    fewer than ``k`` candidates gets them all; without vectors there are no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), queries.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("v")))
    middle = F.ceil(F.size("v") / 2).cast("int")
    width = (rows.groupBy(F.size("v").alias("width"))
             .agg(F.count("*").alias("count"), F.max(_squared_length(F.slice("v", F.lit(1), middle))).alias("first"),
                  F.max(_squared_length(F.slice("v", middle + 1, F.size("v")))).alias("second"))
             .orderBy(F.desc("count"), F.desc("width")).first())
    if width is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    rows = rows.where(F.size("v") == width["width"])
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("v").collect()], float)
    cut = (width["width"] + 1) // 2
    longest = width["first"], width["second"]

    def halves_of(points: np.ndarray) -> list[np.ndarray]:
        return [of_one_length(half, most) for half, most in zip((points[:, :cut], points[:, cut:]), longest)]

    books = spark.sparkContext.broadcast(tuple(fit_centroids(half, centroids) for half in halves_of(sample)))

    @F.arrow_udf("struct<a:int,b:int>")
    def cell_of(v: pa.Array) -> pa.Array:
        points = _matrix(v)
        halves = [distances(half, book).argmin(1) for half, book in
                  zip(halves_of(points), books.value)] if len(points) else [[], []]
        return pa.StructArray.from_arrays([pa.array(h, pa.int32()) for h in halves], ["a", "b"])

    indexed = rows.select("id", "v", "asks", cell_of("v").alias("cell")).select("id", "v", "asks", "cell.*").checkpoint()
    sizes = np.zeros([len(book) for book in books.value], np.int64)
    for r in indexed.groupBy("a", "b").count().collect():  # one row per cell at most
        sizes[r["a"], r["b"]] = r["count"]
    asking = indexed.where("asks").count()
    cell_sizes = spark.sparkContext.broadcast(sizes)
    enough = max(int(np.ceil(share * sizes.sum())), 2 * k + 1)

    # Cells that share their first centroid form a row of the index. Rows and queries are
    # dealt to blocks of bounded size, and every query block meets every block of the
    # index rows in which it visits cells.
    blocks = [int(-(-n // BLOCK)) for n in sizes.sum(1)]
    query_blocks = int(-(-asking // BLOCK)) or 1

    @F.arrow_udf("array<struct<a:int,cells:array<int>>>")
    def visited(v: pa.Array) -> pa.Array:
        points, out = _matrix(v), []
        if len(points):
            first, second = (distances(as_queries(half), book) for half, book in
                             zip((points[:, :cut], points[:, cut:]), books.value))
            for x, y in zip(first, second):
                by_row: dict[int, list[int]] = {}
                for a, b in nearest_cells(x, y, cell_sizes.value, enough):
                    by_row.setdefault(a, []).append(b)
                out.append([{"a": a, "cells": cells} for a, cells in by_row.items()])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int32()), ("cells", pa.list_(pa.int32()))])))

    count_of = F.get(F.lit(blocks).cast("array<int>"), F.col("a"))
    asked = (indexed.where("asks").select("id", "v", F.inline(visited("v")))
             .select("id", "v", "a", "cells", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("part"),
                     F.explode(F.sequence(F.lit(0), count_of - 1)).alias("block")))
    held = indexed.select("id", "v", "a", "b", F.pmod(F.xxhash64("id"), count_of).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"))

    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and rows.num_rows:
            ids, points, cells = rows["id"].to_numpy(), _matrix(rows["v"]), rows["b"].to_numpy()
            asks, asked_points = queries["id"].to_numpy(), _matrix(queries["v"])
            for ask, point, seen in zip(asks, asked_points, queries["cells"].to_pylist()):
                scores = points @ point
                scores[~np.isin(cells, seen) | (ids == ask)] = -np.inf
                if len(scores) > k:
                    least = np.partition(scores, len(scores) - k)[len(scores) - k]
                    at = np.flatnonzero((scores >= least) & (scores > -np.inf))
                else:
                    at = np.flatnonzero(scores > -np.inf)
                at = at[np.lexsort((ids[at], -scores[at]))][:k]
                found.append((np.full(len(at), ask), ids[at], scores[at]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    best = (asked.groupBy("a", "block", "part").cogroup(held.groupBy("a", "block", "part"))
            .applyInArrow(rank, "query_id bigint, id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
