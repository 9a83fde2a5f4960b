"""Neighbours found by the multi-index against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from remessa.llm import multi_index
from remessa.llm.multi_index import nearest, nearest_cells


def brute_force(vectors: dict[int, np.ndarray], asks, k: int) -> dict[int, list[int]]:
    return {q: [i for _, i in sorted((-float(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]] for q in asks}


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v])
                                  for i, v in vectors], "vec_id bigint, embedding array<float>")


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK", 100)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 16)).astype(np.float32).astype(float)
    points[500:900] = points[500]  # one very common vector
    vectors = dict(enumerate(points))
    rows = nearest(table(spark, vectors.items()), F.col("vec_id") % 20 == 0).collect()
    wanted = brute_force(vectors, range(0, 1500, 20), 20)
    found: dict[int, list[int]] = {q: [0] * 20 for q in wanted}
    for r in rows:
        found[r["query_id"]][r["rank"] - 1] = r["vec_id"]
        assert abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-9
    assert len(rows) == 75 * 20
    assert np.mean([len({*found[q]} & {*wanted[q]}) / 20 for q in wanted]) >= 0.9


@pytest.mark.parametrize("spread", [0.5, 1.0])
def test_recall_where_lengths_differ(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 32))
    points *= np.exp(spread * rng.normal(size=(2000, 1))) / np.linalg.norm(points, axis=1, keepdims=True)
    vectors = dict(enumerate(points.astype(np.float32).astype(float)))
    wanted = brute_force(vectors, range(0, 2000, 40), 20)
    found: dict[int, set[int]] = {q: set() for q in wanted}
    for r in nearest(table(spark, vectors.items()), F.col("vec_id") % 40 == 0).collect():
        found[r["query_id"]].add(r["vec_id"])
    assert np.mean([len(found[q] & {*wanted[q]}) / 20 for q in wanted]) >= 0.9


def test_vectors_that_take_no_part(spark):
    usable = [(0, [1, 0]), (1, [2, 0]), (2, [2, 0]), (3, [-1, 1])]
    others = [(None, [1.0, 0.0]), (4, None), (5, [0, 0]), (6, [1, None]), (7, [float("nan"), 1]), (8, [float("inf"), 1]), (9, [1]), (10, [])]
    rows = nearest(table(spark, usable + others), F.col("vec_id") >= 0, k=3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in rows] == [
        (0, 1), (0, 2), (0, 3), (1, 2), (1, 0), (1, 3), (2, 1), (2, 0), (2, 3), (3, 0), (3, 1), (3, 2)]
    assert nearest(table(spark, others[:2]), F.col("vec_id") >= 0).count() == 0


def test_cells_come_by_summed_distance():
    rng = np.random.default_rng(3)
    first, second = rng.random(9), rng.random(7)
    sizes = rng.integers(0, 3, (9, 7))
    order = list(nearest_cells(first, second, sizes, int(sizes.sum())))
    sums = [first[i] + second[j] for i, j in order]
    assert sums == sorted(sums) and len(order) == (sizes > 0).sum()
