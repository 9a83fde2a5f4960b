"""Capped water-filling and seeded repetition."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from remessa.llm.mixing import mix, mix_plan


def plain_targets(sizes: dict, weights, wanted, cap) -> dict:
    """Share by weight; hold sources at their cap and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = wanted * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] >= cap * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
        free -= over
    return target


@pytest.mark.parametrize("wanted", [0.3, 1.5, 5.0])
def test_targets_are_met(docs_of, wanted):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * int(rng.random() ** 3 * 400)) + f" {i}", rng.choice(["a", "a", "a", "B", "é", "z", None]))
            for i in range(600)]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = plain_targets(sizes, (3, 1, 2), wanted, 2)
    docs = docs_of(rows)
    plan = mix_plan(docs, wanted=wanted).collect()
    assert sorted(plan) == sorted(mix_plan(docs.repartition(5), wanted=wanted).collect())
    source_of, taken = {i: s for i, _, s in rows}, defaultdict(int)
    for r in plan:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
        assert 0 <= r["copies"] <= 2
        taken[source] += r["copies"] * r["size"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(5, 0.02 * target)
    assert mix(docs, wanted=wanted).count() == sum(r["copies"] for r in plan)


def test_odd_and_empty_tables(spark, odd_docs):
    plan = mix_plan(odd_docs).collect()
    assert len(plan) == odd_docs.count()
    assert mix(odd_docs).columns == odd_docs.columns
    assert mix_plan(odd_docs.limit(0)).count() == 0 and mix(odd_docs.limit(0)).count() == 0
    wordless = spark.createDataFrame([(1, "", "a", 5), (2, None, "b", 6)], "doc_id bigint, text string, source string, cut int")
    assert [r["target"] for r in mix_plan(wordless).collect()] == [0.0, 0.0]
    assert mix(wordless).columns == wordless.columns
