"""Fingerprints and groups of near copies against a plain reading of the definition."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from remessa.llm import simhash
from remessa.llm.components import connected_components


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def near_copies(rng: random.Random, count: int, copies: int) -> list[str]:
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = []
    for _ in range(count):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 150]))
        for _ in range(copies):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return texts


def test_groups_match_all_pairs(spark, docs_of):
    texts = near_copies(random.Random(5), 12, 8) + ["", None, " ", "One two", "one TWO", "É é"]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(list(enumerate(texts)))).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2 ** 64 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(prints, 4)


def test_trie_join_with_crowded_subtries(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTRIE_ROWS", 3)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(3):
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                p ^= 1 << bit
            prints.add(p)
    prints |= {0x1234567 << 20 | i for i in range(60)}  # a dense group below one prefix
    signed = {p: int(np.uint64(p).astype(np.int64)) for p in prints}
    rows = spark.createDataFrame([(v,) for v in signed.values()] + [(None,)], "print bigint")
    groups = {r["node"]: r["component"]
              for r in connected_components(simhash.fingerprint_links(rows, "print", 4), "a", "b").collect()}
    wanted = plain_groups({v: v % 2 ** 64 for v in signed.values()}, 4)
    assert {v: groups.get(v, v) for v in signed.values()} == wanted


def test_one_document_of_each_group_stays(docs_of):
    docs = docs_of([(5, "a b c d e"), (3, "A b c d e"), (9, "quite another text here"), (None, "a b c d e"), (4, None), (6, "")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 3, 4, 9]


def test_odd_and_empty_tables(odd_docs):
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 200)]
    star = [(1000, 1001 + i) for i in range(300)]
    odd = [(5000, 5000), (None, 7), (5001, 5002), (5002, 5001)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(chain + star + odd, "a bigint, b bigint"), "a", "b").collect()}
    assert got == ({i: 0 for i in range(1, 201)} | {1001 + i: 1000 for i in range(300)} | {5002: 5001})


def test_another_text_with_the_key_of_a_copy_stays(docs_of):
    docs = docs_of([(1, "a b c d e f"), (2, "a b c d e f"), (2, "quite another text with the same key")])
    assert sorted(tuple(r)[:2] for r in simhash.drop_near_duplicates(docs).collect()) == [
        (1, "a b c d e f"), (2, "quite another text with the same key")]
