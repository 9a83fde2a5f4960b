"""Passages held by earlier documents are removed byte by byte, as a plain reading removes them."""

from __future__ import annotations

import random

import pytest

from remessa.llm import repeated_passages as R


def plain(rows: list[tuple], window: int) -> list[tuple]:
    """(key, bytes kept, stretches removed) by looking up every window in a set."""
    first: dict[bytes, int] = {}
    texts = [(key, (text or "").encode()) for key, text in rows]
    for key, data in texts:
        for i in range(len(data) - window + 1) if key is not None else ():
            first[data[i:i + window]] = min(key, first.get(data[i:i + window], key))
    out = []
    for key, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1) if key is not None else ():
            if first[data[i:i + window]] < key:
                gone[i:i + window] = b"\1" * window
        starts = sum(g and not before for g, before in zip(gone, bytes(1) + gone))
        out.append((key, bytes(b for b, g in zip(data, gone) if not g), starts))
    return sorted(out, key=str)


def found(docs, window: int) -> list[tuple]:
    rows = R.drop_repeated_passages(docs, window=window).select("doc_id", "kept", "n_spans").collect()
    return sorted([(r[0], bytes(r[1]), r[2]) for r in rows], key=str)


@pytest.fixture
def small_steps(monkeypatch):
    """Many stretches and buckets, and digits that soon count as crowded."""
    monkeypatch.setattr(R, "STRETCH", 3000)
    monkeypatch.setattr(R, "BUCKET", 2000)
    monkeypatch.setattr(R, "CROWDED", 20)


def test_texts_with_shared_passages_match_a_plain_reading(docs_of, small_steps):
    pick = random.Random(5)
    passages = ["".join(pick.choices("abcdé ", k=pick.randint(10, 90))) for _ in range(12)]
    rows = [(i, "".join(pick.choice([pick.choice(passages), "".join(pick.choices("ab ", k=pick.randint(1, 40)))])
                        for _ in range(pick.randint(0, 8)))) for i in range(-20, 130)]
    rows += [rows[3], (rows[4][0], rows[5][1]), (None, rows[6][1]), (500, None), (501, "ab" * 2000), (502, "ab" * 1500)]
    for window in (16, 29, 50):
        assert found(docs_of(rows), window) == plain(rows, window)


def test_odd_texts_and_no_texts(odd_docs, docs_of):
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    assert found(odd_docs, 50) == plain(rows, 50)
    assert found(docs_of([]), 50) == []


def test_other_columns_stay_and_result_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, "x" * 60, "a", 5), (2, "x" * 60 + "y", "b", 6)], "doc_id bigint, text string, kept string, stretch int")
    out = R.drop_repeated_passages(docs).orderBy("doc_id")
    assert out.columns == ["doc_id", "text", "stretch", "kept", "n_spans"]
    assert [(r.stretch, bytes(r.kept), r.n_spans) for r in out.collect()] == [(5, b"x" * 60, 0), (6, b"y", 1)]
