"""Token counts and the merge automaton against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from remessa.llm import jobs, merge_automaton, token_counts
from remessa.llm.pretokens import Splitter
from tests.llm.conftest import ODD_TEXTS


def random_texts(count: int) -> list[str]:
    rng = random.Random(11)
    alphabets = ["ab\n \t'sterdlvm.!1<|>é", "aaab ", "etaoinshrdlu THE the ing 123'", "漢字かな🎉👍՘ \x85\x1c\x00a½²ª_٣࢏"]
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60))) for _ in range(count)]


def test_automaton_encodes_as_the_library_does(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    library, splitter = Tokenizer.from_str(definition), Splitter(definition)
    automaton = merge_automaton.automaton(definition)
    for text in random_texts(5000):
        ids = [i for piece in splitter.pieces(text) for i in automaton.encode(piece.encode())]
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert automaton.decode(ids).decode() == text
        pieces = [piece.encode() for piece in splitter.pieces(text) if piece not in automaton.special]
        assert automaton.encode_all(pieces) == [np.array(automaton.encode(p), np.int32).tobytes() for p in pieces]


def test_jobs_match_the_library(docs_of, odd_docs, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    texts = random_texts(300) + ODD_TEXTS
    docs = docs_of(list(enumerate(texts)))
    wanted = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    for r in token_counts.count_tokens(docs, tokenizer_path, over=20).collect():
        ids = wanted[r["doc_id"]]
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (
            len((texts[r["doc_id"]] or "").encode()), len(ids), len(ids) > 20)
    for r in jobs.token_digests(docs, tokenizer_path).collect():
        ids = wanted[r["doc_id"]]
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_copies_that_follow_one_another(docs_of, tokenizer_path):
    texts = ["a b", "a b", None, None, "", "a b", "c", "c", "c"]
    library = Tokenizer.from_file(tokenizer_path)
    got = {r["doc_id"]: r["ids_sha256"] for r in jobs.token_digests(docs_of(list(enumerate(texts))).coalesce(1), tokenizer_path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_empty_table_and_missing_ids(spark, docs_of, tokenizer_path):
    empty = docs_of([])
    assert token_counts.count_tokens(empty, tokenizer_path).count() == 0
    assert jobs.token_digests(empty, tokenizer_path).count() == 0
    ids = spark.createDataFrame([([104, 105],), (None,), ([],)], "ids array<int>")
    got = [r[0] for r in ids.select(merge_automaton.decode(spark, tokenizer_path, "ids")).collect()]
    assert got[1:] == [None, ""] and len(got[0]) == 2


def test_full_caches_start_anew(tokenizer_path, monkeypatch):
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    monkeypatch.setattr(token_counts, "CACHED", 3)
    lengths = token_counts.Lengths(definition, {" the": 1})
    assert [lengths[p] for p in ["a", " the", "b", "c", "d", "a", " the"]] == [1] * 7
    assert len(lengths) <= 4
