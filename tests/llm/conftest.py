"""Helpers for operators on small tables that a test builds."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows, extra=""):
        rows = [(*r, None)[:3] if len(r) < 3 else r for r in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string" + extra)
    return build


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


# Texts that strain any operator: missing, empty, only white space, odd characters,
# one very long word, one very long text, special tokens and broken patterns.
ODD_TEXTS = [None, "", " \n\t ", "a", "\x00\x1c\x85\xa0", "é" * 300, "x" * 200_000, "9" * 50_000, "word " * 40_000,
             "漢字 かな 🎉👍🏽 ՘", "<|endoftext|>a<|endoftext|>", "don't  we'll\n\n\n 'S", "@@@ a@ @b.c +1(((( 1.2.3 300.1.1.1",
             "# | & *\n# | & *\n# | & *"]


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    rows = [(i, t, None if i % 3 else "s") for i, t in enumerate(ODD_TEXTS)]
    return docs_of([*rows, rows[3], (None, "no key", "s")])
