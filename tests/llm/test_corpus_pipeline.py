"""The whole pipeline on small tables with odd rows."""

from __future__ import annotations

import tempfile

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run(spark, rows):
    folder = tempfile.mkdtemp(prefix="remessa-pipeline-")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_odd_rows_pass_and_copies_go(spark, tokenizer_path):
    def text(i):
        return "Home page\n" + " ".join(f"word{i}x{j}" for j in range(40))

    rows = [(i, text(i), "en", "a", 1) for i in range(12)]
    rows += [(100, text(3), "en", "b", 1), (101, None, None, None, None), (102, "", "en", "a", 0), rows[5], (None, text(77), "en", "a", 1)]
    got = run(spark, rows).collect()
    assert {r["doc_id"] for r in got} <= {*range(12), None}
    assert len({r["doc_id"] for r in got}) >= 8 and all(r["n_tokens"] > 0 for r in got)


def test_no_documents_give_no_tokens(spark, tokenizer_path):
    assert run(spark, []).count() == 0
