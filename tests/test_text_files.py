"""Text files read with their line numbers, large files split over several tasks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from remessa import schema as S
from remessa.sources import extract as X
from remessa.sources.text_files import extract_lines_from_text, numbered_lines

HEADER = "COD|COD_RA|COD_MO|00AAAJ|DAT_ULT_AT|QTD_DOC_SEG_N|QTD_DOC_SEG_R|VLR_DOC_SEG_EMIT|VLR_PREMIO_COBRA|VLR_SINISTRO_AVI|VLR_SINISTRO_PAG|"


def write_files(contents: dict[str, list[str]]) -> str:
    d = tempfile.mkdtemp(prefix="remessa-text-")
    for name, lines in contents.items():
        with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    return d


def test_line_numbers_survive_split_files(spark):
    # Made-up extract lines for the test; the big file spans many splits.
    big = [HEADER] + [f"{i}|10|1|aaaa|2023-02-01|1|0|{i}.5|1|0|0|" for i in range(20000)]
    small = [HEADER, "7|20|1|aaaa|2023-2-1|1|0|1|1|0|0|\r", ""]
    d = write_files({"big.txt": big, "small.txt": small})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = {(os.path.basename(r.file_path), r.line_no): r.line
               for r in numbered_lines(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("big.txt", i + 1): line for i, line in enumerate(big)}
    want.update({("small.txt", i + 1): line for i, line in enumerate(small)})
    assert got == want


def test_numbering_reads_the_text_once_more_at_most(spark):
    d = write_files({"a.txt": [HEADER], "b.txt": [HEADER, ""]})
    plan = numbered_lines(spark, d)._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    assert [leaves.apply(i).getClass().getSimpleName() for i in range(leaves.size())].count("LogicalRelation") == 1


def test_lines_go_to_the_delivery_of_their_file(spark):
    d = tempfile.mkdtemp(prefix="remessa-text-")
    # Made-up lines for the test. Delivery 1 has two files, 2 is named twice in the manifest, 9 isn't there.
    for name, text in {"file_id=1/a.txt": "x\ny\n", "file_id=1/b.txt": "z", "file_id=2/a.txt": "\n\nu\n", "file_id=9/a.txt": "v\n",
                       "loose one.txt": "p\r\nq\n", "more/loose one.txt": "r\n", "unknown.txt": "s\n", "a.txt": ""}.items():
        os.makedirs(os.path.dirname(os.path.join(d, name)), exist_ok=True)
        with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    day = dt.date(2023, 2, 1), dt.datetime(2023, 2, 1, 5), None
    manifest = [(1, "a.txt"), (2, "a.txt"), (2, "a.txt"), (3, "loose one.txt"), (4, None), (None, "none.txt")]
    files = spark.createDataFrame([(i, name, "S1", *day) for i, name in manifest], S.FILES_SCHEMA)
    got = sorted(map(tuple, extract_lines_from_text(spark, f"{d}/*", files).union(
        extract_lines_from_text(spark, f"{d}/more", files)).collect()))
    assert got == sorted([(1, 1, "x"), (1, 2, "y"), (1, 1, "z"), *2 * [(2, 1, ""), (2, 2, ""), (2, 3, "u")],
                          (3, 1, "p\r"), (3, 2, "q"), *2 * [(3, 1, "r")]])
    # The name of an unassigned file that was delivered twice could mean either delivery.
    with open(os.path.join(d, "more", "a.txt"), "w", encoding="utf-8") as f:
        f.write("w\n")
    with pytest.raises(ValueError, match="a.txt"):
        extract_lines_from_text(spark, f"{d}/more", files)


def test_text_files_feed_the_ingest(spark):
    d = write_files({"a.txt": [HEADER, "1|10|1|aaaa|2023-02-01|1|0|2|3|0|0|"],
                     "b.txt": [HEADER, "1.5|10|1|aaaa|2023-02-01|1|0|2|3|0|0|"]})
    files = spark.createDataFrame(
        [(1, "a.txt", "S1", dt.date(2023, 2, 1), dt.datetime(2023, 2, 1, 5), 1),
         (2, "b.txt", "S1", dt.date(2023, 2, 1), dt.datetime(2023, 2, 1, 6), 1)], S.FILES_SCHEMA)
    lines = extract_lines_from_text(spark, d, files)
    rows, status = X.ingest_lines(lines, file_bound=2)
    assert [(r.file_id, r.line_no, r.cod) for r in rows.collect()] == [(1, 2, 1)]
    assert {r.file_id: r.rejected for r in status.collect()} == {1: False, 2: True}
