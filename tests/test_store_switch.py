"""Published tables when a run stops before, at and after the switch, with a reader open."""

from __future__ import annotations

import tempfile

import pytest
from remessa.sources import extract as X
from remessa.sources.store import TableStore
from remessa.sources.tables import customer_ref, extract_files, extract_lines


def values(df) -> list[int]:
    return sorted(r[0] for r in df.collect())


def test_readers_see_one_whole_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="remessa-store-"))
    store.publish(spark.range(3), "t")
    open_reader = store.read("t")
    version = store.write_version(spark.range(10, 14), "t")  # a run that stops here changes nothing
    assert values(store.read("t")) == [0, 1, 2]
    store.switch("t", version)
    assert values(store.read("t")) == [10, 11, 12, 13]
    assert values(open_reader) == [0, 1, 2]
    store.publish(spark.range(20, 21), "t")
    assert values(store.read("t")) == [20]


def test_written_headers_leave_one_scan_of_the_lines(spark, sf001):
    lines, bound = extract_lines(spark, sf001), extract_files(spark, sf001).count()
    heads = X.header_map(lines).checkpoint()
    plan = X.ingest_status(lines, bound, heads)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_outputs_switch_together_and_open_readers_finish(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="remessa-store-"))

    def rows(*values):
        return spark.createDataFrame(values, "n int, line string")

    def read():
        return store.read_outputs("t", rows((1, "a")).schema)

    def content(df):
        return sorted(tuple(r) for r in df.collect())

    assert content(read()) == []
    store.publish_outputs(rows((1, "a"), (2, "b"), (3, "c d/é")), "t", "line")
    open_reader = read()
    with monkeypatch.context() as stopped:  # a run that stops before the switch
        stopped.setattr(store, "switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.publish_outputs(rows((10, "a"), (20, "b")), "t", "line")
    assert content(read()) == [(1, "a"), (2, "b"), (3, "c d/é")]
    store.publish_outputs(rows((10, "a"), (20, "b")), "t", "line")
    assert content(read()) == [(3, "c d/é"), (10, "a"), (20, "b")]
    assert content(open_reader) == [(1, "a"), (2, "b"), (3, "c d/é")]
    with pytest.raises(ValueError):
        store.publish_outputs(read(), "t", "line")
