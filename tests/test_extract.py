"""The extract jobs agree with a plain-Python reading of the rules on whole tables."""

from __future__ import annotations

import math
import os

import pytest

from remessa import schema as S
from remessa.operators import deliveries as D
from remessa.sources import extract as X
from remessa.sources.tables import extract_files, extract_lines
from tests import extract_rules as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root, spark):
    d = os.path.join(data_root, request.param)
    lines = extract_lines(spark, d)
    files = extract_files(spark, d)
    parsed = ref.parse_all([tuple(r) for r in lines.collect()])
    return d, lines, files, parsed


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


def test_parse_fields(tables):
    _, lines, _, parsed = tables
    got = {(r.file_id, r.line_no): r for r in X.parse_fields(lines).collect()}
    want = {(fid, no): texts for fid, (_, rows) in parsed.items() for no, _, texts, _, _, _ in rows}
    assert set(got) == set(want)
    for k, texts in want.items():
        for c in S.RAW_COLUMNS:
            assert got[k][c] == texts[c], (k, c, got[k][c], texts[c])


def test_ingest_rows_and_status(tables):
    _, lines, files, parsed = tables
    rows, status = X.ingest_lines(lines, file_bound=files.count())
    reasons = {fid: ref.file_reason(m, rs) for fid, (m, rs) in parsed.items()}
    got_status = {r.file_id: r.reason for r in status.collect()}
    assert got_status == reasons
    want = {(fid, no): typed for fid, (m, rs) in parsed.items() if reasons[fid] is None
            for no, _, _, typed, _, _ in rs}
    got = {(r.file_id, r.line_no): r for r in rows.collect()}
    assert set(got) == set(want)
    for k, typed in want.items():
        for c in S.RAW_COLUMNS:
            assert _same(got[k][c], typed[c]), (k, c, got[k][c], typed[c])


def test_quarantine(tables):
    _, lines, _, parsed = tables
    got = {(r.file_id, r.line_no): (r.line, r.problem)
           for r in D.quarantine_lines(X.typed_lines(lines)).collect()}
    want = {(fid, no): (line, problem) for fid, (m, rs) in parsed.items() if not m
            for no, line, _, _, _, problem in rs if problem}
    assert got == want


def test_file_load_status_covers_every_delivery(tables):
    _, lines, files, parsed = tables
    _, status = X.ingest_lines(lines, file_bound=files.count())
    out = {r.file_id: r for r in D.file_load_status(files, status).collect()}
    assert set(out) == {r.file_id for r in files.select("file_id").collect()}
    for fid, r in out.items():
        if fid in parsed and ref.file_reason(*parsed[fid]) is None:
            assert r.status == "loaded" and r.rows_loaded == len(parsed[fid][1])
        else:
            assert r.status == "rejected" and r.rows_loaded == 0 and r.reason


def test_late_rows_by_file(tables):
    _, lines, files, parsed = tables
    import datetime as dt
    biz = {r.file_id: r.business_date for r in files.collect()}
    got = {r.file_id: (r.data_rows, r.late_rows, r.unparsed_dates)
           for r in D.late_rows_by_file(files, lines).collect()}
    for fid, bd in biz.items():
        rows = parsed.get(fid, ([], []))[1]
        late = sum(1 for _, _, texts, typed, _, _ in rows
                   if typed[S.DATE_COLUMN] is not None
                   and typed[S.DATE_COLUMN].date() < bd - dt.timedelta(days=30))
        bad = sum(1 for _, _, texts, typed, _, _ in rows
                  if texts[S.DATE_COLUMN] is not None and typed[S.DATE_COLUMN] is None)
        assert got[fid] == (len(rows), late, bad), fid


def test_rejection_rate_by_sender(tables):
    _, lines, files, parsed = tables
    _, status = X.ingest_lines(lines, file_bound=files.count())
    got = {r.sender: (r.files, r.rejected_files, r.rejected_share)
           for r in D.rejection_rate_by_sender(files, D.file_load_status(files, status)).collect()}
    want = {}
    for f in files.collect():
        n, bad = want.get(f.sender, (0, 0))
        rejected = f.file_id not in parsed or ref.file_reason(*parsed[f.file_id]) is not None
        want[f.sender] = (n + 1, bad + int(rejected))
    assert {k: v[:2] for k, v in got.items()} == want
    for k, (n, bad, share) in got.items():
        assert math.isclose(share, bad / n)


def test_daily_load_summary_and_rejection_reasons(tables):
    _, lines, files, parsed = tables
    _, status = X.ingest_lines(lines, file_bound=files.count())
    summary = {r.business_date: (r.deliveries, r.loaded, r.rejected, r.rows_loaded)
               for r in D.daily_load_summary(files, D.file_load_status(files, status)).collect()}
    want, reasons = {}, {}
    for f in files.collect():
        reason = ref.file_reason(*parsed[f.file_id]) if f.file_id in parsed else "missing column COD"
        rows = len(parsed[f.file_id][1]) if reason is None else 0
        d, ok, bad, n = want.get(f.business_date, (0, 0, 0, 0))
        want[f.business_date] = (d + 1, ok + (reason is None), bad + (reason is not None), n + rows)
        if reason is not None:
            c, senders, held = reasons.get(reason, (0, set(), 0))
            lines_held = len(parsed[f.file_id][1]) if f.file_id in parsed else 0
            reasons[reason] = (c + 1, senders | {f.sender}, held + lines_held)
    assert summary == want
    got = {r.reason: (r.deliveries, r.senders, r.lines_held_back)
           for r in D.rejection_reasons(files, status).collect()}
    assert got == {k: (c, len(s), h) for k, (c, s, h) in reasons.items()}


def test_sender_quality_trend(tables):
    import datetime as dt
    _, lines, files, parsed = tables
    want = {}
    for f in files.collect():
        week = (f.received_at - dt.timedelta(days=f.received_at.weekday())).date()
        missing, rows = parsed.get(f.file_id, (list(S.EXTRACT_HEADER), []))
        rejected = f.file_id not in parsed or ref.file_reason(missing, rows) is not None
        late = (f.received_at - dt.datetime.combine(f.business_date, dt.time())) > dt.timedelta(hours=48)
        quarantined = 0 if missing else sum(1 for r in rows if r[5])
        d, rj, lt, q = want.get((f.sender, week), (0, 0, 0, 0))
        want[(f.sender, week)] = (d + 1, rj + rejected, lt + late, q + quarantined)
    got = {(r.sender, r.week): (r.deliveries, r.rejected, r.late, r.quarantined_lines)
           for r in D.sender_quality_trend(files, lines).collect()}
    assert got == want
