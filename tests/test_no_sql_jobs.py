"""Jobs whose results SQL does not state, checked by brute force, laws or error bounds."""

from __future__ import annotations

import collections
import math
import tempfile
import unicodedata

import pytest
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.operators import analytics as A
from remessa.operators import deliveries as D
from remessa.operators import lookup as L
from remessa.plans import deliveries as PD
from remessa.sources import extract as X
from remessa.sources.store import TableStore
from remessa.sources.tables import customer_ref, extract_files, extract_lines, raw_movements
from tests import extract_rules as ref


@pytest.fixture(scope="module")
def raw_rows(spark, sf001):
    return [r.asDict() for r in raw_movements(spark, sf001).collect()]


def _key(name):
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).split())


def test_similar_names_brute_force_and_case_law(spark, sf001):
    ref_df = customer_ref(spark, sf001)
    rows = [r for r in ref_df.collect() if r.cod is not None and r.nome_cliente is not None]
    groups = collections.defaultdict(list)
    for r in rows:
        groups[_key(r.nome_cliente)].append(r.cod)
    want = {k: (sorted(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2}
    got = {r.name_key: (list(r.codes), r.rows) for r in L.similar_customer_names(ref_df).collect()}
    assert got == want
    # Changing case, spacing and the Unicode form of every name changes nothing.
    shuffled = ref_df.withColumn("nome_cliente", F.concat(
        F.lit("  "), F.upper(F.regexp_replace("nome_cliente", " ", "   ")), F.lit(" ")))
    decomposed = spark.createDataFrame(
        [(r.cod, None if r.nome_cliente is None else unicodedata.normalize("NFD", r.nome_cliente),
          r.segmento) for r in shuffled.collect()], S.LOOKUP_SCHEMA)
    again = {r.name_key: (list(r.codes), r.rows) for r in L.similar_customer_names(decomposed).collect()}
    assert again == want


def test_customer_line_mix_brute_force(spark, sf001, raw_rows):
    want = {}
    for r in raw_rows:
        if r["cod"] is None:
            continue
        total, mix = want.setdefault(r["cod"], [0.0, {}])
        p = r["vlr_premio_cobra"] or 0.0
        want[r["cod"]][0] = total + p
        if r["cod_ra"] is not None:
            mix[r["cod_ra"]] = mix.get(r["cod_ra"], 0.0) + p
    got = {r.cod: (r.total_premium, dict(r.premium_by_line))
           for r in A.customer_line_mix(raw_movements(spark, sf001)).collect()}
    assert set(got) == set(want)
    for cod, (total, mix) in want.items():
        assert math.isclose(got[cod][0], total, rel_tol=1e-9, abs_tol=1e-6)
        assert set(got[cod][1]) == set(mix)
        for k, v in mix.items():
            assert math.isclose(got[cod][1][k], v, rel_tol=1e-9, abs_tol=1e-6)


def test_header_drift_brute_force(spark, data_root):
    for sf in ("sf0.01", "sf0.1", "odd"):
        d = f"{data_root}/{sf}"
        lines, files = extract_lines(spark, d), extract_files(spark, d)
        heads = {r.file_id: r.line for r in lines.where("line_no = 1").collect()}
        want = {}
        for f in files.collect():
            names = ref.split_line(ref.strip_cr(heads[f.file_id])) if f.file_id in heads else []
            if names and names[-1] == "":
                names = names[:-1]
            if names != S.EXTRACT_HEADER:
                shared_h = [n for n in names if n in S.EXTRACT_HEADER]
                shared_d = [n for n in S.EXTRACT_HEADER if n in names]
                want[f.file_id] = ([n for n in S.EXTRACT_HEADER if n not in names],
                                   [n for n in names if n not in S.EXTRACT_HEADER], shared_h != shared_d)
        got = {r.file_id: (list(r.missing), list(r.extra), r.reordered)
               for r in D.header_schema_drift(files, lines).collect()}
        assert got == want, sf


def test_merge_resent_equals_arrival_order_upserts(spark, data_root):
    d = f"{data_root}/sf0.1"
    lines, files = extract_lines(spark, d), extract_files(spark, d)
    rows, status = X.ingest_lines(lines, file_bound=files.count())
    st = {r.file_id: r.rejected for r in status.collect()}
    current = {}
    for f in sorted(files.collect(), key=lambda f: (f.received_at, f.file_id)):
        if st.get(f.file_id) is False:
            current[f.file_name] = f.file_id
    want = collections.Counter(r.file_id for r in rows.collect() if r.file_id in set(current.values()))
    merged = X.rows_of_files(lines, D.current_deliveries(files, status), files.count())
    got = collections.Counter(r.file_id for r in merged.collect())
    assert got == want


def test_ingest_new_files_law_and_rerun(spark, sf001):
    lines, files = extract_lines(spark, sf001), extract_files(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="remessa-incremental-"))
    cutoff = "2023-01-01 00:00:00"
    first = PD.append_new_files(lines, files, store, loaded_before=cutoff)
    got = collections.Counter((r.file_id, r.line_no) for r in first.collect())
    full, _ = X.ingest_lines(lines, file_bound=files.count())
    new_ids = {f.file_id for f in files.where(F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz"))
               .collect()}
    want = collections.Counter((r.file_id, r.line_no) for r in full.collect() if r.file_id in new_ids)
    assert got == want
    again = PD.append_new_files(lines, files, store, loaded_before=cutoff)
    assert again.count() == 0
