"""Remaining jobs: chains, incremental runs, sinks, per-column edits, profiles."""

from collections import Counter, defaultdict

import pytest

from lineweave.plans import jobs
from tests.conftest import data_dir
from tests.test_jobs import lines, typed


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_join_chain(spark, base):
    scores = defaultdict(list)
    for s in lines(base, "score1"):
        k = typed(s, "id", "bigint", True)
        if k is not None:
            scores[k].append(s)
    inq = defaultdict(list)
    for i in lines(base, "inquiry"):
        k = typed(i, "pessoa_id", "bigint")
        if k is not None:
            inq[k].append(i)
    want = Counter()
    for p in lines(base, "pessoa"):
        k = typed(p, "id", "bigint", True)
        if k is None:
            continue
        for s in scores.get(k, []):
            for i in inq.get(k, []):
                want[(k, typed(s, "score1", "bigint"), typed(i, "id", "bigint", True), typed(i, "amount", "double"))] += 1
    got = Counter((r["pessoa_id"], r["score1_score1"], r["inquiry_id"], r["inquiry_amount"]) for r in jobs.join_chain(spark, base).collect())
    assert got == want


def test_incremental_equals_full_run(spark, base):
    inc = Counter(tuple(r) for r in jobs.incremental_denormalize(spark, base).select("pessoa_line_id", "score1_line_id").collect())
    full = Counter()
    by = defaultdict(list)
    for s in lines(base, "score1"):
        k = typed(s, "id", "bigint", True)
        if k is not None:
            by[k].append(s["line_id"])
    for p in lines(base, "pessoa"):
        k = typed(p, "id", "bigint", True)
        for sl in by.get(k, []) if k is not None else []:
            full[(p["line_id"], sl)] += 1
    assert inc == full


def test_latest_inquiry(spark, base):
    best = {}
    for i in lines(base, "inquiry"):
        k = typed(i, "id", "bigint", True)
        if k is None:
            continue
        rank = (i["landed_at"], i["line_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, i["line_id"])
    got = {r["inquiry_id"]: r["line_id"] for r in jobs.latest_inquiry_version(spark, base).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_sinks_hold_exactly_the_parsed_rows(spark, base):
    parsed = sorted(tuple(r) for r in jobs.parse_json_lines(spark, base).collect())
    assert sorted(tuple(r) for r in jobs.write_table_job(spark, base).collect()) == parsed
    assert sorted(tuple(r) for r in jobs.append_to_table(spark, base).collect()) == parsed
    safe = sorted(tuple(r) for r in jobs.safe_replace_table(spark, base).collect())
    assert safe == [r for r in parsed if r[1] is not None]


def test_column_edit_jobs(spark, base):
    sc = {r["line_id"]: r for r in jobs.set_column(spark, base).collect()}
    for s in lines(base, "score1"):
        v = typed(s, "score1", "bigint")
        d = typed(s, "doc", "string")
        r = sc[s["line_id"]]
        assert r["score1_band"] == (None if v is None else v // 100)
        assert r["score1_doc"] == (None if d is None else d.strip(" "))
    em = {r["line_id"]: r["pessoa_email"] for r in jobs.replace_column(spark, base).collect()}
    for p in lines(base, "pessoa"):
        e = typed(p, "email", "string")
        assert em[p["line_id"]] == (None if e is None else e.lower())
    assert "pessoa_email" not in jobs.drop_column(spark, base).columns
    req = Counter((r["export"], r["field"]) for r in jobs.required_field_check(spark, base).collect())
    want = Counter()
    for export, fields in (("pessoa", (("id", "bigint", True, "pessoa_id"), ("nome", "string", False, "pessoa_nome"))), ("score1", (("id", "bigint", True, "score1_id"), ("score1", "bigint", False, "score1_score1")))):
        for r in lines(base, export):
            for f, t, key, col in fields:
                if typed(r, f, t, key) is None:
                    want[(export, col)] += 1
    assert req == want


def test_fold_and_profiles(spark, base):
    folded = {r["line_id"]: r for r in jobs.json_fold_objects(spark, base).collect()}
    assert folded and all(r["n_objects"] >= 2 for r in folded.values())
    for p in lines(base, "pessoa"):
        if len(p["objs"]) >= 2:
            assert folded[p["line_id"]]["pessoa_id"] == typed(p, "id", "bigint", True)
    est = {(r["export"], r["field"]): r["n_distinct"] for r in jobs.approx_distinct_keys(spark, base).collect()}
    for export, field, t, key in (("pessoa", "id", "bigint", True), ("score1", "id", "bigint", True), ("inquiry", "id", "bigint", True), ("inquiry", "pessoa_id", "bigint", False)):
        exact = len({typed(r, field, t, key) for r in lines(base, export)} - {None})
        assert abs(est[(export, field)] - exact) <= 0.05 * exact
    a = sorted(tuple(r) for r in jobs.sample_lines_for_audit(spark, base).collect())
    b = sorted(tuple(r) for r in jobs.sample_lines_for_audit(spark, base).collect())
    assert a == b
    n = sum(len(lines(base, e)) for e in ("pessoa", "score1", "inquiry"))
    assert abs(len(a) - 0.001 * n) <= 4 * (0.001 * n) ** 0.5 + 1
