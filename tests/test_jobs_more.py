"""More jobs checked against brute-force Python over the landed lines (sf0.01)."""

import json
import math
import re
from collections import Counter, defaultdict

import pytest

from lineweave.plans import jobs
from tests import model_parse as ref
from tests.conftest import data_dir
from tests.test_jobs import lines, typed


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def _jtype(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, ref._Num):
        if re.fullmatch(r"-?(0|[1-9][0-9]*)", v):
            return "integer" if -(2**63) <= int(v) < 2**63 else "big"
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def test_json_scalar_typing(spark, base):
    want = Counter()
    for r in lines(base, "inquiry"):
        for k, v in r["f"].items():
            t = _jtype(v)
            if t == "big":
                continue
            if t == "float" and not math.isfinite(float(v)):
                continue
            want[(r["line_id"], k, t)] += 1
    got = Counter((r["line_id"], r["field"], r["json_type"]) for r in jobs.json_scalar_typing(spark, base).collect())
    assert got == want


def test_infer_schema_and_profile(spark, base):
    got = {(r["export"], r["field"]): (r["type"], r["n_values"]) for r in jobs.infer_export_schema(spark, base).collect()}
    prof = Counter()
    for (e, f), v in got.items():
        assert v[1] > 0
    for export in ("pessoa", "score1", "inquiry", "city", "segment", "bureau"):
        types = defaultdict(list)
        for r in lines(base, export):
            for k, v in r["f"].items():
                types[k].append(_jtype(v))
            if export in ("pessoa", "score1", "inquiry"):
                last = {}
                for obj in r["objs"]:
                    for k, v in obj.items():
                        last[k] = v
                for k, v in last.items():
                    t = _jtype(v)
                    prof[(export, k, "float" if t == "big" else t)] += 1
        for k, ts in types.items():
            if all(t == "integer" for t in ts):
                want = "bigint"
            elif all(t in ("integer", "float", "big") for t in ts):
                want = "double"
            elif all(t == "boolean" for t in ts):
                want = "boolean"
            else:
                want = "string"
            assert got[(export, k)] == (want, len(ts)), (export, k)
    assert len(got) == sum(1 for e in ("pessoa", "score1", "inquiry", "city", "segment", "bureau") for _ in {k for r in lines(base, e) for k in r["f"]})
    got_prof = Counter({(r["export"], r["field"], r["json_type"]): r["n_lines"] for r in jobs.field_type_profile(spark, base).collect()})
    assert got_prof == prof


def test_case_variants_and_duplicate_keys(spark, base):
    got = {(r["export"], r["field_a"], r["field_b"]): (r["n_a"], r["n_b"]) for r in jobs.case_variant_fields(spark, base).collect()}
    want = {}
    for export in ("pessoa", "score1", "inquiry", "city", "segment", "bureau"):
        n = Counter(k for r in lines(base, export) for k in r["f"])
        for a in n:
            for b in n:
                if a < b and a.lower() == b.lower():
                    want[(export, a, b)] = (n[a], n[b])
    assert got == want and want
    dup = {(r["export"], r["id"]): (r["n_lines"], r["n_texts"]) for r in jobs.duplicate_key_report(spark, base).collect()}
    wantd = {}
    for export in ("pessoa", "score1", "inquiry"):
        by = defaultdict(list)
        for r in lines(base, export):
            i = typed(r, "id", "bigint", True)
            if i is not None:
                by[i].append(r["line"])
        for i, ls in by.items():
            if len(ls) >= 2:
                wantd[(export, i)] = (len(ls), len(set(ls)))
    assert dup == wantd


def _dim(base, export):
    out = {}
    for r in lines(base, export):
        out[typed(r, "id", "bigint", True)] = typed(r, "nome", "string")
    return out


def _decode(v, dim):
    if v is None:
        return None
    label = dim.get(v)
    return label if label is not None else str(v)


def test_lookups(spark, base):
    city, segment, bureau = _dim(base, "city"), _dim(base, "segment"), _dim(base, "bureau")
    got = {r["line_id"]: r["pessoa_city_id"] for r in jobs.lookup_decode(spark, base).collect()}
    want = {r["line_id"]: _decode(typed(r, "city_id", "bigint"), city) for r in lines(base, "pessoa")}
    assert got == want
    many = {r["line_id"]: (r["pessoa_city_id"], r["pessoa_segment_id"]) for r in jobs.lookup_decode_many(spark, base).collect()}
    assert many == {
        r["line_id"]: (_decode(typed(r, "city_id", "bigint"), city), _decode(typed(r, "segment_id", "bigint"), segment))
        for r in lines(base, "pessoa")
    }
    misses = {(r["column"], r["id"]): r["n_lines"] for r in jobs.lookup_miss_report(spark, base).collect()}
    wantm = Counter()
    for col, export, field, dim in (
        ("pessoa_city_id", "pessoa", "city_id", city),
        ("pessoa_segment_id", "pessoa", "segment_id", segment),
        ("score1_bureau_id", "score1", "bureau_id", bureau),
        ("inquiry_bureau_id", "inquiry", "bureau_id", bureau),
    ):
        for r in lines(base, export):
            v = typed(r, field, "bigint")
            if v is not None and v not in dim:
                wantm[(col, v)] += 1
    assert misses == dict(wantm)
    check = {(r["dimension"], r["id"], r["problem"]): r["n_lines"] for r in jobs.lookup_table_check(spark, base).collect()}
    wantc = {}
    for d in ("city", "segment", "bureau"):
        ids = Counter(typed(r, "id", "bigint", True) for r in lines(base, d))
        for r in lines(base, d):
            if typed(r, "nome", "string") is None:
                k = (d, typed(r, "id", "bigint", True), "null_label")
                wantc[k] = wantc.get(k, 0) + 1
        for i, n in ids.items():
            if n >= 2:
                wantc[(d, i, "repeated_id")] = n
    assert check == wantc


def test_denormalize_with_lookups_and_latest(spark, base):
    city, segment, bureau = _dim(base, "city"), _dim(base, "segment"), _dim(base, "bureau")
    scores = defaultdict(list)
    for s in lines(base, "score1"):
        sid = typed(s, "id", "bigint", True)
        if sid is not None:
            scores[sid].append(s)
    want = Counter()
    for p in lines(base, "pessoa"):
        pid = typed(p, "id", "bigint", True)
        for s in scores.get(pid, []) if pid is not None else []:
            want[
                (
                    pid,
                    typed(p, "nome", "string"),
                    typed(p, "doc", "string"),
                    typed(p, "score", "bigint"),
                    _decode(typed(p, "city_id", "bigint"), city),
                    _decode(typed(p, "segment_id", "bigint"), segment),
                    typed(s, "score1", "bigint"),
                    _decode(typed(s, "bureau_id", "bigint"), bureau),
                )
            ] += 1
    got = Counter(tuple(r) for r in jobs.denormalize_with_lookups(spark, base).collect())
    assert got == want
    latest = {r["pessoa_id"]: r["line_id"] for r in jobs.latest_person_version(spark, base).collect()}
    first_text = {}
    for s in lines(base, "score1"):
        if typed(s, "id", "bigint", True) is None:
            continue
        if s["line"] not in first_text or s["line_id"] < first_text[s["line"]]["line_id"]:
            first_text[s["line"]] = s
    wantl = Counter()
    for s in first_text.values():
        sid = typed(s, "id", "bigint", True)
        if sid in latest:
            wantl[(sid, latest[sid], s["line_id"])] += 1
    gotl = Counter((r["pessoa_id"], r["line_id"], r["score1_line_id"]) for r in jobs.denormalize_latest(spark, base).collect())
    assert gotl == wantl


def test_cogroup_merge_unmatched_mismatch(spark, base):
    left = defaultdict(list)
    right = defaultdict(list)
    for p in lines(base, "pessoa"):
        k = typed(p, "id", "bigint", True)
        if k is not None:
            left[k].append(p)
    for s in lines(base, "score1"):
        k = typed(s, "id", "bigint", True)
        if k is not None:
            right[k].append(s)
    got = {r["key"]: (r["n_left"], r["n_right"], list(r["left_line_ids"]), list(r["right_line_ids"])) for r in jobs.cogroup(spark, base).collect()}
    want = {
        k: (
            len(left.get(k, [])),
            len(right.get(k, [])),
            sorted(x["line_id"] for x in left.get(k, [])),
            sorted(x["line_id"] for x in right.get(k, [])),
        )
        for k in set(left) | set(right)
    }
    assert got == want
    un = {(r["key"], r["side"]): r["n_lines"] for r in jobs.unmatched_join_keys(spark, base).collect()}
    wantu = {(k, "pessoa"): len(v) for k, v in left.items() if k not in right}
    wantu.update({(k, "score1"): len(v) for k, v in right.items() if k not in left})
    assert un == wantu
    mm = Counter((r["pessoa_line_id"], r["score1_line_id"]) for r in jobs.doc_mismatch_report(spark, base).collect())
    wantmm = Counter()
    for k, ps in left.items():
        for p in ps:
            for s in right.get(k, []):
                a, b = typed(p, "doc", "string"), typed(s, "doc", "string")
                if a is not None and b is not None and a != b:
                    wantmm[(p["line_id"], s["line_id"])] += 1
    assert mm == wantmm
    merged = {(r["left_line_id"], r["right_line_id"]): r for r in jobs.merge_columns(spark, base).collect()}
    wantg = {}
    for k, ps in left.items():
        olds = [p for p in ps if p["landed_at"].year == 2025]
        news = [p for p in ps if p["landed_at"].year == 2026]
        for a in olds:
            for b in news:
                vals = {}
                for f, t in (("nome", "string"), ("score", "bigint"), ("city_id", "bigint"), ("email", "string")):
                    nb = typed(b, f, t)
                    vals[f] = nb if nb is not None else typed(a, f, t)
                wantg[(a["line_id"], b["line_id"])] = vals
    assert set(merged) == set(wantg)
    for k, v in wantg.items():
        r = merged[k]
        assert (r["pessoa_nome"], r["pessoa_score"], r["pessoa_city_id"], r["pessoa_email"]) == (v["nome"], v["score"], v["city_id"], v["email"])


def test_conform_types(spark, base):
    got = {r["line_id"]: r for r in jobs.conform_types(spark, base).collect()}
    df = jobs.conform_types(spark, base)
    assert not df.schema["inquiry_id"].nullable
    assert df.schema["inquiry_amount"].metadata.get("comment")
    want = {}
    for r in lines(base, "inquiry"):
        v = r["f"].get("id")
        if v is None or isinstance(v, bool):
            continue
        text = str(v)
        if not re.fullmatch(r"[+-]?[0-9]+", text) or not (-(2**63) <= int(text) < 2**63):
            continue
        want[r["line_id"]] = int(text)
    assert {k: r["inquiry_id"] for k, r in got.items()} == want


def test_split_two_lists_and_projected_children(spark, base):
    inq = defaultdict(list)
    for i in lines(base, "inquiry"):
        k = typed(i, "pessoa_id", "bigint")
        if k is not None:
            inq[k].append(i)
    sc = defaultdict(list)
    for s in lines(base, "score1"):
        k = typed(s, "id", "bigint", True)
        if k is not None:
            sc[k].append(s)
    want = {}
    for p in lines(base, "pessoa"):
        pid = typed(p, "id", "bigint", True)
        if pid is None:
            continue
        a, b = len(inq.get(pid, [])), len(sc.get(pid, []))
        n = max(a, b)
        for c in range(max(n - 2, 0) // 1000 + 1):
            lo, hi = (0, 1001) if c == 0 else (1000 * c + 1, 1000 * c + 1001)
            want[(p["line_id"], c)] = (max(0, min(a, hi) - lo), max(0, min(b, hi) - lo))
    got = {(r["pessoa_line_id"], r["chunk"]): (r["n_inquiries"], r["n_scores"]) for r in jobs.split_two_lists(spark, base).collect()}
    assert got == want
    proj = jobs.project_nested(spark, base)
    assert proj.columns == ["pessoa_line_id", "position", "inquiry_at", "inquiry_amount", "inquiry_channel"]
    rows = proj.collect()
    per = Counter(r["pessoa_line_id"] for r in rows)
    assert all(r["inquiry_channel"] is None for r in rows)
    positions = defaultdict(list)
    for r in rows:
        positions[r["pessoa_line_id"]].append(r["position"])
    for pl, ps in positions.items():
        assert sorted(ps) == list(range(1, len(ps) + 1))
    assert sum(per.values()) == jobs.inner_join(spark, base).count()
