"""Jobs checked against brute-force Python over the same landed lines (sf0.01)."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lineweave.plans import jobs
from tests import model_parse as ref
from tests.conftest import data_dir

BASE = None


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


_CACHE: dict = {}


def lines(base, export):
    key = (base, export)
    if key not in _CACHE:
        rows = pq.read_table(f"{base}/{export}_export.parquet").to_pylist()
        for r in rows:
            r["objs"] = ref.objects(r["line"])
            r["f"] = ref.fold(r["line"])
            r["landed_at"] = r["landed_at"].replace(tzinfo=None)
        _CACHE[key] = rows
    return _CACHE[key]


def typed(row, field, t, key=False):
    return ref.to_type(row["f"].get(field), t, key=key)


def multiset(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


def test_denormalize_etl(spark, base):
    out = jobs.denormalize_etl(spark, base)
    scores = defaultdict(list)
    for s in lines(base, "score1"):
        sid = typed(s, "id", "bigint", True)
        if sid is not None:
            scores[sid].append(typed(s, "score1", "bigint"))
    want = Counter()
    for p in lines(base, "pessoa"):
        pid = typed(p, "id", "bigint", True)
        for sc in scores.get(pid, []) if pid is not None else []:
            want[(pid, typed(p, "nome", "string"), typed(p, "doc", "string"), typed(p, "score", "bigint"), sc)] += 1
    cols = ["pessoa_id", "pessoa_nome", "pessoa_doc", "pessoa_score", "score1_score1"]
    assert out.columns == cols
    assert multiset(out.collect(), cols) == want


def test_inner_join_and_fanout(spark, base):
    inq = defaultdict(list)
    for i in lines(base, "inquiry"):
        k = typed(i, "pessoa_id", "bigint")
        if k is not None:
            inq[k].append(i["line_id"])
    want = Counter()
    n_left = Counter()
    for p in lines(base, "pessoa"):
        pid = typed(p, "id", "bigint", True)
        if pid is None:
            continue
        n_left[pid] += 1
        for lid in inq.get(pid, []):
            want[(p["line_id"], lid)] += 1
    got = jobs.inner_join(spark, base).collect()
    assert multiset(got, ["pessoa_line_id", "inquiry_line_id"]) == want
    fan = {r["key"]: r for r in jobs.join_fanout_profile(spark, base).collect()}
    total = sum(n_left[k] * len(v) for k, v in inq.items() if k in n_left)
    assert set(fan) == {k for k in inq if k in n_left}
    for k, r in fan.items():
        assert r["n_pairs"] == n_left[k] * len(inq[k])
        assert abs(r["share"] - r["n_pairs"] / total) < 1e-12
    est = jobs.approx_join_size(spark, base).first()["est_pairs"]
    assert abs(est - total) <= 0.1 * total


def test_quarantine_and_keyed_load_partition_lines(spark, base):
    q = jobs.quarantine_unkeyed_lines(spark, base).collect()
    got = {(r["export"], r["line_id"]): r["reason"] for r in q}
    want = {}
    for export in ("pessoa", "score1", "inquiry"):
        for r in lines(base, export):
            if typed(r, "id", "bigint", True) is not None:
                continue
            if not r["objs"]:
                reason = "no_object"
            elif not any(obj.get("id") is not None for obj in r["objs"]):
                reason = "missing"
            else:
                reason = "not_integer"
            want[(export, r["line_id"])] = reason
    assert got == want
    keyed = jobs.load_keyed_table(spark, base).count()
    assert keyed + sum(1 for k in want if k[0] == "score1") == len(lines(base, "score1"))


def test_malformed_kinds(spark, base):
    got = {(r["export"], r["line_id"]): (r["kind"], r["n_objects"]) for r in jobs.json_malformed_lines(spark, base).collect()}
    want = {}
    for export in ("pessoa", "score1", "inquiry"):
        for r in lines(base, export):
            text = r["line"]
            n = len(r["objs"])
            if text.strip(" \t\r\n\x0b\x0c") == "":
                kind = "blank"
            elif n == 0:
                kind = "no_object"
            elif n > 1:
                kind = "multiple"
            else:
                s = text.strip(" \t\r\n")
                try:
                    import json

                    ok = s.startswith("{") and isinstance(json.loads(s), dict)
                except ValueError:
                    ok = False
                if ok:
                    continue
                kind = "extra_text"
            want[(export, r["line_id"])] = (kind, n)
    assert got == want


def test_nested_split_and_flatten(spark, base):
    children = defaultdict(list)
    for i in lines(base, "inquiry"):
        k = typed(i, "pessoa_id", "bigint")
        if k is not None:
            children[k].append((typed(i, "id", "bigint", True), i["line_id"]))
    for k in children:
        children[k].sort(key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1]))
    prof = {(r["pessoa_line_id"], r["chunk"]): r for r in jobs.split_repeated(spark, base).collect()}
    want = {}
    for p in lines(base, "pessoa"):
        pid = typed(p, "id", "bigint", True)
        if pid is None:
            continue
        kids = children.get(pid, [])
        n = len(kids)
        last = max(n - 2, 0) // 1000
        for c in range(last + 1):
            part = kids[0:1001] if c == 0 else kids[1000 * c + 1 : 1000 * c + 1001]
            want[(p["line_id"], c)] = (len(part), part[0][1] if part else None, part[-1][1] if part else None)
    assert {k: (r["n_children"], r["first_inquiry_line_id"], r["last_inquiry_line_id"]) for k, r in prof.items()} == want
    assert max(v[0] for v in want.values()) == 1001 and any(k[1] > 0 for k in want)
    nested = jobs.nested_person_inquiries(spark, base).collect()
    for r in nested:
        assert r["inquiries"] is None or 0 < len(r["inquiries"]) <= 1001
    flat = jobs.flatten_rows(spark, base).count()
    assert flat == jobs.inner_join(spark, base).count()


def test_latest_person_version(spark, base):
    best = {}
    for p in lines(base, "pessoa"):
        pid = typed(p, "id", "bigint", True)
        if pid is None:
            continue
        u = typed(p, "updated_at", "timestamp")
        rank = (u is not None, u or 0, p["line_id"]) if u is not None else (False, 0, p["line_id"])
        if pid not in best or rank > best[pid][0]:
            best[pid] = (rank, p["line_id"])
    got = {r["pessoa_id"]: r["line_id"] for r in jobs.latest_person_version(spark, base).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_doc_groups(spark, base):
    ids = set()
    by_doc = defaultdict(set)
    for p in lines(base, "pessoa"):
        pid = typed(p, "id", "bigint", True)
        if pid is None:
            continue
        ids.add(pid)
        d = typed(p, "doc", "string")
        if d is not None:
            by_doc[d].add(pid)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for group in by_doc.values():
        g = sorted(group)
        for other in g[1:]:
            a, b = find(g[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for i in ids:
        comps[find(i)].append(i)
    want = {i: (min(c), len(c)) for c in comps.values() for i in c}
    got = {r["pessoa_id"]: (r["group_id"], r["group_size"]) for r in jobs.doc_linked_person_groups(spark, base).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_file_summary(spark, base):
    got = {r["file_name"]: r for r in jobs.export_file_summary(spark, base).collect()}
    import re

    for export in ("pessoa", "inquiry", "city"):
        per = defaultdict(list)
        for r in lines(base, export):
            per[r["file_name"]].append(r)
        for name, rows in per.items():
            g = got[name]
            ids = [typed(r, "id", "bigint", True) for r in rows]
            assert g["n_lines"] == len(rows)
            assert g["n_blank"] == sum(1 for r in rows if re.fullmatch(r"[ \t\n\x0b\f\r]*", r["line"]))
            assert g["n_unkeyed"] == sum(1 for i in ids if i is None)
            assert g["n_ids"] == len({i for i in ids if i is not None})
            assert g["n_texts"] == len({r["line"] for r in rows})


def test_late_versions(spark, base):
    rows = []
    for p in lines(base, "pessoa"):
        pid = typed(p, "id", "bigint", True)
        u = typed(p, "updated_at", "timestamp")
        if pid is not None and u is not None:
            rows.append((p["line_id"], pid, u, p["landed_at"]))
    by = defaultdict(list)
    for r in rows:
        by[r[1]].append(r)
    want = {}
    for r in rows:
        earlier = [o[2] for o in by[r[1]] if o[3] < r[3]]
        if earlier and max(earlier) > r[2]:
            want[r[0]] = max(earlier)
    got = {r["line_id"]: r["newest_updated_at"] for r in jobs.late_version_report(spark, base).collect()}
    assert got == want


def test_hot_keys_and_quantiles(spark, base):
    ids = [typed(i, "pessoa_id", "bigint") for i in lines(base, "inquiry")]
    ids = [i for i in ids if i is not None]
    c = Counter(ids)
    got = {r["pessoa_id"]: r["share"] for r in jobs.approx_hot_keys(spark, base).collect()}
    for k, n in c.items():
        share = n / len(ids)
        if share >= 0.01:
            assert k in got and abs(got[k] - share) <= 0.05 * share
        if share < 0.005:
            assert k not in got
    scores = sorted(v for v in (typed(p, "score", "bigint") for p in lines(base, "pessoa")) if v is not None)
    q = {(r["column"], r["q"]): r["value"] for r in jobs.approx_value_quantiles(spark, base).collect()}
    for qq in (0.25, 0.5, 0.75, 0.99):
        v = q[("pessoa_score", qq)]
        lo = sum(1 for s in scores if s < v)
        hi = sum(1 for s in scores if s <= v)
        target = qq * len(scores)
        assert lo - 0.01 * len(scores) <= target <= hi + 0.01 * len(scores)
