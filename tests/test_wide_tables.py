"""Wide and nested person tables, compared with brute force over the typed lines."""

from collections import defaultdict

import pytest

from lineweave.operators.joins import merged_join
from lineweave.plans import jobs
from lineweave.sources import registry as R


def by_key(rows, key):
    found = defaultdict(list)
    for r in rows:
        if r[key] is not None:
            found[r[key]].append(r)
    return found


def test_score_regions(spark, sf0001):
    scores = by_key(R.load_export(spark, sf0001, "score1").collect(), "score1_id")
    cities = by_key(R.load_export(spark, sf0001, "city").collect(), "city_id")
    expected = [
        (p.line_id, s.line_id, p.pessoa_id, p.pessoa_nome, p.pessoa_doc if s.score1_doc is None else s.score1_doc)
        + (p.pessoa_score, s.score1_score1, p.pessoa_city_id, c.city_nome, c.city_uf)
        for p in R.load_export(spark, sf0001, "pessoa").collect()
        for s in scores.get(p.pessoa_id, [])
        for c in cities.get(p.pessoa_city_id, [])
    ]
    found = [tuple(r) for r in jobs.denormalize_score_regions(spark, sf0001).collect()]
    assert expected and sorted(found, key=str) == sorted(expected, key=str)


def test_person_profiles(spark, sf0001):
    scores = by_key(R.load_export(spark, sf0001, "score1").orderBy("line_id").collect(), "score1_id")
    inquiries = by_key(jobs.latest_inquiry_version(spark, sf0001).orderBy("inquiry_id").collect(), "inquiry_pessoa_id")
    persons = {p.pessoa_id: p for p in jobs.latest_person_version(spark, sf0001).collect()}
    rows = by_key(jobs.person_profiles(spark, sf0001).orderBy("pessoa_id", "chunk").collect(), "pessoa_id")
    assert rows.keys() == persons.keys()
    for key, copies in rows.items():
        p = persons[key]
        assert [r.chunk for r in copies] == list(range(len(copies)))
        assert all((r.pessoa_nome, r.pessoa_doc, r.pessoa_score) == (p.pessoa_nome, p.pessoa_doc, p.pessoa_score) for r in copies)
        assert [s for r in copies for s in r.scores or []] == [(s.score1_scored_at, s.score1_score1, s.score1_bureau_id) for s in scores.get(key, [])]
        assert [i for r in copies for i in r.inquiries or []] == [(i.inquiry_at, i.inquiry_amount, i.inquiry_id) for i in inquiries.get(key, [])]


def test_merged_join_refuses_clashing_types(spark):
    with pytest.raises(TypeError):
        merged_join(spark.sql("SELECT 1 AS k, 'a' AS v"), spark.sql("SELECT 1 AS k, 2 AS v"), "k", "k")
