"""Reports along time, compared with brute force over the typed lines."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lineweave.plans import denormalize, jobs, timelines
from lineweave.sources import registry as R
from lineweave.sources.exports import read_landing_table

MONTH = timedelta(days=30)


@pytest.fixture(scope="module")
def scores(spark, sf0001):
    return R.load_export(spark, sf0001, "score1").collect()


@pytest.fixture(scope="module")
def inquiries(spark, sf0001):
    """The last landed line of every inquiry."""
    last = {}
    for r in R.load_export(spark, sf0001, "inquiry", keep=("line_id", "landed_at")).collect():
        if r.inquiry_id is not None:
            last[r.inquiry_id] = max(last.get(r.inquiry_id, r), r, key=lambda x: (x.landed_at, x.line_id))
    return list(last.values())


def test_score_history(spark, sf0001, scores):
    names = {r.bureau_id: r.bureau_nome for r in R.load_export(spark, sf0001, "bureau").collect()}
    by_person = defaultdict(list)
    for r in scores:
        if r.score1_id is not None:
            by_person[r.score1_id].append(r)
    expected = set()
    for person, rows in by_person.items():
        rows.sort(key=lambda r: (r.score1_scored_at is None, r.score1_scored_at or 0, r.line_id))
        for i, r in enumerate(rows, 1):
            bureau = None if r.score1_bureau_id is None else names.get(r.score1_bureau_id) or str(r.score1_bureau_id)
            expected.add((r.line_id, person, i, r.score1_scored_at, r.score1_score1, bureau))
    found = [tuple(r) for r in jobs.person_score_history(spark, sf0001).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_version_intervals(spark, sf0001):
    versions = defaultdict(dict)
    for r in R.load_export(spark, sf0001, "pessoa").collect():
        if r.pessoa_id is not None and r.pessoa_updated_at is not None:
            versions[r.pessoa_id][r.pessoa_updated_at] = max(r.line_id, versions[r.pessoa_id].get(r.pessoa_updated_at, -1))
    expected = set()
    for person, lines in versions.items():
        times = sorted(lines)
        expected |= {(person, a, b, lines[a]) for a, b in zip(times, [*times[1:], None])}
    found = jobs.person_version_intervals(spark, sf0001).collect()
    assert len(found) == len(expected) and {tuple(r)[:4] for r in found} == expected


def test_daily_volume(spark, sf0001, inquiries):
    expected = Counter()
    for r in inquiries:
        reason = None if r.inquiry_reason is None else r.inquiry_reason.lower().rstrip(" ")
        expected[r.inquiry_at and r.inquiry_at.date(), r.inquiry_bureau_id, reason] += 1
    found = {tuple(r)[:3]: r.n_inquiries for r in jobs.inquiry_daily_volume(spark, sf0001).collect()}
    assert found == dict(expected)


def test_score_at_inquiry(spark, sf0001, scores, inquiries):
    by_person = defaultdict(list)
    for r in scores:
        if None not in (r.score1_id, r.score1_score1, r.score1_scored_at):
            by_person[r.score1_id].append((r.score1_scored_at, r.line_id, r.score1_score1))
    expected = {}
    for r in inquiries:
        earlier = [s for s in by_person[r.inquiry_pessoa_id] if r.inquiry_at and s[0] <= r.inquiry_at]
        expected[r.inquiry_id] = max(earlier, default=(None, None, None))
    found = jobs.score_at_inquiry(spark, sf0001).collect()
    assert len(found) == len(expected)
    assert {r.inquiry_id: (r.scored_at, r.score1_line_id, r.score) for r in found} == expected
    assert any(r.score is not None for r in found) and any(r.score is None for r in found)


def test_inquiry_velocity(spark, sf0001, inquiries):
    by_person = defaultdict(list)
    for r in inquiries:
        if r.inquiry_pessoa_id is not None and r.inquiry_at is not None:
            by_person[r.inquiry_pessoa_id].append(r)
    expected = {r.inquiry_id: sum(r.inquiry_at - MONTH < o.inquiry_at <= r.inquiry_at for o in rows) for rows in by_person.values() for r in rows}
    found = jobs.inquiry_velocity(spark, sf0001).collect()
    assert len(found) == len(expected) and {r.inquiry_id: r.n_30d for r in found} == expected


def test_inquiry_rates_read_each_row_once(spark):
    """Busy persons cost no more per inquiry: no window adds up the 30 days of each row anew."""
    times = [datetime(2025, 1, 1) + timedelta(days=d, seconds=s) for d in (0, 17, 30, 47, 60, 77) for s in (0, 0, 1)]
    rows = [(i, person, at) for i, (person, at) in enumerate((p, t) for p in (1, 2) for t in times[p:])]
    inquiries = spark.createDataFrame(rows, "inquiry_id bigint, inquiry_pessoa_id bigint, inquiry_at timestamp")
    rates = timelines.inquiry_rates(inquiries)
    expected = {i: sum(q == p and at - MONTH < t <= at for _, q, t in rows) for i, p, at in rows}
    assert {r.inquiry_id: r.n_30d for r in rates.collect()} == expected
    starts = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", rates._jdf.queryExecution().optimizedPlan().toString())
    assert starts and set(starts) == {"unboundedpreceding$()"}


def test_hot_key_of_the_join_chain_is_split(spark, sf0001, monkeypatch):
    """The account that holds a tenth of all inquiries is dealt over many of the last join's tasks."""
    plans = []
    monkeypatch.setattr(denormalize, "write_table", lambda df, *args, **options: plans.append(df))
    monkeypatch.setattr(denormalize, "read_table", lambda *args: None)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        denormalize.join_chain(spark, sf0001, "unused")
        by_task = plans[0].groupBy(F.spark_partition_id().alias("task"), (F.col("pessoa_id") == 7_000_000_001).alias("hot")).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    hot = [r["count"] for r in by_task if r.hot]
    assert sum(hot) > 0.05 * sum(r["count"] for r in by_task) and len(hot) > 30 and max(hot) < sum(hot) / 10


def test_hot_key_of_an_export_graph_is_split(spark, sf0001):
    """Each join along the graph deals the rows of that account over many tasks."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        graph = denormalize.default_export_graph()
        joins = denormalize.ExportGraph(graph.root, [link for link in graph.links if not link.lookup])
        flat = denormalize.denormalize_graph(spark, sf0001, joins)
        by_task = flat.groupBy(F.spark_partition_id().alias("task"), (F.col("pessoa_id") == 7_000_000_001).alias("hot")).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    hot = [r["count"] for r in by_task if r.hot]
    assert sum(hot) > 0.05 * sum(r["count"] for r in by_task) and len(hot) > 30 and max(hot) < sum(hot) / 10
