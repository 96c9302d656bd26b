"""Targets kept current batch by batch: what a batch touches, and what a stop inside one leaves behind.

All lines here are made up for the tests.
"""

import datetime as dt
import json
import os
import random

import pytest
from lineweave.plans import incremental
from lineweave.sources.tables import read_table

LINES = "line_id long, file_name string, landed_at timestamp, line string"


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def land(spark, base, export, day, objects, first):
    when = dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    rows = [(first + i, f"{export}/2025-01-{day:02d}/{first}.json", when, json.dumps(o)) for i, o in enumerate(objects)]
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{base}/{export}_export.parquet")


def test_a_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    base, root = str(tmp_path / "landed"), str(tmp_path / "state")
    land(spark, base, "pessoa", 1, [{"id": i, "nome": f"n{i}"} for i in range(200)], 0)
    land(spark, base, "score1", 1, [{"id": i % 150, "score1": i} for i in range(300)], 1000)
    incremental.run_until(spark, base, root, dt.datetime(2025, 1, 2), buckets=16)
    before = files(f"{root}/target")
    land(spark, base, "score1", 5, [{"id": 42, "score1": 7}], 2000)
    incremental.run_until(spark, base, root, dt.datetime(2025, 1, 9), buckets=16)
    incremental.run_until(spark, base, root, dt.datetime(2025, 1, 9), buckets=16)

    added = files(f"{root}/target") - before
    assert len({f.split("_bucket=")[1].split("/")[0] for f in added}) == 1
    full = str(tmp_path / "full")
    incremental.run_until(spark, base, full, dt.datetime(2025, 1, 9), buckets=16)
    rows = [sorted(map(str, read_table(spark, f"{r}/target").select(*incremental.PAIR_COLUMNS).collect())) for r in (root, full)]
    assert rows[0] == rows[1] and len(rows[0]) == 301


@pytest.mark.parametrize("stopped_at", ["score1", "target"])
def test_a_stopped_run_is_completed_first(spark, tmp_path, monkeypatch, stopped_at):
    """The second run finishes the first one's files before it takes newer ones."""
    base, root = str(tmp_path / "landed"), str(tmp_path / "state")
    land(spark, base, "pessoa", 1, [{"id": i, "nome": f"n{i}"} for i in range(9)], 0)
    land(spark, base, "score1", 1, [{"id": i, "score1": i} for i in range(9)], 100)
    write = incremental.write_table

    def stopping(df, table, **options):
        if table.endswith(stopped_at):
            raise KeyboardInterrupt
        return write(df, table, **options)

    monkeypatch.setattr(incremental, "write_table", stopping)
    with pytest.raises(KeyboardInterrupt):
        incremental.run_until(spark, base, root, dt.datetime(2025, 1, 2), buckets=4)
    monkeypatch.setattr(incremental, "write_table", write)
    land(spark, base, "pessoa", 3, [{"id": 5, "nome": "again"}], 200)
    incremental.run_until(spark, base, root, dt.datetime(2025, 1, 9), buckets=4)
    pairs = sorted((r.pessoa_line_id, r.score1_line_id) for r in read_table(spark, f"{root}/target").collect())
    assert pairs == sorted([(i, 100 + i) for i in range(9)] + [(200, 105)])
