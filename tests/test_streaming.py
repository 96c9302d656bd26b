"""Streaming jobs stopped and restarted over landing folders built by the test."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lineweave.functions import json_lines as J
from lineweave.plans import incremental, versions
from lineweave.sources import registry as R
from lineweave.sources.tables import read_table

DRAIN = {"availableNow": True}

# Made-up person and score lines, landed in three files; the last file holds a
# late older version of person 1 and a score for a person that landed first.
PESSOA_FILES = [
    [
        (1, "pessoa/2025-01-01/a.json", '{"id":1,"nome":"Ana","doc":"1","score":10,"updated_at":"2025-01-01 10:00:00"}'),
        (2, "pessoa/2025-01-01/a.json", '{"id":2,"nome":"Bia","doc":"2","score":20,"updated_at":"2025-01-01 11:00:00"}'),
        (3, "pessoa/2025-01-01/a.json", ""),
    ],
    [
        (4, "pessoa/2025-02-01/b.json", '{"id":1,"nome":"Ana B","doc":"1","score":11,"updated_at":"2025-02-01 10:00:00"}{"score":12}'),
        (5, "pessoa/2025-02-01/b.json", '{"id":"3","nome":"text id"}'),
    ],
    [
        (6, "pessoa/2025-03-01/c.json", '{"id":1,"nome":"Ana old","doc":"1","score":9,"updated_at":"2024-12-01 10:00:00"}'),
        (7, "pessoa/2025-03-01/c.json", '{"id":4,"nome":"Caio","doc":"4","score":40,"updated_at":"2025-03-01 09:00:00"}'),
    ],
]
SCORE_FILES = [
    [(101, "score1/2025-01-01/a.json", '{"id":1,"doc":"1","score1":500}')],
    [(102, "score1/2025-02-01/b.json", '{"id":2,"doc":"2","score1":0}'), (103, "score1/2025-02-01/b.json", "{'id':2}")],
    [(104, "score1/2025-03-01/c.json", '{"id":1,"doc":"1","score1":700}'), (105, "score1/2025-03-01/c.json", '{"id":4,"score1":1}')],
]


def _write_part(folder, name, rows, day):
    landed = dt.datetime(2025, day, 1, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "line_id": pa.array([r[0] for r in rows], pa.int64()),
            "file_name": pa.array([r[1] for r in rows]),
            "landed_at": pa.array([landed] * len(rows), pa.timestamp("us", tz="UTC")),
            "line": pa.array([r[2] for r in rows]),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def _landing():
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/pessoa")
    os.makedirs(f"{root}/score1")
    return root


def _batch_pairs(spark, pessoa_rows, score_rows):
    p = spark.createDataFrame(pessoa_rows, "line_id bigint, file_name string, line string")
    s = spark.createDataFrame(score_rows, "line_id bigint, file_name string, line string")
    tp = incremental.keyed_pessoa(R.typed_export(J.parse_lines(p), "pessoa", fields=["id", "nome", "doc", "score"]))
    ts = incremental.keyed_score1(R.typed_export(J.parse_lines(s), "score1", fields=["id", "score1"]))
    return sorted(tuple(r) for r in tp.join(ts, tp["pessoa_id"] == ts["score1_id"]).select(*incremental.PAIR_COLUMNS).collect())


def test_pick_latest_ranks_null_times_lowest(spark):
    df = spark.createDataFrame(
        [(1, 10, None), (1, 11, dt.datetime(2025, 1, 1)), (2, 12, None)],
        "pessoa_id bigint, line_id bigint, pessoa_updated_at timestamp",
    )
    rank = [F.col("pessoa_updated_at").isNotNull(), F.col("pessoa_updated_at"), F.col("line_id")]
    got = {r["pessoa_id"]: r["line_id"] for r in versions.pick_latest(df, "pessoa_id", rank, ["pessoa_id", "line_id"]).collect()}
    assert got == {1: 11, 2: 12}
