"""Jobs over landing tables that change, and lines that are hard to read.

All lines here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineweave.functions.json_lines import parse_lines
from lineweave.operators.schema import _shaped
from lineweave.plans import groups, jobs, quality
from lineweave.sources.registry import typed_export

SCHEMA = "line_id long, file_name string, landed_at timestamp, line string"
DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def lines(spark, export, texts, first=0, landed=DAY):
    rows = [(first + i, f"{export}/{landed:%Y-%m-%d}/a{first}.json", landed, t if isinstance(t, str) else json.dumps(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def person(i, **more):
    return {"id": 7_000_000_100 + i, "nome": f"n{i}", "doc": f"{i:011d}", "score": 5, "city_id": 1, "segment_id": 1, "updated_at": "2025-01-01 00:00:00", **more}


@pytest.fixture
def landed(spark, tmp_path):
    """A base folder whose landing tables are folders of part files."""

    def add(export, texts, first, when=DAY):
        lines(spark, export, texts, first, when).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{export}_export.parquet")

    add("pessoa", [person(i) for i in range(4)], 0)
    add("pessoa", [person(i) for i in range(4, 8)] + ["{broken"], 10)
    add("score1", [{"id": 7_000_000_100 + i, "score1": i, "bureau_id": 1} for i in range(8)] + ["[]"], 100)
    add("inquiry", [{"id": 10_000_000_000 + i, "pessoa_id": 7_000_000_100 + i % 3, "bureau_id": 1, "amount": 1.5, "at": 1_700_000_000} for i in range(9)], 200)
    for export in ("city", "segment", "bureau"):
        add(export, [{"id": 1, "nome": export}], 300)
    return str(tmp_path), add


def test_a_second_run_sees_new_files(spark, landed):
    base, add = landed
    for job in (jobs.denormalize_etl, jobs.denormalize_with_lookups):
        before = job(spark, base).count()
        add("score1", [{"id": 7_000_000_100, "score1": 9, "bureau_id": 1}], 1000 + before)
        assert job(spark, base).count() == before + 1
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_latest_versions_take_lines_of_any_year(spark, landed):
    base, add = landed
    later = dt.datetime(2031, 5, 1, tzinfo=dt.timezone.utc)
    add("pessoa", [person(50)], 2000, later)
    add("inquiry", [{"id": 10_000_000_900, "pessoa_id": 7_000_000_100, "amount": 2.5, "at": 1}], 2001, later)
    assert jobs.latest_person_version(spark, base).where("pessoa_id = 7000000150").count() == 1
    assert jobs.latest_inquiry_version(spark, base).where("inquiry_id = 10000000900").count() == 1


def test_unkeyed_lines_of_a_load_are_set_aside(spark, landed, tmp_path):
    from lineweave.sources.tables import read_table

    target = f"{tmp_path}/unkeyed"
    assert jobs.load_keyed_table(spark, landed[0], quarantine=target).count() == 8
    assert [r.line for r in read_table(spark, target).collect()] == ["[]"]


def test_hard_lines_are_read(spark):
    texts = [
        '{"id": 1, "nome": 7.0}',
        '{"id": 2, "nome": 12.50}',
        '{"id": 3, "nome": 1e5}',
        '{"id": 4, "nome": 12, "updated_at": 1700000000000000}',
        "[" * 5000,
        '{"id": 6, "nome": "\\ud800"}{"id": 6}',
        '[[{"id": 7, "nome": "deep"}], []]',
    ]
    parsed = parse_lines(lines(spark, "pessoa", texts))
    rows = {r.line_id: r for r in typed_export(parsed, "pessoa").collect()}
    assert [rows[i].pessoa_nome for i in range(4)] == ["7.0", "12.50", "1e5", "12"]
    assert rows[3].pessoa_updated_at is None and rows[4].pessoa_id is None
    assert rows[5].pessoa_nome == "�" and rows[6].pessoa_nome == "deep"


def test_numbers_beyond_64_bits_are_typed_by_their_text(spark):
    texts = ['{"a": 1234567890123456789012345678901234567890, "b": 20000000000000000000.0, "c": 7}']
    found = quality.json_scalar_typing(parse_lines(lines(spark, "inquiry", texts))).collect()
    assert {r.field: r.json_type for r in found} == {"b": "float", "c": "integer"}


def test_a_long_chain_of_documents_is_one_group(spark):
    rows = [(i, f"d{i // 2}") for i in range(1000)] + [(i, f"e{(i + 1) // 2}") for i in range(1000)] + [(5000, None)]
    found = groups.linked_groups(spark.createDataFrame(rows, "pessoa_id long, pessoa_doc string"))
    assert {(r.group_id, r.group_size) for r in found.collect()} == {(0, 1000), (5000, 1)}


def test_nested_fields_keep_their_names(spark):
    frame = spark.sql("select named_struct('a', 10, 'b', array(named_struct('x', 1, 'y', 2))) as v")
    want = T._parse_datatype_string("struct<b: array<struct<y: bigint, x: bigint>>, a: bigint, c: string>")
    row = frame.select(_shaped(F.col("v"), frame.schema["v"].dataType, want).alias("v")).first().v
    assert row.asDict(recursive=True) == {"b": [{"y": 2, "x": 1}], "a": 10, "c": None}
