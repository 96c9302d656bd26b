"""Operators on small frames built here, including odd and failing inputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lineweave.operators import columns as C
from lineweave.operators import joins as JN
from lineweave.operators import schema as S
from lineweave.sources.tables import read_table, table_version, write_table


def _model_split(children, limit=1000):
    n = len(children)
    out = []
    for c in range(max(n - 2, 0) // limit + 1):
        part = children[0 : limit + 1] if c == 0 else children[c * limit + 1 : c * limit + 1 + limit]
        out.append(part or None)
    return out


def test_lookup_rules(spark):
    dim = spark.createDataFrame([(1, "Um "), (2, None)], "id bigint, nome string")
    table = JN.load_lookup_table(dim, "id", "nome")
    fact = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, None)], "line_id bigint, t_c bigint")
    got = {r["line_id"]: r["t_c"] for r in JN.lookup_decode(fact, "t_c", table).collect()}
    assert got == {1: "Um ", 2: "2", 3: "3", 4: None}
    with pytest.raises(JN.LookupTableError):
        JN.load_lookup_table(spark.createDataFrame([(1, "a"), (1, "b")], "id bigint, nome string"), "id", "nome")
    with pytest.raises(JN.LookupTableError):
        JN.load_lookup_table(spark.createDataFrame([(None, "a")], "id bigint, nome string"), "id", "nome")
    with pytest.raises(ValueError):
        JN.lookup_decode_many(fact, "t", [JN.lookup(table, "id")])
    other = JN.load_lookup_table(spark.createDataFrame([(1, "x")], "id bigint, nome string"), "id", "nome")
    last = JN.lookup_decode_many(fact, "t", [JN.lookup(other, "c"), JN.lookup(table, "c")])
    assert {r["line_id"]: r["t_c"] for r in last.collect()}[1] == "Um "


def test_join_many_to_many_and_merge(spark):
    left = spark.createDataFrame([(1, 7, "a", None), (2, 7, "b", 1), (3, None, "c", 1)], "line_id bigint, k bigint, name string, v int")
    right = spark.createDataFrame([(10, 7, None, 5), (11, 7, "z", None)], "line_id bigint, k bigint, name string, v int")
    pairs = JN.inner_join(left.toDF("l_line_id", "l_k", "l_name", "l_v"), right.toDF("r_line_id", "r_k", "r_name", "r_v"), "l_k", "r_k")
    assert pairs.count() == 4
    merged = {(r["left_line_id"], r["right_line_id"]): (r["name"], r["v"]) for r in JN.merge_columns(left, right, "k", "k").collect()}
    assert merged == {(1, 10): ("a", 5), (1, 11): ("z", None), (2, 10): ("b", 5), (2, 11): ("z", 1)}
    with pytest.raises(ValueError):
        JN.inner_join(left, right, "k", "k")


def test_key_by_counts_and_rejects(spark):
    from pyspark.sql import Observation

    df = spark.createDataFrame([(1, 5), (2, None)], "line_id bigint, t_x int")
    obs = Observation("k")
    out = C.key_by(df, "t_x", observation=obs)
    assert [tuple(r) for r in out.collect()] == [(1, 5, 5)]
    assert obs.get["dropped_null_key"] == 1
    with pytest.raises(TypeError):
        C.key_by(spark.createDataFrame([(1, "5")], "line_id bigint, t_x string"), "t_x")


def test_columns_ops(spark):
    df = spark.createDataFrame([(1, "a", None)], "line_id bigint, ID string, x string")
    ns = C.namespace_columns(df, "")
    assert ns.columns == ["line_id", "_ID", "_x"]
    assert C.replace_column(df, "nope", F.upper).columns == df.columns
    assert C.replace_column(df, "x", F.upper).first()["x"] is None
    assert C.drop_column(df, "nope").columns == df.columns
    assert C.set_column(df, "t", "y", F.lit(1)).columns[-1] == "t_y"


def test_conform_and_project(spark):
    df = spark.createDataFrame(
        [(1, "12", "3.5", "2025-01-02T03:04:05Z"), (2, "x", "1e2", "1735787045"), (3, "-4", None, "2025-01-02 03:04:05")],
        "line_id bigint, a string, b string, t string",
    )
    specs = [S.FieldSpec("a", "bigint", True, "an id"), S.FieldSpec("b", "double"), S.FieldSpec("t", "timestamp")]
    out = S.conform_types(df, specs)
    rows = {r["line_id"]: r for r in out.collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["b"] == 3.5 and rows[3]["t"] is None
    assert not out.schema["a"].nullable and out.schema["a"].metadata == {"comment": "an id"}
    proj = S.project_to_schema(df, [S.FieldSpec("t", "string"), S.FieldSpec("zz", "int")])
    assert proj.columns == ["t", "zz"] and proj.schema["zz"].dataType.simpleString() == "int"


def test_table_replace_is_all_or_nothing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    write_table(spark.createDataFrame([(1, "old")], "id bigint, v string"), root)
    bad = spark.createDataFrame([(2, "new"), (None, "broken")], "id bigint, v string")
    with pytest.raises(Exception):
        write_table(bad, root, schema=[S.FieldSpec("id", "bigint", required=True), S.FieldSpec("v", "string")])
    assert [tuple(r) for r in read_table(spark, root).collect()] == [(1, "old")]
    assert table_version(spark, root) == 1
    write_table(spark.createDataFrame([(3, "more")], "id bigint, v string"), root, overwrite=False)
    assert sorted(tuple(r) for r in read_table(spark, root).collect()) == [(1, "old"), (3, "more")]
    write_table(spark.createDataFrame([(4, "only")], "id bigint, v string"), root)
    assert [tuple(r) for r in read_table(spark, root).collect()] == [(4, "only")]


def test_raw_export_files_are_read_line_by_line(spark):
    from lineweave.sources.exports import read_export_files, scan_named_lines

    root = tempfile.mkdtemp(prefix="raw-")
    os.makedirs(f"{root}/pessoa/2025-01-01")
    os.makedirs(f"{root}/score1/2025-01-01")
    # Made-up export files: one with a blank line and a broken line.
    with open(f"{root}/pessoa/2025-01-01/part-0.json", "w", encoding="utf-8") as fh:
        fh.write('{"id":1,"nome":"Ana "}\n\n{"id":2\n')
    with open(f"{root}/score1/2025-01-01/part-0.json", "w", encoding="utf-8") as fh:
        fh.write('{"id":1,"score1":0}\n')
    df = read_export_files(spark, root, "pessoa")
    rows = sorted((r["file_name"], r["line"]) for r in df.collect())
    assert rows == sorted([("pessoa/2025-01-01/part-0.json", t) for t in ('{"id":1,"nome":"Ana "}', "", '{"id":2')])
    assert df.select("line_id").distinct().count() == 3
    assert scan_named_lines(df, "score1").count() == 0


def test_hot_keys_are_spread_over_tasks(spark):
    """One key holds half of the right side; its largest task then holds a fraction of that."""
    right = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("r"), F.col("id").alias("v"))
    left = spark.createDataFrame([(7, "a"), (7, "b"), (9, "c"), (8, "none"), (None, "null")], "l bigint, w string")
    hot = JN.hot_keys(right, "r", 0.1)
    assert hot == [7] and JN.hot_keys(right.where("r is null"), "r", 0.1) == []
    joined = JN.spread_join(left, right, "l", "r", hot, pieces=16)
    plain = JN.inner_join(left, right, "l", "r")
    assert joined.columns == plain.columns and sorted(joined.collect()) == sorted(plain.collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        largest = [j.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] for j in (JN.spread_join(left, right, "l", "r", hot, pieces=16), JN.inner_join(left, right, "l", "r"))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert largest[1] >= 20_000 and largest[0] < 8_000


def test_large_dimensions_ship_only_rows_in_use(spark, monkeypatch):
    dim = spark.range(50_000).select("id", F.concat(F.lit("n"), "id").alias("label"))
    fact = spark.createDataFrame([(1, 5), (2, 49_999), (3, None), (4, 70_000), (5, 5)], "line_id bigint, c bigint")
    assert JN.rows_in_use(dim, "id", fact.select("c")).count() in (2, 3, 4)
    table = JN.load_lookup_table(dim, "id", "label")
    want = sorted(JN.lookup_decode(fact, "c", table).collect(), key=str)
    monkeypatch.setattr(JN, "LARGE_DIMENSION", 1_000)
    assert sorted(JN.lookup_decode(fact, "c", table).collect(), key=str) == want
    assert {r.c for r in want} == {"n5", "n49999", None, "70000"}
