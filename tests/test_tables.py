"""Tables whose runs declare different columns, replace single buckets or are repeated after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from lineweave.operators.schema import SchemaConflict
from lineweave.sources.tables import Buckets, CommitConflict, last_batch, read_table, table_version, write_table


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_appends_under_another_schema(spark, tmp_path):
    root = f"{tmp_path}/t"
    write_table(spark.createDataFrame([(1, 5, [(1,)])], "id bigint, score int, kids array<struct<a:int>>"), root, overwrite=False)
    write_table(spark.createDataFrame([("x", 1 << 40, 2, [(2, "b")])], "mail string, score bigint, id bigint, kids array<struct<a:bigint,b:string>>"), root, overwrite=False)
    write_table(spark.createDataFrame([(3,)], "id int"), root, overwrite=False)
    found = read_table(spark, root)
    assert dict(found.dtypes) == {"id": "bigint", "score": "bigint", "kids": "array<struct<a:bigint,b:string>>", "mail": "string"}
    assert rows(found) == [(1, 5, [(1, None)], None), (2, 1 << 40, [(2, "b")], "x"), (3, None, None, None)]
    for wrong in ("id string", "id bigint, SCORE int", "id bigint, other int, Other int"):
        with pytest.raises(SchemaConflict):
            write_table(spark.createDataFrame([], wrong), root, overwrite=False)
    assert table_version(spark, root) == 3 and rows(read_table(spark, root)) == rows(found)
    write_table(spark.createDataFrame([("new",)], "id string"), root)
    assert rows(read_table(spark, root)) == [("new",)]


def test_only_replaced_buckets_change(spark, tmp_path):
    root, buckets = f"{tmp_path}/t", Buckets("id", 8)
    write_table(spark.range(100).withColumn("v", F.lit("old")), root, buckets=buckets)
    before = files(root)
    touched = buckets.holding(spark.createDataFrame([(7,)], "id bigint"))
    old = read_table(spark, root, buckets=touched)
    assert 0 < old.count() < 40
    write_table(old.withColumn("v", F.lit("new")), root, buckets=buckets, replaced=touched)
    found = read_table(spark, root)
    assert found.count() == 100 and rows(found.where("v = 'new'").select("id")) == rows(old.select("id"))
    assert before.items() <= files(root).items()
    assert {f.split("_bucket=")[1].split("/")[0] for f in files(root).keys() - before.keys()} == {str(b) for b in touched}
    write_table(spark.createDataFrame([], "id bigint, v string"), root, buckets=buckets, replaced=touched)
    assert read_table(spark, root, buckets=touched).count() == 0
    with pytest.raises(ValueError):
        write_table(old, root, buckets=Buckets("id", 4), replaced=touched)


def test_a_batch_counts_once(spark, tmp_path, monkeypatch):
    from lineweave.sources import tables

    root = f"{tmp_path}/t"
    one = spark.createDataFrame([(1,)], "id bigint")
    for batch in (0, 0, 1):
        write_table(one, root, overwrite=False, batch=batch)
    assert read_table(spark, root).count() == 2 and last_batch(spark, root) == 1
    assert read_table(spark, root, newest=True).count() == read_table(spark, root, before_batch=1).count() == 1
    monkeypatch.setattr(tables, "_create_json", lambda *_: False)
    with pytest.raises(CommitConflict):
        write_table(one, root, overwrite=False, batch=2)
