"""Raw export files: every line by its place in bytes, however the files are divided.  All lines are made up."""

import pytest
from pyspark.sql import functions as F

from lineweave.operators.columns import key_by
from lineweave.plans import jobs
from lineweave.sources.exports import read_export_files, read_line
from lineweave.sources.tables import read_table

TEXTS = {
    "pessoa/2025-01-01/a.json": '{"id":1,"nome":"é"}\n\n\n{"id":2}\r\n{"id":3} \x0b  x\n'.encode() + b"\xff broken \xfe\n" + '{"id":4}'.encode(),
    "pessoa/2025-01-02/marked.json": b"\xef\xbb\xbf" + '{"id":5}\n{"id":6}\n'.encode(),
    "pessoa/2025-01-02/z.json": b"".join(b'{"id":%d,"nome":"%s"}\n' % (i, b"n" * (i % 50)) for i in range(3000)),
    "pessoa/2025-01-03/empty.json": b"",
    "pessoa/2025-01-03/marked-open.json": b"\xef\xbb\xbfone",
}


@pytest.fixture
def raw(tmp_path):
    for name, data in TEXTS.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    return str(tmp_path)


def test_lines_keep_their_places_under_any_split_size(spark, raw):
    expected = set()
    for name, data in TEXTS.items():
        at = 3 if data.startswith(b"\xef\xbb\xbf") else 0
        pieces = data[at:].split(b"\n")
        for line in pieces if pieces[-1] else pieces[:-1]:
            expected.add((name, at, len(line), line.decode("utf-8", "replace")))
            at += len(line) + 1
    found = []
    for size in ("128m", "1000", "37000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = read_export_files(spark, raw, "pessoa").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert {(r.file_name, r.byte_offset, r.n_bytes, r.line) for r in rows} == expected and len(rows) == len(expected)
        found.append({r.line_id: (r.file_name, r.byte_offset) for r in rows})
    assert found[0] == found[1] == found[2] and len(found[0]) == len(expected)
    assert [found[0][i] for i in sorted(found[0])] == sorted(found[0].values())


def test_an_indexed_line_can_be_read_again(spark, raw):
    index = jobs.raw_line_index(spark, raw)
    row = index.where("pessoa_id = 2999").first()
    assert '"id":2999,' in read_line(spark, raw, row.file_name, row.byte_offset, row.n_bytes)
    assert index.where("pessoa_id is null").count() == 4


def test_files_with_a_bad_key_are_refused_whole(spark, tmp_path):
    rows = [(0, "score1/a", '{"id":1,"score1":5}'), (1, "score1/a", '{"id":1}'), (2, "score1/b", '{"id":2}'), (3, "score1/b", '{"id":"2"}'), (4, "score1/b", ""), (5, "score1/c", '{"id":7.0}')]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line string").withColumn("landed_at", F.lit("2025-01-01").cast("timestamp"))
    lines.write.parquet(f"{tmp_path}/score1_export.parquet")
    loaded = jobs.strict_file_load(spark, str(tmp_path), f"{tmp_path}/refused")
    assert sorted((r.line_id, r.key) for r in loaded.collect()) == [(0, 1), (1, 1)]
    refused = read_table(spark, f"{tmp_path}/refused").collect()
    assert sorted((r.file_name, r.line_id, r.reason) for r in refused) == [("score1/b", 3, "not_integer"), ("score1/b", 4, "no_object"), ("score1/c", 5, "not_integer")]


def test_a_null_key_can_fail_the_job(spark):
    table = spark.createDataFrame([(1,), (None,)], "k long")
    assert key_by(table, "k").count() == 1
    with pytest.raises(Exception, match="key k is null"):
        key_by(table, "k", on_null="error").collect()
