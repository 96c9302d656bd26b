import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lineweave.functions import json_fold
from lineweave.functions import json_lines as J
from lineweave.sources import registry as R
from tests import model_parse as ref

# Edge-case lines, written for this test, with the (t_id, t_s) each must give.
EDGE_LINES = [
    ('{"id":1,"s":"a "}', (1, "a ")),
    ('{"id":2,"s":null}', (2, None)),
    ('{"id":3,"s":{"x":1}}', (3, None)),
    ('{"id":4,"s":[1]}', (4, None)),
    ('{"id":5,"s":7}', (5, "7")),
    ('{"id":"6"}', (None, None)),
    ('{"id":7.0}', (None, None)),
    ('{"id":18446744073709551617}', (None, None)),
    ('{"id":10,"id":11}', (11, None)),
    ('{"id":12,"s":"a"}{"id":13}', (13, "a")),
    ('[{"id":14,"s":"a"},{"id":15,"s":null}]', (15, "a")),
    ('{"id":16} junk', (16, None)),
    ('{"id":17,"s":', (None, None)),
    ("", (None, None)),
    ("   ", (None, None)),
    ("42", (None, None)),
    ("null", (None, None)),
    ("{'id':18}", (None, None)),
    ('{"id":20,"s":NaN}', (None, None)),
    ('{"ID":19}', (None, None)),
    (' {"id":21,"s":"x"} ', (21, "x")),
    ('{"id":22,"s":true}', (22, "true")),
    ('{"id":23,"s":"\\u00e9"}', (23, "é")),
    ('{"id":24}{"s":"b"} --EOF', (24, "b")),
    ('[{"id":25},{"s":', (25, None)),
]


def _edge_frame(spark):
    return spark.createDataFrame([(i, line) for i, (line, _) in enumerate(EDGE_LINES)], "line_id bigint, line string")


def test_edge_lines_fold_and_type(spark):
    parsed = J.parse_lines(_edge_frame(spark))
    rows = parsed.select("line_id", J.field("id", "bigint", key=True).alias("id"), J.field("s", "string").alias("s")).collect()
    got = {r["line_id"]: (r["id"], r["s"]) for r in rows}
    assert len(rows) == len(EDGE_LINES)
    for i, (line, want) in enumerate(EDGE_LINES):
        assert got[i] == want, line


def test_line_kinds(spark):
    parsed = J.parse_lines(_edge_frame(spark)).select("line_id", "n_objects", "kind").collect()
    kinds = {r["line_id"]: (r["n_objects"], r["kind"]) for r in parsed}
    by_line = {line: kinds[i] for i, (line, _) in enumerate(EDGE_LINES)}
    assert by_line['{"id":1,"s":"a "}'] == (1, None)
    assert by_line['{"id":10,"id":11}'] == (1, "ok")
    assert by_line['{"id":12,"s":"a"}{"id":13}'] == (2, "multiple")
    assert by_line['[{"id":14,"s":"a"},{"id":15,"s":null}]'] == (2, "multiple")
    assert by_line['{"id":16} junk'] == (1, "extra_text")
    assert by_line[""] == (0, "blank")
    assert by_line["   "] == (0, "blank")
    assert by_line["42"] == (0, "no_object")
    assert by_line['{"id":17,"s":'] == (0, "no_object")
    assert by_line["{'id':18}"] == (0, "no_object")
    assert by_line['[{"id":25},{"s":'] == (1, "extra_text")


def test_fold_fallback_directly():
    assert json_fold.fold_line('{"a":1}{"a":null,"b":"x"}')[2] == '{"a":1,"b":"x"}'
    assert json_fold.fold_line('{"a":1}{"a":null}')[3] == '{"a":null}'
    n, kind, folded, _ = json_fold.fold_line('{"n":12345678901234567890123}')
    assert (n, kind, folded) == (1, "ok", '{"n":12345678901234567890123}')
    assert json_fold.fold_line("[[{\"a\":1}],{\"b\":2}]")[0] == 2


def test_timestamps_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [(1, '{"t":"2025-01-02 03:04:05"}'), (2, '{"t":"2025-01-02T03:04:05Z"}'), (3, '{"t":1735787045}')],
            "line_id bigint, line string",
        )
        out = J.parse_lines(df).select("line_id", F.unix_timestamp(J.field("t", "timestamp")).alias("s")).collect()
        assert {r["line_id"]: r["s"] for r in out} == {1: 1735787045, 2: 1735787045, 3: 1735787045}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("export", ["pessoa", "score1", "inquiry", "city"])
def test_parse_matches_independent_model(spark, sf, export):
    from tests.conftest import data_dir

    base = data_dir(sf)
    got = {
        r["line_id"]: r
        for r in R.load_export(spark, base, export).collect()
    }
    table = pq.read_table(f"{base}/{export}_export.parquet", columns=["line_id", "line"]).to_pylist()
    assert len(got) == len(table)
    fields = R.EXPORT_FIELDS[export]
    mismatches = []
    for row in table:
        folded = ref.fold(row["line"])
        mine = got[row["line_id"]]
        for name, t in fields:
            want = ref.to_type(folded.get(name), t, key=(name == "id"))
            have = mine[f"{export}_{name}"]
            if t == "double" and want is not None and have is not None:
                same = abs(want - have) < 1e-9
            else:
                same = want == have
            if not same:
                mismatches.append((row["line_id"], name, want, have, row["line"][:120]))
    assert not mismatches, mismatches[:10]


def test_unkeyed_reasons(spark):
    from lineweave.plans import quality

    # Made-up lines covering each reason a line cannot be keyed.
    cases = {
        '{"id":{"x":1}}': "not_integer",
        '{"id":{"x":1}} junk': "not_integer",
        '{"id":"7"}': "not_integer",
        '{"id":7.0}{"a":1}': "not_integer",
        '{"id":123456789012345678901}': "not_integer",
        '{"a":1}': "missing",
        '{"id":null}': "missing",
        '{"ID":5}': "missing",
        "": "no_object",
        "[1,2]": "no_object",
        '{"id":3}': None,
    }
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "line_id bigint, line string")
    got = {r["line"]: r["reason"] for r in quality.unkeyed_lines(J.parse_lines(df), "t").collect()}
    assert got == {k: v for k, v in cases.items() if v is not None}
