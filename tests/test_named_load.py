"""Loading an export from one named file.  All lines are made up for the test."""

import json

import pytest

from lineweave.operators.joins import LookupTableError
from lineweave.plans.denormalize import load_table_with_lookups
from lineweave.sources.tables import read_table


def write(path, rows):
    path.write_text("".join((r if isinstance(r, str) else json.dumps(r)) + "\n" for r in rows))


def test_named_file_is_keyed_decoded_and_split(spark, tmp_path):
    write(tmp_path / "pessoa.json", [{"id": 1, "nome": " a", "city_id": 5}, {"id": 1, "city_id": 6}, {"id": "1"}, "", "{broken", {"nome": "b"}])
    write(tmp_path / "pessoa_old.json", [{"id": 9}])
    write(tmp_path / "city.json", [{"id": 5, "nome": "Five "}])
    base = str(tmp_path)
    loaded = load_table_with_lookups(spark, base, "pessoa", {"city_id": "city"}, f"{base}/quarantine", ["nome", "city_id"])
    assert sorted(map(tuple, loaded.select("key", "pessoa_id", "pessoa_nome", "pessoa_city_id").collect()), key=str) == [(1, 1, " a", "Five "), (1, 1, None, "6")]
    aside = {r.line: r.reason for r in read_table(spark, f"{base}/quarantine").collect()}
    assert aside == {'{"id": "1"}': "not_integer", "": "no_object", "{broken": "no_object", '{"nome": "b"}': "missing"}


def test_a_repeated_dimension_id_fails_the_load(spark, tmp_path):
    write(tmp_path / "pessoa.json", [{"id": 1, "city_id": 5}])
    write(tmp_path / "city.json", [{"id": 5, "nome": "a"}, {"id": 5, "nome": "b"}])
    with pytest.raises(LookupTableError):
        load_table_with_lookups(spark, str(tmp_path), "pessoa", {"city_id": "city"}, f"{tmp_path}/quarantine")
