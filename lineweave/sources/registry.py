"""Declared fields of the person-registry exports and their typed readers.

Each export is a table of JSON lines; its declared fields fix one column type per
field, however the JSON type drifts from line to line.  ``id`` is the key of
every export and is only taken from a JSON integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.functions import json_lines as J
from lineweave.sources.exports import read_landing_table

# Declared (field, type) pairs per export, in column order.
EXPORT_FIELDS: dict[str, list[tuple[str, str]]] = {
    "pessoa": [
        ("id", "bigint"),
        ("nome", "string"),
        ("doc", "string"),
        ("score", "bigint"),
        ("city_id", "bigint"),
        ("segment_id", "bigint"),
        ("birth_date", "string"),
        ("active", "boolean"),
        ("updated_at", "timestamp"),
        ("email", "string"),
    ],
    "score1": [
        ("id", "bigint"),
        ("doc", "string"),
        ("score1", "bigint"),
        ("bureau_id", "bigint"),
        ("scored_at", "timestamp"),
    ],
    "inquiry": [
        ("id", "bigint"),
        ("pessoa_id", "bigint"),
        ("bureau_id", "bigint"),
        ("amount", "double"),
        ("reason", "string"),
        ("at", "timestamp"),
    ],
    "city": [("id", "bigint"), ("nome", "string"), ("uf", "string")],
    "segment": [("id", "bigint"), ("nome", "string")],
    "bureau": [("id", "bigint"), ("nome", "string"), ("active", "boolean")],
}

GROWING_EXPORTS = ("pessoa", "score1", "inquiry")
DIMENSIONS = ("city", "segment", "bureau")
ALL_EXPORTS = GROWING_EXPORTS + DIMENSIONS
KEY_FIELD = "id"


def prefixed(namespace: str, field: str) -> str:
    """Column name of a field in a namespace: ``<namespace>_<field>``."""
    return f"{namespace}_{field}"


def parsed_export(spark: SparkSession, base: str, export: str, line_filter: Column | None = None) -> DataFrame:
    """Landed lines of ``export`` with the folded JSON object of each line.

    ``line_filter`` (on line_id, file_name, landed_at or line) is applied to the
    raw lines before parsing, so only the selected lines are parsed and the
    filter reaches the Parquet scan.
    """
    lines = read_landing_table(spark, base, export)
    if line_filter is not None:
        lines = lines.where(line_filter)
    return J.parse_lines(spread(lines) if export in GROWING_EXPORTS else lines)


def spread(lines: DataFrame) -> DataFrame:
    """``lines`` over at least as many tasks as can run at once.

    Parsing takes far longer than reading, so files that give fewer scan splits than there
    are cores would leave most of them idle.  Tables with more splits are read as they lie.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines if lines.rdd.getNumPartitions() >= cores else lines.repartition(cores, "line_id")


def typed_export(
    parsed: DataFrame,
    export: str,
    namespace: str | None = None,
    fields: list[str] | None = None,
    keep: tuple[str, ...] = ("line_id",),
) -> DataFrame:
    """Typed columns ``<namespace>_<field>`` of a parsed export, one row per line.

    ``fields`` limits the declared fields read (all by default); ``keep`` lists
    line columns passed through (``line_id``, ``file_name``, ``landed_at``, ...).
    """
    ns = export if namespace is None else namespace
    declared = EXPORT_FIELDS[export]
    if fields is not None:
        wanted = set(fields)
        declared = [(n, t) for n, t in declared if n in wanted]
    specs = [(n, t, prefixed(ns, n), n == KEY_FIELD) for n, t in declared]
    return J.typed_fields(parsed, specs, keep=keep)


def load_export(
    spark: SparkSession,
    base: str,
    export: str,
    namespace: str | None = None,
    fields: list[str] | None = None,
    keep: tuple[str, ...] = ("line_id",),
    line_filter: Column | None = None,
) -> DataFrame:
    """Read, parse and type one export in one step (see :func:`parsed_export` for ``line_filter``)."""
    return typed_export(parsed_export(spark, base, export, line_filter), export, namespace, fields, keep)
