"""JSON lines to typed, namespaced columns.

Every line of an export becomes exactly one row, whatever its shape.  The work is
split by line shape:

* A *regular* line is exactly one well-formed JSON object.  It is parsed in the
  JVM with ``try_parse_json`` into a ``variant``; nothing leaves whole-stage code
  generation.
* Any other line (blank, truncated, several objects, an array of objects, junk
  after an object, single quotes, ``NaN``) is folded by
  :func:`lineweave.functions.json_fold.fold_series` in an Arrow-batched pandas
  UDF.  Only the text of those lines is sent; regular lines cross as nulls.

Both branches end in the same columns, so every later step reads one shape:

``obj``
    variant object holding, per field, the last non-null scalar of the line's
    completed objects (the whole object for a regular line).
``obj_any``
    for irregular lines only, the per-field value of the last completed object
    holding the field, whatever its type; null for regular lines.
``n_objects``
    top-level objects completed on the line.
``kind``
    null for a regular line, else 'blank', 'no_object', 'multiple', 'extra_text'
    or 'ok' (one object that Spark's strict parser refused, e.g. a repeated
    field name).
``obj_text``
    the JSON text behind ``obj`` (the line itself, or the folded object with
    numbers exactly as written), for readers that need number text verbatim.

Typed columns are then read out of ``obj`` by :func:`field`, one expression per
declared field, which is how the data's per-line type drift is held to one
column type.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineweave.functions import json_fold

# The fallback parser travels with the task by value, so executors need only
# the Python standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(json_fold)

_FOLD_SCHEMA = "n_objects int, kind string, folded string, folded_any string"

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Text accepted as a whole number where a declared bigint may come as text.
_DIGITS = r"^[0-9]+$"
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
_NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Timestamp text forms accepted for declared timestamps (UTC).
_TS_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TS_ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_BLANK = r"^\s*$"


def _regular_flag(line: Column, value: Column) -> Column:
    """True when the line is exactly one JSON object, white space around it allowed.

    ``try_parse_json`` checks that the first value is a strictly valid object but
    ignores trailing text; ``json_array_length`` over ``[line]`` checks that
    nothing follows it.
    """
    starts_with_brace = F.expr("substr(trim(LEADING ' \t\r\n' FROM line), 1, 1)") == F.lit("{")
    one_element = F.expr("json_array_length(concat('[', line, ']'))") == F.lit(1)
    return F.coalesce(starts_with_brace & value.isNotNull() & one_element, F.lit(False))


def _fold_udf():
    @F.pandas_udf(_FOLD_SCHEMA)
    def fold_irregular(texts: pd.Series) -> pd.DataFrame:
        # Regular lines arrive as nulls and are skipped; only irregular text is folded.
        return json_fold.fold_series(texts)

    # Declared non-deterministic only so the optimizer never copies the Python
    # call into pushed-down filters, which would run it twice per line.
    return fold_irregular.asNondeterministic()


def parse_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Add ``obj``, ``obj_any``, ``n_objects`` and ``kind`` to a table of text lines.

    ``lines`` needs a string ``line_col``; all of its columns are kept and each
    input row gives exactly one output row.  One pass: every line is parsed in
    the JVM; only the text of irregular lines is handed to the Arrow-batched
    fallback (regular rows cross as nulls, a few bytes each).
    """
    src = lines if line_col == "line" else lines.withColumnRenamed(line_col, "line")
    flagged = src.withColumn("_v", F.expr("try_parse_json(line)")).withColumn(
        "_regular", _regular_flag(F.col("line"), F.col("_v"))
    )
    folded = flagged.withColumn("_fold", _fold_udf()(F.when(~F.col("_regular"), F.col("line"))))
    out = folded.select(
        *[F.col(f"`{c}`") for c in src.columns],
        F.when(F.col("_regular"), F.col("_v")).otherwise(F.expr("parse_json(_fold.folded)")).alias("obj"),
        F.when(~F.col("_regular"), F.expr("parse_json(_fold.folded_any)")).alias("obj_any"),
        F.when(F.col("_regular"), F.lit(1)).otherwise(F.col("_fold.n_objects")).alias("n_objects"),
        F.when(~F.col("_regular"), F.col("_fold.kind")).alias("kind"),
        F.when(F.col("_regular"), F.col("line")).otherwise(F.col("_fold.folded")).alias("obj_text"),
    )
    if line_col != "line":
        out = out.withColumnRenamed("line", line_col)
    return out


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def raw_field(name: str, obj: str = "obj") -> Column:
    """The variant value of a top-level field (SQL NULL when absent)."""
    return F.variant_get(F.col(obj), _path(name), "variant")


def variant_type(value: Column) -> Column:
    """Type name of a variant value: 'BIGINT', 'DECIMAL(4,1)', 'STRING', 'OBJECT<…>', 'VOID', …"""
    return F.schema_of_variant(value)


def _as(value: Column, type_name: str) -> Column:
    return F.try_variant_get(value, "$", type_name)


def typed(value: Column, data_type: str, key: bool = False, type_name: Column | None = None, text: Column | None = None) -> Column:
    """Hold one variant scalar to a declared type; anything not convertible is null.

    * ``string``: text verbatim; a number or boolean gives its JSON text.
    * ``bigint``: a JSON integer within 64 bits, digit text, or a number without
      fraction; with ``key=True`` only a JSON integer.
    * ``double``: any number, or numeric text.
    * ``boolean``: a JSON boolean.
    * ``timestamp``: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SSZ' text (UTC),
      or integer epoch seconds.

    Null, object and array values are null for every type.  ``type_name`` and
    ``text`` may pass in the value's type name and text when already computed.
    """
    t = variant_type(value) if type_name is None else type_name
    is_int = t.isin(*_INT_TYPES)
    is_frac = t.startswith("DECIMAL") | (t == F.lit("DOUBLE")) | (t == F.lit("FLOAT"))
    is_str = t == F.lit("STRING")
    text = _as(value, "string") if text is None else text
    dt = data_type.lower()
    if dt in ("bigint", "long"):
        if key:
            return F.when(is_int, _as(value, "bigint"))
        as_long = _as(value, "bigint")
        whole = F.when(as_long.cast("double") == _as(value, "double"), as_long)
        return (
            F.when(is_int, as_long)
            .when(is_str & text.rlike(_DIGITS), text.try_cast("bigint"))
            .when(is_frac, whole)
        )
    if dt in ("int", "integer"):
        return typed(value, "bigint", key, type_name, text).try_cast("int")
    if dt == "double":
        return (
            F.when(is_int | is_frac, _as(value, "double"))
            .when(is_str & text.rlike(_NUMERIC_TEXT), text.try_cast("double"))
        )
    if dt == "boolean":
        return F.when(t == F.lit("BOOLEAN"), _as(value, "boolean"))
    if dt == "string":
        return F.when(is_str | is_int | is_frac | (t == F.lit("BOOLEAN")), text)
    if dt == "timestamp":
        return (
            F.when(is_int, _epoch_seconds(_as(value, "bigint")))
            .when(is_str & text.rlike(_TS_SPACE), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
            .when(is_str & text.rlike(_TS_ISO_Z), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        )
    raise ValueError(f"unsupported declared type {data_type!r}")


def _epoch_seconds(seconds: Column) -> Column:
    """The time ``seconds`` after 1970, null outside the years 1 to 9999."""
    return F.when(seconds.between(-62135596800, 253402300799), F.timestamp_seconds(seconds))


def field(name: str, data_type: str, key: bool = False, obj: str = "obj") -> Column:
    """Typed value of top-level field ``name`` from the folded line object."""
    return typed(raw_field(name, obj), data_type, key)


def typed_fields(
    parsed: DataFrame,
    fields: list[tuple[str, str, str, bool]],
    keep: tuple[str, ...] = ("line_id",),
    obj: str = "obj",
) -> DataFrame:
    """Typed columns for (field, type, output name, is_key) specs, plus ``keep`` columns.

    The work is staged in three projections (field lookup, type name and text,
    conversion) so each field is looked up in the variant and typed once per
    row, not once per branch of the conversion.
    """
    n = len(fields)
    as_written = obj == "obj" and "obj_text" in parsed.columns

    def text(i: int) -> Column:
        # A variant rewrites fractions (12.50 as 12.5), so text columns take them from the line.
        name, data_type = fields[i][:2]
        plain = _as(F.col(f"_v{i}"), "string")
        if not as_written or data_type.lower() != "string":
            return plain
        number = rf'"{re.escape(name)}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
        same = lambda x: x.try_cast("double") == _as(F.col(f"_v{i}"), "double")
        written = F.try_element_at(F.filter(F.regexp_extract_all(F.col("_line"), F.lit(number), F.lit(1)), same), F.lit(-1))
        fraction = variant_type(F.col(f"_v{i}")).rlike("^(DECIMAL|DOUBLE|FLOAT)")
        return F.when(fraction, F.coalesce(written, plain)).otherwise(plain)

    source = [F.col("obj_text").alias("_line")] if as_written else []
    stage1 = parsed.select(*keep, *source, *[raw_field(f, obj).alias(f"_v{i}") for i, (f, _, _, _) in enumerate(fields)])
    stage2 = stage1.select(
        *keep,
        *[F.col(f"_v{i}") for i in range(n)],
        *[variant_type(F.col(f"_v{i}")).alias(f"_t{i}") for i in range(n)],
        *[text(i).alias(f"_s{i}") for i in range(n)],
    )
    return stage2.select(
        *keep,
        *[
            typed(F.col(f"_v{i}"), t, key, F.col(f"_t{i}"), F.col(f"_s{i}")).alias(out)
            for i, (_, t, out, key) in enumerate(fields)
        ],
    )


def fields_as_text(parsed: DataFrame, fields: list[str], prefix: str = "", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Top-level fields as text: strings unquoted, numbers exactly as written.

    Reads ``obj_text`` with ``from_json`` and string-typed fields, which keeps
    number text as the line wrote it (``7.0`` stays ``7.0``).  Null, object and
    array values are null.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    j = F.from_json(F.col("obj_text"), schema)
    raw = parsed.select(*keep, j.alias("_j"), F.col("obj"))
    cols = []
    for f in fields:
        t = variant_type(raw_field(f))
        scalar = ~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == F.lit("VOID")))
        cols.append(F.when(scalar, F.col("_j").getField(f)).alias(f"{prefix}{f}"))
    return raw.select(*keep, *cols)


def is_blank(line: Column) -> Column:
    """Empty or white-space-only text."""
    return line.rlike(_BLANK)


def text_to_type(text: Column, data_type: str) -> Column:
    """Convert text to a declared type for tables held as text (see conform_types).

    bigint from optional sign and digits within 64 bits; double from a number;
    timestamp (UTC) from 'YYYY-MM-DDTHH:MM:SSZ' or epoch seconds as digits;
    boolean from 'true'/'false'; string unchanged; anything else null.
    """
    dt = data_type.lower()
    if dt in ("bigint", "long"):
        return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))
    if dt in ("int", "integer"):
        return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int"))
    if dt == "double":
        return F.when(text.rlike(_NUMERIC_TEXT), text.try_cast("double"))
    if dt == "boolean":
        return F.when(text.isin("true", "false"), text == F.lit("true"))
    if dt == "string":
        return text
    if dt == "timestamp":
        return (
            F.when(text.rlike(r"^[0-9]+$"), _epoch_seconds(text.try_cast("bigint")))
            .when(text.rlike(_TS_ISO_Z), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        )
    raise ValueError(f"unsupported declared type {data_type!r}")


def json_type(value: Column) -> Column:
    """JSON type of a variant value: integer, float, string, boolean, null, object, array.

    'integer' is a number without fraction or exponent within 64 bits; numbers
    parsed as a scale-0 decimal beyond 64 bits are integers too long for it and
    give 'bigint_overflow', so callers can decide how to count them.
    """
    t = variant_type(value)
    return (
        F.when(t.isin(*_INT_TYPES), F.lit("integer"))
        .when(t.rlike(r"^DECIMAL\(\d+,0\)$") & _as(value, "bigint").isNull(), F.lit("bigint_overflow"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("float"))
        .when(t == F.lit("STRING"), F.lit("string"))
        .when(t == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(t == F.lit("VOID"), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
    )


def explode_fields(parsed: DataFrame, obj: str = "obj", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line and top-level field of ``obj``: ``keep`` columns, ``field``, ``value``."""
    pairs = F.try_variant_get(F.col(obj), "$", "map<string,variant>")
    return parsed.select(*keep, F.explode(pairs).alias("field", "value"))
