"""Output schemas: projection to a declared schema and type conformance.

A declared schema is a list of :class:`FieldSpec` (name, Spark type, required,
description).  It converts to a ``StructType`` whose field metadata carries the
description under ``comment``, which Parquet and catalog tables keep.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineweave.functions.json_lines import text_to_type


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type: str
    required: bool = False
    description: str = ""

    @property
    def data_type(self) -> T.DataType:
        return T._parse_datatype_string(self.type)


def to_struct(specs: list[FieldSpec]) -> T.StructType:
    """The Spark schema of a declaration: types, nullability and descriptions."""
    return T.StructType(
        [
            T.StructField(s.name, s.data_type, nullable=not s.required, metadata={"comment": s.description} if s.description else {})
            for s in specs
        ]
    )


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def project_to_schema(df: DataFrame, schema: T.StructType | list[FieldSpec]) -> DataFrame:
    """Exactly the declared columns, in declared order.

    Undeclared columns vanish; declared columns absent from ``df`` are null of
    the declared type.  Names match exactly, case included.  Values are not cast.
    """
    fields = to_struct(schema).fields if isinstance(schema, list) else schema.fields
    present = set(df.columns)
    cols = [
        _q(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in fields
    ]
    return df.select(*cols)


def conform_types(
    df: DataFrame,
    specs: list[FieldSpec],
    keep: tuple[str, ...] = ("line_id",),
    on_required: str = "drop",
    observation: Observation | None = None,
) -> DataFrame:
    """Hold a text-typed table to a declared schema.

    Each declared column is converted from text (see
    :func:`lineweave.functions.json_lines.text_to_type`); values that do not
    convert become null.  Rows where a required field is null after conversion
    are dropped (``on_required="drop"``, counted in ``observation`` as
    ``failed_required``) or fail the job (``on_required="error"``).  The result
    carries declared types, nullability and descriptions in its schema.
    """
    converted = df.select(*keep, *[text_to_type(_q(s.name).cast("string"), s.type).alias(s.name) for s in specs])
    required = [s.name for s in specs if s.required]
    broken = F.lit(False)
    for name in required:
        broken = broken | _q(name).isNull()
    if observation is not None:
        converted = converted.observe(observation, F.count_if(broken).alias("failed_required"), F.count(F.lit(1)).alias("rows_in"))
    if required:
        if on_required == "drop":
            converted = converted.where(~broken)
        elif on_required == "error":
            converted = enforce_required(converted, required)
        else:
            raise ValueError("on_required must be 'drop' or 'error'")
    return apply_schema(converted, specs, keep)


def _shaped(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """``value`` as type ``want``, nested fields matched by name; those it lacks are null."""
    if isinstance(want, T.StructType) and isinstance(have, T.StructType):
        own = {f.name: f.dataType for f in have.fields}
        parts = [(_shaped(value.getField(f.name), own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name) for f in want.fields]
        return F.when(value.isNotNull(), F.struct(*parts))
    if isinstance(want, T.ArrayType) and isinstance(have, T.ArrayType):
        return F.transform(value, lambda x: _shaped(x, have.elementType, want.elementType))
    return value.cast(want)


def shaped_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns and types of ``schema``, matched by name; those it lacks are null."""
    if df.schema == schema:
        return df
    own = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[(_shaped(_q(f.name), own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name, metadata=f.metadata) for f in schema.fields])


class SchemaConflict(ValueError):
    """Columns that cannot stand in one table."""


#: Types that hold every value of those before them.
_WIDENING = ([T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()], [T.FloatType(), T.DoubleType()])


def _wider(name: str, a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both; nested fields are matched by name."""
    for ladder in _WIDENING:
        if a in ladder and b in ladder:
            return max(a, b, key=ladder.index)
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merged_schema(a, b)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(_wider(name, a.elementType, b.elementType), a.containsNull or b.containsNull)
    if a != b:
        raise SchemaConflict(f"column {name!r} is {a.simpleString()} and {b.simpleString()}")
    return a


def merged_schema(a: T.StructType, b: T.StructType) -> T.StructType:
    """The columns of ``a``, then those that only ``b`` has, in types that hold both sides' values.

    Columns that one side lacks may be null.  Names that differ only by case are refused,
    as are types without a common wider one.
    """
    fields, seen = {f.name: f for f in a.fields}, {f.name.lower(): f.name for f in a.fields}
    for f in b.fields:
        if seen.setdefault(f.name.lower(), f.name) != f.name:
            raise SchemaConflict(f"columns {seen[f.name.lower()]!r} and {f.name!r} differ only by case")
        if f.name in fields:
            old = fields[f.name]
            fields[f.name] = T.StructField(f.name, _wider(f.name, old.dataType, f.dataType), old.nullable or f.nullable, {**old.metadata, **f.metadata})
        else:
            fields[f.name] = T.StructField(f.name, f.dataType, f.nullable or bool(a.fields), f.metadata)
    theirs = {f.name for f in b.fields}
    return T.StructType([f if f.name in theirs else T.StructField(f.name, f.dataType, True, f.metadata) for f in fields.values()])


def apply_schema(df: DataFrame, specs: list[FieldSpec], keep: tuple[str, ...] = ()) -> DataFrame:
    """Set declared nullability and descriptions on columns already of the right type."""
    struct = to_struct(specs)
    kept = [f for f in df.schema.fields if f.name in keep]
    target = T.StructType(kept + list(struct.fields))
    cols = [_shaped(_q(f.name), df.schema[f.name].dataType, f.dataType).alias(f.name, metadata=f.metadata) for f in target.fields]
    return _with_nullability(df.select(*cols), target)


_NON_NULL_FILL = {
    "bigint": "CAST(0 AS BIGINT)",
    "int": "0",
    "double": "CAST(0 AS DOUBLE)",
    "string": "''",
    "boolean": "false",
    "timestamp": "TIMESTAMP'1970-01-01 00:00:00Z'",
    "date": "DATE'1970-01-01'",
}


def _with_nullability(df: DataFrame, target: T.StructType) -> DataFrame:
    """Mark required columns non-nullable without leaving the JVM.

    A null in a required column fails the job (``raise_error``); the outer
    ``coalesce`` with a constant never applies to data but lets the optimizer
    and the schema see the column as not nullable.
    """
    cols = []
    for f in target.fields:
        c = _q(f.name)
        if not f.nullable:
            fill = _NON_NULL_FILL.get(f.dataType.simpleString())
            guarded = F.when(c.isNull(), F.raise_error(F.lit(f"required field {f.name} is null")).cast(f.dataType)).otherwise(c)
            c = F.coalesce(guarded, F.expr(fill).cast(f.dataType)) if fill else guarded
        cols.append(c.alias(f.name, metadata=f.metadata))
    return df.select(*cols)


def enforce_required(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail the job when any required column is null on any row.

    The check sits inside the written column, so pruning cannot skip it.
    """
    cols = []
    for c in df.columns:
        col = _q(c)
        if c in required:
            col = F.coalesce(col, F.raise_error(F.lit(f"required field {c} is null")).cast(df.schema[c].dataType)).alias(c)
        cols.append(col)
    return df.select(*cols)


def required_violations(df: DataFrame, required: list[str], export: str, id_col: str = "line_id") -> DataFrame:
    """One row per line and required field that is null: export, line_id, field."""
    checks = F.array(*[F.when(_q(c).isNull(), F.lit(c)) for c in required])
    return df.select(
        F.lit(export).alias("export"),
        _q(id_col).alias("line_id"),
        F.explode(F.array_compact(checks)).alias("field"),
    )


class RequiredFieldError(RuntimeError):
    pass


def check_required(violations: DataFrame) -> None:
    """Refuse to go on (raise) when the violation list has any row."""
    first = violations.limit(1).collect()
    if first:
        n = violations.count()
        row = first[0].asDict()
        raise RequiredFieldError(f"{n} required-field violations, e.g. {row}")
