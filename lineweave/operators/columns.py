"""Column-level operators: namespacing, re-keying and single-column edits.

All of them are projections: no shuffle, no change in row count except
:func:`key_by`, which sets aside rows without a key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def namespace_columns(df: DataFrame, namespace: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Prefix every column except ``keep`` with ``<namespace>_``.

    An empty namespace gives ``_<field>``; names keep their case.
    """
    return df.select(*[_q(c).alias(c if c in keep else f"{namespace}_{c}") for c in df.columns])


def key_by(
    df: DataFrame,
    column: str,
    key_name: str = "key",
    observation: Observation | None = None,
    on_null: str = "drop",
) -> DataFrame:
    """Re-key a table by an integer column, named with its prefix.

    The key column ``key_name`` is that column as bigint; other columns are
    unchanged.  Rows whose new key is null are dropped and, when an
    ``observation`` is given, counted in it as ``dropped_null_key`` (read it after
    an action has run).  With ``on_null="error"`` such a row fails the job instead.  No repartitioning happens here: the join that follows
    decides how to distribute the rows.
    """
    dtype = df.schema[column].dataType
    if not isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        raise TypeError(f"key column {column!r} must be integral, not {dtype.simpleString()}")
    src = df
    if observation is not None:
        src = src.observe(
            observation,
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(_q(column).isNull()).alias("dropped_null_key"),
        )
    if on_null not in ("drop", "error"):
        raise ValueError("on_null must be 'drop' or 'error'")
    key = _q(column).cast("bigint")
    if on_null == "error":
        key = F.coalesce(key, F.raise_error(F.lit(f"key {column} is null")).cast("bigint"))
    keyed = src.where(_q(column).isNotNull()) if on_null == "drop" else src
    lead = [_q(c) for c in df.columns if c == "line_id"]
    rest = [_q(c) for c in df.columns if c not in ("line_id", key_name)]
    return keyed.select(*lead, key.alias(key_name), *rest)


def set_column(df: DataFrame, namespace: str, name: str, value: Column) -> DataFrame:
    """Add or overwrite column ``<namespace>_<name>`` on every row."""
    return df.withColumn(f"{namespace}_{name}" if namespace is not None else name, value)


def replace_column(df: DataFrame, column: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Overwrite ``column`` with ``fn(column)`` where it is not null.

    Null stays null, and a column that is not in the table is not added.
    """
    if column not in df.columns:
        return df
    c = _q(column)
    return df.withColumn(column, F.when(c.isNotNull(), fn(c)))


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """Remove a column by its full name; a missing column is not an error."""
    return df.drop(column)
