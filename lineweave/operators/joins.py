"""Joins on integer keys, co-grouping and id-to-label lookups.

Fact-to-fact joins are plain equi-joins: Spark picks sort-merge or shuffled hash
join and adaptive execution splits skewed key partitions (a single account can
hold a tenth of a table) where both sides are shuffled for the join.  Where one side
is already dealt by the key, :func:`spread_join` deals the rows of hot keys anew.
Dimensions are joined likewise: Spark broadcasts them if their size in bytes allows;
of larger ones only the rows in use are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Every pair of rows with equal, non-null keys; both key columns are kept.

    m left and n right rows of a key give m*n rows.  Column names of the two
    sides must not clash (namespace them first, or use :func:`merged_join`).
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}; namespace them or use merged_join")
    l, r = left.alias("l"), right.alias("r")
    return l.join(r, F.col(f"l.`{left_key}`") == F.col(f"r.`{right_key}`"), "inner")


def hot_keys(rows: DataFrame, key: str, share: float) -> list[int]:
    """Keys that hold about ``share`` of ``rows`` or more, most frequent first.

    They come from a sketch of fixed size, in one pass without a shuffle of the rows.
    """
    most = int(2 / share)
    found = rows.where(_q(key).isNotNull()).select(_q(key).cast("bigint").alias("key"))
    top = found.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(key, {most}, {10 * most})").alias("top")).first()
    return [item["item"] for item in top["top"] or [] if item["count"] >= share * top["n"]]


def spread_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: list[int], pieces: int) -> DataFrame:
    """:func:`inner_join` in which the ``hot`` keys' rows of ``right`` are dealt into ``pieces``.

    Each piece meets a copy of the left rows of its key, so ``left`` should be the side
    with few rows for them.  Pieces follow from the rows' contents: a task that is run
    again deals them alike.
    """
    if not hot:
        return inner_join(left, right, left_key, right_key)
    of_row = F.pmod(F.xxhash64(*[_q(c) for c in right.columns]), F.lit(pieces)).cast("int")
    dealt = right.withColumn("_piece", F.when(_q(right_key).isin(hot), of_row).otherwise(0))
    last = F.when(_q(left_key).isin(hot), F.lit(pieces - 1)).otherwise(0)
    copied = left.withColumn("_copy", F.explode(F.sequence(F.lit(0), last)))
    met = copied.join(dealt, (_q(left_key) == _q(right_key)) & (F.col("_copy") == F.col("_piece")))
    return met.drop("_copy", "_piece")


def merged_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Join on the keys and merge each matched pair into one row, ready to be joined again.

    For a column present on both sides the right value wins where it is not null, else the
    left value survives; such columns must have the same type.  No column is renamed: the
    left columns come first, then those that only the right side has.
    """
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.`{left_key}`") == F.col(f"r.`{right_key}`"), "inner")
    cols = []
    for c in left.columns:
        value = F.col(f"l.`{c}`")
        if c in right.columns:
            lt, rt = left.schema[c].dataType, right.schema[c].dataType
            if lt != rt:
                raise TypeError(f"column {c!r} is {lt.simpleString()} on the left and {rt.simpleString()} on the right")
            value = F.coalesce(F.col(f"r.`{c}`"), value)
        cols.append(value.alias(c))
    return joined.select(*cols, *[F.col(f"r.`{c}`") for c in right.columns if c not in left.columns])


def merge_columns(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_id: str = "line_id",
    right_id: str = "line_id",
) -> DataFrame:
    """:func:`merged_join` that keeps both row ids, as ``left_<id>`` and ``right_<id>``."""
    ids = [f"left_{left_id}", f"right_{right_id}"]
    merged = merged_join(left.withColumnRenamed(left_id, ids[0]), right.withColumnRenamed(right_id, ids[1]), left_key, right_key)
    return merged.select(*ids, *[_q(c) for c in merged.columns if c not in ids])


def cogroup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_value: str = "line_id",
    right_value: str = "line_id",
) -> DataFrame:
    """For every key on either side: counts and the sorted bags of row ids.

    Output: key, n_left, n_right, left_<value>s, right_<value>s; a missing side
    gives 0 and an empty array.  Each side is reduced to one row per key before
    the full outer join, so only per-key aggregates cross the shuffle.
    """
    lg = (
        left.where(_q(left_key).isNotNull())
        .groupBy(_q(left_key).cast("bigint").alias("key"))
        .agg(F.count(F.lit(1)).alias("n_left"), F.sort_array(F.collect_list(_q(left_value))).alias("left_ids"))
    )
    rg = (
        right.where(_q(right_key).isNotNull())
        .groupBy(_q(right_key).cast("bigint").alias("key"))
        .agg(F.count(F.lit(1)).alias("n_right"), F.sort_array(F.collect_list(_q(right_value))).alias("right_ids"))
    )
    empty = F.array().cast("array<bigint>")
    return lg.join(rg, "key", "full_outer").select(
        "key",
        F.coalesce("n_left", F.lit(0)).alias("n_left"),
        F.coalesce("n_right", F.lit(0)).alias("n_right"),
        F.coalesce("left_ids", empty).alias(f"left_{left_value}s"),
        F.coalesce("right_ids", empty).alias(f"right_{right_value}s"),
    )


class LookupTableError(ValueError):
    pass


@dataclass
class LookupTable:
    """A validated id-to-label dimension: columns ``id`` (bigint) and ``label`` (string)."""

    frame: DataFrame
    rows: int

    def for_join(self) -> DataFrame:
        """The table as a join side; Spark broadcasts it if its size in bytes allows."""
        return self.frame


def load_lookup_table(dim: DataFrame, key: str, value: str, validate: bool = True) -> LookupTable:
    """Reduce a dimension to (id, label) and check that ids are present and unique.

    The check is one small aggregate job over the dimension.
    """
    frame = dim.select(_q(key).cast("bigint").alias("id"), _q(value).cast("string").alias("label"))
    stats = frame.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_distinct("id").alias("distinct_ids"),
    ).first()
    rows, null_ids, distinct = stats["rows"], stats["null_ids"], stats["distinct_ids"]
    if validate:
        if null_ids:
            raise LookupTableError(f"dimension has {null_ids} lines with a null id")
        if distinct != rows - null_ids:
            raise LookupTableError(f"dimension has {rows - null_ids - distinct} repeated ids")
    return LookupTable(frame, rows)


#: Dimensions with more rows are reduced to the ids in use before they are joined.
LARGE_DIMENSION = 1_000_000
#: Size in bits of the filter that tells which ids are in use: 16 MB.
FILTER_BITS = 1 << 27


def rows_in_use(dim: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``dim`` whose ``key`` is among ``ids`` (one column), and a few others.

    The ids set bits of a table of fixed size, which is sent to every task, so rows that
    match nothing are left out before any shuffle.
    """
    bit = lambda column: F.pmod(F.xxhash64(column.cast("bigint")), F.lit(FILTER_BITS))
    marks = ids.select(bit(_q(ids.columns[0])).alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(_bit & 63)))").alias("_marks"))
    found = dim.withColumn("_bit", bit(_q(key))).join(F.broadcast(marks), F.shiftright("_bit", 6) == F.col("_word"))
    return found.where(F.expr("shiftrightunsigned(_marks, int(_bit & 63)) & 1 = 1")).select(*[_q(c) for c in dim.columns])


def lookup_decode(fact: DataFrame, column: str, table: LookupTable) -> DataFrame:
    """Replace ``column`` in place with its label.

    Unknown id or null label: the id as decimal text.  Null id: null.  Row count
    and column order are unchanged.  With a large dimension ``fact`` is read twice, first
    for its ids alone.
    """
    rows = table.for_join()
    if table.rows > LARGE_DIMENSION:
        rows = rows_in_use(rows, "id", fact.where(_q(column).isNotNull()).select(_q(column)))
    dim = rows.select(F.col("id").alias("_lk_id"), F.col("label").alias("_lk_label"))
    joined = fact.join(dim, _q(column) == F.col("_lk_id"), "left")
    decoded = F.when(_q(column).isNotNull(), F.coalesce(F.col("_lk_label"), _q(column).cast("string")))
    return joined.select(*[decoded.alias(c) if c == column else _q(c) for c in fact.columns])


@dataclass(frozen=True)
class LookupSpec:
    """Decode ``columns`` (field names without prefix) with a dimension's id -> label."""

    table: LookupTable
    columns: tuple[str, ...]


def lookup(table: LookupTable, *columns: str) -> LookupSpec:
    return LookupSpec(table, tuple(columns))


def lookup_decode_many(fact: DataFrame, namespace: str, specs: list[LookupSpec], key_field: str = "id") -> DataFrame:
    """Apply several lookup specs during a load; the last spec naming a column wins.

    Specs name fields without prefix.  Decoding the key field is refused before
    anything runs, since the table is keyed on its integer value.
    """
    chosen: dict[str, LookupTable] = {}
    for spec in specs:
        for c in spec.columns:
            if c == key_field:
                raise ValueError(f"lookup on the key field {key_field!r} is not allowed")
            chosen[c] = spec.table
    out = fact
    for c, table in chosen.items():
        out = lookup_decode(out, f"{namespace}_{c}" if namespace else c, table)
    return out
