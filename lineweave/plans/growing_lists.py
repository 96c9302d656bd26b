"""Lists of children that grow, kept split: a late child moves only those behind it.

A parent's ordered children are cut into chunks by position (see
:mod:`lineweave.operators.nested`).  A child that lands late takes its ordered place and
shifts all later children, across chunks too.  Chunks before that place stay as they are,
so a parent with very many children is never read as a whole.

``<root>/chunks``
    One row for each key and chunk, with its children.  Rows are dealt over buckets in
    ranges of :data:`RANGE` chunks, so different stretches of a long list are different files.
``<root>/sizes``
    How many children each chunk has, and the first one's place in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.operators.nested import DEFAULT_LIMIT, child_positions, chunk_of, chunk_start, last_chunk
from lineweave.session import stored
from lineweave.sources.tables import Buckets, last_batch, read_table, table_exists, write_table

#: Neighbouring chunks of a list that share a bucket.
RANGE = 16


def _range_key(chunk: Column) -> Column:
    return F.xxhash64("key", F.floor(chunk / RANGE))


def _place(order: list[str]) -> Column:
    """Order of children as a value, nulls last."""
    return F.struct(*[x for o in order for x in (F.col(o).isNull().alias(f"no_{o}"), F.col(o).alias(o))])


def _before(spark: SparkSession, table: str, batch: int, buckets: list[int], empty: str) -> DataFrame:
    """Some buckets of a table as it was before a batch."""
    if table_exists(spark, table, before_batch=batch):
        return read_table(spark, table, buckets=buckets, before_batch=batch)
    return spark.createDataFrame([], empty)


def add_children(root: str, batch: int, children: DataFrame, key: str, order: list[str], buckets: int, limit: int = DEFAULT_LIMIT) -> None:
    """Put the ``children`` of one batch into their places.

    ``order`` begins with an integer column, and no two children of a key are alike in it.
    Children without a key are left out.  The same batch given again changes nothing.
    """
    spark = children.sparkSession
    tables = {name: f"{root}/{name}" for name in ("chunks", "sizes")}
    if min(last_batch(spark, t) for t in tables.values()) >= batch:
        return
    new = stored(children.where(F.col(key).isNotNull()).withColumnRenamed(key, "key"), "new-children")
    fields = [c for c in new.columns if c != "key"]
    by_key, by_range = Buckets("key", buckets), Buckets("_range", buckets)

    # From which chunk on each list changes, and how long it becomes.
    place = _place(order)
    size_buckets = by_key.holding(new)
    empty = f"key bigint, chunk int, n bigint, first {new.select(place.alias('x')).schema['x'].dataType.simpleString()}"
    sizes = _before(spark, tables["sizes"], batch, size_buckets, empty)
    first_new = new.groupBy("key").agg(F.min(place).alias("_place"), F.count(F.lit(1)).alias("_n"))
    old = sizes.join(first_new, "key").groupBy("key").agg(F.max(F.when(F.col("first") <= F.col("_place"), F.col("chunk"))).alias("_from"), F.sum("n").alias("_old"))
    changed = first_new.join(old, "key", "left").select(
        "key", F.coalesce("_from", F.lit(0)).alias("_from"), last_chunk(F.col("_n") + F.coalesce("_old", F.lit(0)), limit).alias("_last")
    )
    changed = stored(changed, "changed-lists")

    # Read the chunks from there on, and put old and new children in order.
    ranges = changed.select("key", F.explode(F.sequence(F.floor(F.col("_from") / RANGE), F.floor(F.col("_last") / RANGE))).alias("_r"))
    range_buckets = by_range.holding(ranges.select(F.xxhash64("key", "_r").alias("_range")))
    items = f"array<{new.select(F.struct(*fields).alias('x')).schema['x'].dataType.simpleString()}>"
    chunks = _before(spark, tables["chunks"], batch, range_buckets, f"key bigint, chunk int, items {items}, _range bigint")
    met = chunks.join(changed, "key", "left")
    moves = F.coalesce(F.col("chunk") >= F.col("_from"), F.lit(False))
    moved = met.where(moves).select("key", F.inline("items"))
    behind = stored(moved.select("key", *fields).unionByName(new), "moved-children")
    placed = child_positions(behind, "key", order, "_at").join(changed.select("key", "_from"), "key")
    at = F.col("_at") + chunk_start(F.col("_from"), limit) - 1
    rebuilt = placed.withColumn("_at", at).groupBy("key", chunk_of(F.col("_at"), limit).alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("_at", *fields))).alias("_items"))
    rebuilt = rebuilt.select("key", "chunk", F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("items"), _range_key(F.col("chunk")).alias("_range"))
    rebuilt = stored(rebuilt, "new-chunks")
    write_table(met.where(~moves).select(rebuilt.columns).unionByName(rebuilt), tables["chunks"], buckets=by_range, replaced=range_buckets, batch=batch)

    head = F.col("items")[0]
    first = F.struct(*[x for o in order for x in (head[o].isNull().alias(f"no_{o}"), head[o].alias(o))])
    described = rebuilt.select("key", "chunk", F.size("items").cast("long").alias("n"), first.alias("first"))
    kept = sizes.join(changed, "key", "left").where("_from is null or chunk < _from").select(described.columns)
    write_table(kept.unionByName(described), tables["sizes"], buckets=by_key, replaced=size_buckets, batch=batch)


def split_lists(spark: SparkSession, root: str, name: str, fields: list[str]) -> DataFrame:
    """``key``, ``chunk`` and the list ``name`` of children, reduced to ``fields``."""
    return read_table(spark, f"{root}/chunks").select("key", "chunk", F.transform("items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name))
