"""Mixing the sources of a corpus to target weights by systematic sampling.

Sizes are counted in words.  Every document of a source has the same number of
expected copies: the source's target divided by its size.  The documents of a
source stand in one order; their expected copies are summed along it, one offset
drawn for the source is added, and a document is taken once for each whole number
that its share of the sum crosses.  As the order goes by size, short and long
documents are taken evenly and the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave.session import stored

#: Relative weights, repeated along the sources in code point order.
WEIGHTS = (5, 2, 1)
#: A source's documents are ranked in cells of (size class, salt), so that a source
#: holding most of the corpus is ranked by many tasks.
SALTS = 256
#: Offsets are multiples of one over this power of two, so that sums stay exact.
OFFSET_STEPS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab to carriage return."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeat: int = 3) -> DataFrame:
    """(source, source_size) with each source's ``target`` of words.

    Targets share the total size by weight.  None exceeds ``max_repeat`` times its
    source; what is cut off is shared again by weight among the others.  Sorting by
    the level at which a source reaches its limit gives the final level at once:
    the first source that stays below its limit sets it, and levels taken further on
    only fall.  Works on one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum("_weight").over(after)
    return (
        sizes.withColumn("_place", (F.row_number().over(order) - 1) % len(weights))
        .withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("_place")))
        .withColumn("_cap", F.col("source_size") * max_repeat)
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.col("_cap").cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap").cast("double"))))
        .select("source", "source_size", "target")
    )


def copies_to_take(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """How often the mix takes each document: ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    The result has one row per row of ``docs`` with its doc_id and source.  A
    document without words is never counted towards a target; it is taken as often
    as any other of its source, with ``taken`` 0.  A source without any word is not
    taken.  Null sources form one source, placed last.  Rows that repeat a doc_id
    are separate documents.  The same ``seed`` gives the same mix.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
        .withColumn("_salt", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SALTS)).cast("int")),
        "mix-sizes",
    )
    cells = sizes.groupBy("source", "_class", "_salt").agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_words"))
    cells = stored(cells, "mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("_words").alias("source_size")), **options)
    along = Window.partitionBy("source").orderBy("_class", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumn("_before", F.coalesce(F.sum("_n").over(along), F.lit(0))).drop("_n", "_words")
    renamed = targets.withColumnRenamed("source", "_of")
    placed = placed.join(renamed, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    placed = placed.select(*[F.col(c).alias(f"c{c}" if c in ("source", "_class", "_salt") else c) for c in placed.columns])

    inside = Window.partitionBy("source", "_class", "_salt").orderBy("size", "doc_id")
    ranked = sizes.withColumn("_rank", F.row_number().over(inside))
    same_cell = F.col("source").eqNullSafe(F.col("csource")) & (F.col("_class") == F.col("c_class")) & (F.col("_salt") == F.col("c_salt"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    until = lambda place: F.floor(place * expected + offset)
    place = F.col("_before") + F.col("_rank")
    return (
        ranked.join(placed, same_cell)
        .withColumn("copies", until(place) - until(place - 1))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def mixed_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it.

    Columns stay as they are; rows that the mix skips are gone.
    """
    copies = copies_to_take(docs, seed, **options).select(F.col("doc_id").alias("_id"), F.col("source").alias("_of"), F.col("size").alias("_size"), "copies")
    # Rows that share id, source and size are interchangeable here: each takes the next copy count.
    copies = copies.groupBy("_id", "_of", "_size").agg(F.sort_array(F.collect_list("copies")).alias("_copies"))
    nth = Window.partitionBy("doc_id", "source", "_words").orderBy(F.xxhash64("text"))
    numbered = docs.withColumn("_words", word_count(F.col("text"))).withColumn("_nth", F.row_number().over(nth) - 1)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_of")) & (F.col("_words") == F.col("_size"))
    taken = numbered.join(copies, same).withColumn("_times", F.get("_copies", F.col("_nth")).cast("int"))
    return (
        taken.where("_times > 0")
        .withColumn("_time", F.explode(F.array_repeat(F.lit(0), F.col("_times"))))
        .select(*docs.columns)
    )
