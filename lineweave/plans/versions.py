"""Current-version tables: newest person version, last landed inquiry line.

Picking one row per id is a hash aggregate of ``max(struct(rank..., row))``:
partial maxima are combined map-side, so a hot id costs one small row per task,
not a sort of all its versions.  Upserts merge new versions into the stored
table with the same reduction, so a version that lands late never replaces a
newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.session import stored
from lineweave.sources.tables import Buckets, read_table, table_exists, write_table

#: Buckets of a current table.
BUCKETS = 16

PERSON_COLUMNS = [
    "pessoa_id",
    "line_id",
    "pessoa_nome",
    "pessoa_doc",
    "pessoa_score",
    "pessoa_city_id",
    "pessoa_segment_id",
    "pessoa_active",
    "pessoa_updated_at",
]

INQUIRY_COLUMNS = ["inquiry_id", "line_id", "inquiry_pessoa_id", "inquiry_amount", "inquiry_at"]


def pick_latest(df: DataFrame, key: str, rank: list[Column], columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``rank`` tuple."""
    ranked = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], F.struct(*columns).alias("_row"))
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select("_best._row.*").select(*columns)


def person_rank(df: DataFrame | None = None) -> list[Column]:
    """Newest ``pessoa_updated_at`` first (a null ranks below every time), then greatest line_id."""
    return [F.col("pessoa_updated_at").isNotNull(), F.col("pessoa_updated_at"), F.col("line_id")]


def latest_person(pessoa: DataFrame) -> DataFrame:
    """Per person id, its newest version, taken whole."""
    return pick_latest(pessoa, "pessoa_id", person_rank(pessoa), PERSON_COLUMNS)


def latest_inquiry(inquiry: DataFrame) -> DataFrame:
    """Per inquiry id, its line with the latest landing time (ties: greatest line_id)."""
    return pick_latest(inquiry, "inquiry_id", [F.col("landed_at"), F.col("line_id")], INQUIRY_COLUMNS + ["landed_at"])


def upsert_latest(
    spark: SparkSession,
    table: str,
    incoming: DataFrame,
    key: str,
    rank: list[Column],
    columns: list[str],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge ``incoming`` versions into the current table at ``table`` by ``key``.

    The stored row and the new candidates compete under the same ranking, so
    re-applying a batch changes nothing and a late older version loses.  Only
    the buckets of the incoming keys are read and replaced, all in one commit.
    """
    candidates = stored(incoming.select(*columns).where(F.col(key).isNotNull()), "candidates")
    dealt = Buckets(key, buckets)
    touched = dealt.holding(candidates)
    if table_exists(spark, table):
        candidates = read_table(spark, table, buckets=touched).select(*columns).unionByName(candidates)
    write_table(pick_latest(candidates, key, rank, columns), table, buckets=dealt, replaced=touched)
    return read_table(spark, table)
