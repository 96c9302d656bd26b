"""Tables kept current from batches of newly landed lines.

Lines that have arrived are kept in bucketed tables, dealt by the key of the rows they
contribute to.  A batch adds its lines, computes the target anew for the buckets they fall
into, and replaces only those.  Every write carries the number of the batch, so a batch
that is run again after a stop takes up where it ended, and counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.functions.json_lines import parse_lines
from lineweave.sources import registry as R
from lineweave.sources.exports import read_landing_table
from lineweave.sources.tables import Buckets, last_batch, last_buckets, read_table, table_exists, write_table

#: Buckets of a target.  The fewer keys a batch holds against them, the less is rewritten.
BUCKETS = 16

PAIR_COLUMNS = [
    "pessoa_id",
    "pessoa_nome",
    "pessoa_doc",
    "pessoa_score",
    "score1_score1",
    "pessoa_line_id",
    "score1_line_id",
]


def apply_batch(
    root: str,
    batch: int,
    lines: dict[str, tuple[DataFrame, str]],
    build: Callable[..., DataFrame],
    key: str,
    buckets: int = BUCKETS,
) -> None:
    """Bring ``<root>/target`` up to date with new ``lines``.

    ``lines`` gives new rows and their key by name.  ``build`` takes all rows so far under
    these names, some buckets at a time, and returns the target's rows; these must depend
    only on rows whose key equals their column ``key``.
    """
    touched = set()
    for name, (rows, own_key) in lines.items():
        spark = rows.sparkSession
        write_table(rows, f"{root}/{name}", overwrite=False, buckets=Buckets(own_key, buckets), batch=batch)
        touched |= last_buckets(spark, f"{root}/{name}")
    if last_batch(spark, f"{root}/target") < batch:
        target = build(**{name: read_table(spark, f"{root}/{name}", buckets=touched) for name in lines})
        write_table(target, f"{root}/target", buckets=Buckets(key, buckets), replaced=touched, batch=batch)


def person_score_pairs(pessoa: DataFrame, score1: DataFrame) -> DataFrame:
    """Every pair of a person line and a score line with one id."""
    return pessoa.join(score1, pessoa["pessoa_id"] == score1["score1_id"]).select(*PAIR_COLUMNS)


def keyed_pessoa(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("pessoa_id").isNotNull()).select(
        F.col("line_id").alias("pessoa_line_id"), "pessoa_id", "pessoa_nome", "pessoa_doc", "pessoa_score"
    )


def keyed_score1(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("score1_id").isNotNull()).select(
        F.col("line_id").alias("score1_line_id"), "score1_id", "score1_score1"
    )


def run_until(spark: SparkSession, base: str, root: str, cutoff, buckets: int = BUCKETS) -> None:
    """Apply, as one batch, every file landed up to ``cutoff`` and not applied yet.

    The files of a batch are recorded in ``<root>/files`` before their lines are read, so a
    run that was stopped is first completed with the files it had.  File names stay in
    tables; only lines of new files are parsed.
    """
    files, fields = f"{root}/files", {"pessoa": ["id", "nome", "doc", "score"], "score1": ["id", "score1"]}
    landed = {e: read_landing_table(spark, base, e) for e in fields}
    while True:
        batch = last_batch(spark, f"{root}/target") + 1
        if last_batch(spark, files) < batch:
            names = landed["pessoa"].unionByName(landed["score1"]).where(F.col("landed_at") <= F.lit(cutoff)).select("file_name").distinct()
            if table_exists(spark, files):
                names = names.join(read_table(spark, files), "file_name", "left_anti")
            if names.isEmpty():
                return
            write_table(names, files, overwrite=False, batch=batch)
        names = read_table(spark, files, newest=True)
        new = {e: R.typed_export(parse_lines(lines.join(names, "file_name", "left_semi")), e, fields=fields[e]) for e, lines in landed.items()}
        lines = {"pessoa": (keyed_pessoa(new["pessoa"]), "pessoa_id"), "score1": (keyed_score1(new["score1"]), "score1_id")}
        apply_batch(root, batch, lines, person_score_pairs, "pessoa_id", buckets)
