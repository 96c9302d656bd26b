"""Versioned output tables: create, replace or append, never half-written.

A table is a folder:

``<table>/data-<n>-<token>/``
    Parquet files written by one run.
``<table>/_commits/<n>.json``
    The commit of version ``n``: which data folders make up the table.

A run first writes its data folder, then creates the next commit file, which
names either only the new folder (replace) or the previous folders plus the new
one (append).  Readers take the highest commit.  A run that fails before its
commit leaves the table exactly as it was, readable all along, and a table is
never empty or partial because of a failed run.  Creating the commit file
refuses to overwrite, so two runs racing for one version cannot both win.
Old data folders stay until a retention job removes them; nothing here deletes
data.

Rows can be dealt over :class:`Buckets`.  Runs then replace or read single buckets, and
the files of all others stay as they are.

A run may carry the number of a ``batch``.  The same batch written again, after a stop,
changes nothing.

Runs may declare different columns.  A table has the columns of all its runs, in the
widest type that any of them declared; rows of runs that lack a column are null there.

The commit file is created in one write; on stores where creation is atomic
(HDFS, most object stores' single PUT) the switch is atomic too.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineweave.operators.schema import FieldSpec, apply_schema, merged_schema, project_to_schema, shaped_to

_COMMITS = "_commits"


@dataclass(frozen=True)
class Buckets:
    """Rows dealt over ``number`` folders by a hash of the column ``key``.

    A table keeps the number it began with.  Enough buckets leave a few GB to each.
    """

    key: str
    number: int

    def of(self, key: Column | str | None = None) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(self.key if key is None else key), F.lit(self.number)).cast("int")

    def holding(self, rows: DataFrame, key: str | None = None) -> list[int]:
        """The buckets that ``rows`` belong to: at most ``number``."""
        return sorted(r[0] for r in rows.select(self.of(key)).distinct().collect())


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _jvm_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def _latest_commit(spark: SparkSession, table: str, before_batch: int | None = None) -> dict | None:
    """The last commit, or the last one made before a batch was written."""
    folder = f"{table.rstrip('/')}/{_COMMITS}"
    versions = sorted((n for n in _names(spark, folder) if n.endswith(".json") and n[:-5].isdigit()), reverse=True)
    for name in versions:
        commit = _read_json(spark, f"{folder}/{name}")
        if before_batch is None or commit["batch"] is None or commit["batch"] < before_batch:
            return commit
    return None


def _read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))


def _create_json(spark: SparkSession, path: str, content: dict) -> bool:
    """Write a new file as a whole or not at all; false if ``path`` is taken."""
    fs, p = _jvm_path(spark, path)
    temporary = _jvm_path(spark, f"{path}.{uuid.uuid4().hex}")[1]
    out = fs.create(temporary, False)
    try:
        out.write(bytearray(json.dumps(content).encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(p) and fs.rename(temporary, p):
        return True
    fs.delete(temporary, False)
    return False


class CommitConflict(RuntimeError):
    pass


def table_version(spark: SparkSession, table: str) -> int:
    """Current committed version of a table (0 when it does not exist yet)."""
    commit = _latest_commit(spark, table)
    return commit["version"] if commit else 0


def last_batch(spark: SparkSession, table: str) -> int:
    """Number of the last batch written to a table, -1 if there is none."""
    commit = _latest_commit(spark, table)
    return -1 if commit is None or commit["batch"] is None else commit["batch"]


def last_buckets(spark: SparkSession, table: str) -> set[int]:
    """The buckets that the last run wrote rows to."""
    commit = _latest_commit(spark, table)
    return {p["bucket"] for p in commit["parts"] if p["version"] == commit["version"]} if commit else set()


def write_table(
    df: DataFrame,
    table: str,
    overwrite: bool = True,
    schema: list[FieldSpec] | None = None,
    buckets: Buckets | None = None,
    replaced: Iterable[int] | None = None,
    batch: int | None = None,
) -> int:
    """Write ``df`` as the new contents of ``table`` (or add it, with ``overwrite=False``).

    Creates the table if missing.  With ``schema`` the rows are first projected
    to the declared columns and held to declared types, required fields and
    descriptions; a null in a required field fails the run before anything is
    committed.  With ``buckets`` rows are dealt over them; if ``replaced`` lists some,
    only their contents are replaced.  An append whose columns do not fit those of the
    table is refused (:class:`lineweave.operators.schema.SchemaConflict`) before anything
    is written.  Returns the committed version.
    """
    spark = df.sparkSession
    root = table.rstrip("/")
    commit = _latest_commit(spark, root)
    if batch is not None and commit is not None and commit["batch"] is not None and commit["batch"] >= batch:
        return commit["version"]
    if schema is not None:
        df = apply_schema(project_to_schema(df, schema), schema)
    version = commit["version"] + 1 if commit else 1
    kept, schemas, whole = [], [], merged_schema(T.StructType(), df.schema)
    if commit and (replaced is not None or not overwrite):
        if commit["buckets"] != (buckets.number if buckets else None):
            raise ValueError(f"{root} has {commit['buckets']} buckets")
        gone = set(replaced or ())
        kept, schemas = [p for p in commit["parts"] if p["bucket"] not in gone or p["bucket"] is None], commit["schemas"]
        whole = merged_schema(T.StructType.fromJson(json.loads(commit["schema"])), df.schema)
    if df.schema.json() not in schemas:
        schemas = [*schemas, df.schema.json()]

    folder = f"data-{version:010d}-{uuid.uuid4().hex[:12]}"
    written = {"schema": schemas.index(df.schema.json()), "version": version}
    if buckets is None:
        df.write.mode("errorifexists").parquet(f"{root}/{folder}")
        parts = [{"folder": folder, "bucket": None, **written}]
    else:
        dealt = df.withColumn("_bucket", buckets.of()).hint("rebalance", "_bucket")
        dealt.write.mode("errorifexists").partitionBy("_bucket").parquet(f"{root}/{folder}")
        names = [n for n in _names(spark, f"{root}/{folder}") if n.startswith("_bucket=")]
        parts = [{"folder": f"{folder}/{n}", "bucket": int(n.split("=")[1]), **written} for n in names]
    entry = {
        "version": version,
        "parts": kept + parts,
        "schemas": schemas,
        "schema": whole.json(),
        "buckets": buckets.number if buckets else None,
        "batch": batch if batch is not None or commit is None else commit["batch"],
    }
    if not _create_json(spark, f"{root}/{_COMMITS}/{version:010d}.json", entry):
        raise CommitConflict(f"version {version} of {root} was committed by another run")
    return version


def read_table(
    spark: SparkSession, table: str, buckets: Iterable[int] | None = None, before_batch: int | None = None, newest: bool = False
) -> DataFrame:
    """The committed contents of a table written by :func:`write_table`.

    ``buckets`` limits them to some buckets, whose files alone are read, ``newest`` to the
    rows of the last run.  ``before_batch`` gives the table as it was before that batch.
    """
    root = table.rstrip("/")
    commit = _latest_commit(spark, root, before_batch)
    if commit is None:
        raise FileNotFoundError(f"no committed table at {root}")
    whole = T.StructType.fromJson(json.loads(commit["schema"]))
    wanted = None if buckets is None else set(buckets)
    found = spark.createDataFrame([], whole)
    by_schema: dict[int, list[str]] = {}
    for part in commit["parts"]:
        if (wanted is None or part["bucket"] in wanted) and (not newest or part["version"] == commit["version"]):
            by_schema.setdefault(part["schema"], []).append(f"{root}/{part['folder']}")
    for i, paths in enumerate(by_schema.items()):
        rows = spark.read.schema(T.StructType.fromJson(json.loads(commit["schemas"][paths[0]]))).parquet(*paths[1])
        found = shaped_to(rows, whole) if i == 0 else found.unionByName(shaped_to(rows, whole))
    return found


def table_exists(spark: SparkSession, table: str, before_batch: int | None = None) -> bool:
    return _latest_commit(spark, table, before_batch) is not None
