"""Landed export lines: locating them and reading them as text.

An export lands as newline-delimited JSON files named
``<export>/<YYYY-MM-DD>/<part>.json``.  Two landing layouts are read:

* a *landing table*: one row per line with ``line_id`` (landing sequence),
  ``file_name``, ``landed_at`` and ``line`` (columnar copy of the raw files, one
  table per export, ``<base>/<export>_export.parquet``);
* the raw files themselves under ``<base>/<export>/``; their lines are numbered by file and
  byte offset.

Nothing here parses JSON; see :mod:`lineweave.functions.json_lines`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of a line's number that hold its offset: files of up to a terabyte, eight million of them.
OFFSET_BITS = 40
#: Length of the mark that may begin a UTF-8 file.
BYTE_ORDER_MARK = 3
LINE_COLUMNS = ("line_id", "file_name", "landed_at", "line")


def landing_table_path(base: str, export: str) -> str:
    """Location of an export's landing table under ``base``."""
    return f"{base.rstrip('/')}/{export}_export.parquet"


def read_landing_table(spark: SparkSession, base: str, export: str) -> DataFrame:
    """All landed lines of one export: line_id, file_name, landed_at, line.

    Lines are parsed in the tasks that scan them, so the size of scan splits and row
    groups decides how far parsing spreads.
    """
    return spark.read.parquet(landing_table_path(base, export)).select(*LINE_COLUMNS)


def scan_named_lines(lines: DataFrame, export: str) -> DataFrame:
    """Lines of the files that belong to ``export`` (file_name under ``<export>/``).

    The match is on the leading folder of the file name, case-sensitive; the text
    comes back verbatim, blank lines as empty strings, repeats kept.
    """
    prefix = f"{export}/"
    return lines.where(F.col("file_name").startswith(prefix))


def numbered_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Lines of the text files at ``path``, each with its place in its file.

    Columns: line_id, file_path, landed_at (when the file was last changed), byte_offset and
    n_bytes (without the newline) and line, verbatim.  Only U+000A ends a line.  A byte order
    mark at the beginning of a file is not part of its first line, and bytes that are no UTF-8
    read as U+FFFD.

    ``line_id`` is made of the file's number, in order of paths, and the offset, so it does
    not depend on how Spark divides the files for reading.  Tasks count bytes within their
    split; what lies before it is summed up per split first, without moving any text.
    """
    raw = spark.read.options(**options).option("lineSep", "\n").text(path)
    meta = F.col("_metadata")
    split = [F.xxhash64(meta["file_path"]).alias("_file"), meta["file_block_start"].alias("_split")]
    sizes = raw.select(*split, meta["file_path"].alias("file_path"), meta["file_size"].alias("_size"), F.octet_length("value").alias("_n"))
    splits = sizes.groupBy("_file", "_split").agg(F.min("file_path").alias("file_path"), F.max("_size").alias("_size"), F.sum(F.col("_n") + 1).alias("_bytes"))
    of_file = Window.partitionBy("_file")
    before = of_file.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # The last line may lack its newline; what else is missing from a file's size is a byte order mark.
    mark = F.when(F.col("_size") - F.sum("_bytes").over(of_file) >= BYTE_ORDER_MARK - 1, BYTE_ORDER_MARK).otherwise(0)
    splits = splits.select(
        F.col("_file").alias("_of"),
        F.col("_split").alias("_at"),
        (F.coalesce(F.sum("_bytes").over(before), F.lit(0)) + mark).alias("_before"),
        (F.dense_rank().over(Window.orderBy("file_path")) - 1).cast("long").alias("_number"),  # a row for each split
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, at = None, 0
        for batch in batches:
            lengths = pc.binary_length(batch.column("line")).to_numpy()
            keys = np.stack([batch.column(c).to_numpy() for c in ("_file", "_split")], axis=1)
            heads = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
            places = np.zeros(len(lengths), np.int64)
            for a, b in zip(heads, [*heads[1:], len(lengths)], strict=True):
                at = at if tuple(keys[a]) == last else 0
                ends = at + np.cumsum(lengths[a:b] + 1)
                places[a:b], at, last = ends - lengths[a:b] - 1, ends[-1], tuple(keys[a])
            yield batch.append_column("_within", pa.array(places)).append_column("n_bytes", pa.array(lengths, pa.int64()))

    columns = "_file long, _split long, file_path string, landed_at timestamp, line binary"
    lines = raw.select(*split, meta["file_path"].alias("file_path"), meta["file_modification_time"].alias("landed_at"), F.col("value").cast("binary").alias("line"))
    found = lines.mapInArrow(count, f"{columns}, _within long, n_bytes long").join(splits, (F.col("_file") == F.col("_of")) & (F.col("_split") == F.col("_at")))
    offset = F.col("_before") + F.col("_within")
    return found.select(
        F.shiftleft("_number", OFFSET_BITS).bitwiseOR(offset).alias("line_id"), "file_path", "landed_at", offset.alias("byte_offset"), "n_bytes", F.make_valid_utf8(F.col("line").cast("string")).alias("line")
    )


def read_export_files(spark: SparkSession, base: str, export: str) -> DataFrame:
    """Raw landed files of ``export`` under ``<base>/<export>/`` as lines, placed as in :func:`numbered_lines`.

    ``file_name`` is the path relative to ``base``.
    """
    found = numbered_lines(spark, f"{base.rstrip('/')}/{export}", recursiveFileLookup="true", pathGlobFilter="*.json")
    name = F.regexp_extract("file_path", rf"({export}/[^/]*/[^/]*|{export}/[^/]*)$", 1)
    return found.select("line_id", name.alias("file_name"), "landed_at", "line", "byte_offset", "n_bytes")


def read_line(spark: SparkSession, base: str, file_name: str, byte_offset: int, n_bytes: int) -> str:
    """One line of a raw file, read by its place alone."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{file_name}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(byte_offset)
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, n_bytes)).decode("utf-8", "replace")
    finally:
        stream.close()


def read_named_file(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lines of ``<base>/<name>.json``, a single file or a folder of parts, verbatim.

    Nothing else below ``base`` is read.  Lines are placed as in :func:`numbered_lines`.
    """
    found = numbered_lines(spark, f"{base.rstrip('/')}/{name}.json")
    return found.select("line_id", F.lit(f"{name}.json").alias("file_name"), "landed_at", "line")


def export_of(file_name_col: str = "file_name"):
    """The export name: the text before the first '/' of the file name."""
    return F.substring_index(F.col(file_name_col), "/", 1)
