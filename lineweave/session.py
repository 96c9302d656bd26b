"""Where jobs keep their durable working files.

Tables written by the jobs, streaming checkpoints and lineage cuts all live under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent on a local master (a laptop or a test run) does the library pick
a fresh folder of its own; on a cluster it refuses to guess.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
    root = tempfile.mkdtemp(prefix="lineweave-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the session's working folder."""
    return "/".join([checkpoint_root(spark), *parts])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh place in the working folder and read back.

    For results that several later steps read: they are computed once, a lost executor
    costs a re-read only, and nothing stays in a cache.
    """
    path = work_path(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
