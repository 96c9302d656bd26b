"""Physical plans: where the work runs, and what is never done."""

from pyspark.sql import functions as F

from lineweave.functions import json_lines as J
from lineweave.operators import joins as JN
from lineweave.sources import registry as R
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_python_once_and_json_once(spark):
    typed = R.load_export(spark, data_dir("sf0.01"), "pessoa")
    plan = _plan(typed.where(F.col("pessoa_id").isNotNull()))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("parseJson(line") == 1


def test_scan_reads_only_needed_columns(spark):
    typed = R.load_export(spark, data_dir("sf0.01"), "pessoa", fields=["id"])
    df = typed.select("line_id", "pessoa_id")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    schemas = [line.strip() for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<line_id:bigint,line:string>"]


def test_small_lookup_is_a_broadcast_join(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "id bigint, nome string").write.parquet(f"{tmp_path}/dim")
    dim = spark.read.parquet(f"{tmp_path}/dim")
    fact = spark.range(100).select(F.col("id").alias("line_id"), (F.col("id") % 3).alias("t_c"))
    out = JN.lookup_decode(fact, "t_c", JN.load_lookup_table(dim, "id", "nome"))
    assert "BroadcastHashJoin" in _plan(out)
