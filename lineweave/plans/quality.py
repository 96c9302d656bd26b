"""Export quality reports: broken lines, unkeyable lines, duplicates, drift.

Each report is one declarative Spark plan over the parsed lines; the per-line
work stays in JVM expressions and the per-group work in hash aggregates that
combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lineweave.functions import json_lines as J
from lineweave.sources import registry as R
from lineweave.sources.exports import export_of


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def malformed_lines(parsed: DataFrame, export: str, observation: Observation | None = None) -> DataFrame:
    """Lines that are not exactly one well-formed JSON object, with their kind.

    With an ``observation`` the number of such lines is recorded as the job
    metric ``malformed_<export>``.
    """
    bad = F.col("kind").isNotNull() & (F.col("kind") != F.lit("ok"))
    src = parsed
    if observation is not None:
        src = src.observe(observation, F.count_if(bad).alias(f"malformed_{export}"))
    return src.where(bad).select(F.lit(export).alias("export"), "line_id", "n_objects", "kind")


def unkeyed_lines(parsed: DataFrame, export: str, key_field: str = R.KEY_FIELD, keep_all: bool = False) -> DataFrame:
    """Lines whose key field is not a JSON integer within 64 bits, with the reason.

    'no_object': the line completes no object; 'missing': no object gives the
    key a non-null value; 'not_integer': the winning value is text, a float or
    an integer beyond 64 bits (or a nested value).  With ``keep_all`` every
    parsed row is kept, with a null reason when the line is keyed.
    """
    raw = J.raw_field(key_field)
    key = J.typed(raw, "bigint", key=True)
    # obj keeps scalars only on irregular lines; obj_any still shows a nested key value.
    raw_any = J.raw_field(key_field, "obj_any")
    absent = (raw.isNull() | (J.variant_type(raw) == F.lit("VOID"))) & (
        raw_any.isNull() | (J.variant_type(raw_any) == F.lit("VOID"))
    )
    reason = (
        F.when(F.col("n_objects") == 0, F.lit("no_object"))
        .when(absent, F.lit("missing"))
        .otherwise(F.lit("not_integer"))
    )
    if keep_all:
        return parsed.withColumn("reason", F.when(key.isNull(), reason))
    return parsed.where(key.isNull()).select(F.lit(export).alias("export"), "line_id", "line", reason.alias("reason"))


def scalar_fields(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line and field holding a non-null scalar in the folded object.

    Columns: ``keep``, field, value (variant), json_type.
    """
    fields = J.explode_fields(parsed, "obj", keep)
    typed = fields.withColumn("json_type", J.json_type(F.col("value")))
    return typed.where(F.col("json_type").isin("integer", "float", "bigint_overflow", "string", "boolean"))


def any_fields(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line and field present in the last object that has it, any JSON type."""
    src = parsed.withColumn("_any", F.coalesce(F.col("obj_any"), F.col("obj")))
    fields = J.explode_fields(src, "_any", keep)
    return fields.withColumn("json_type", J.json_type(F.col("value")))


def json_scalar_typing(parsed: DataFrame) -> DataFrame:
    """Each top-level scalar of each line typed by its own JSON type."""
    f = scalar_fields(parsed, keep=("line_id", "obj_text"))
    as_double = F.try_variant_get(F.col("value"), "$", "double")
    # Beyond 64 bits only the text tells an integer, which has no row, from a float.
    beyond = F.col("json_type").isin("float", "bigint_overflow") & (F.abs(as_double) >= 2.0**63)
    written = F.from_json("obj_text", "map<string,string>")[F.col("field")]
    kind = F.when(beyond, F.when(written.rlike("^-?[0-9]+$"), "bigint_overflow").otherwise("float")).otherwise(F.col("json_type"))
    f = f.withColumn("json_type", kind).where(F.col("json_type") != F.lit("bigint_overflow"))
    f = f.where((F.col("json_type") != F.lit("float")) | (as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))))
    return f.select(
        "line_id",
        "field",
        "json_type",
        F.when(F.col("json_type") == "integer", F.try_variant_get("value", "$", "bigint")).alias("int_value"),
        F.when(F.col("json_type") == "float", as_double).alias("float_value"),
        F.when(F.col("json_type") == "string", F.try_variant_get("value", "$", "string")).alias("text_value"),
        F.when(F.col("json_type") == "boolean", F.try_variant_get("value", "$", "boolean")).alias("bool_value"),
    )


def infer_schema(parsed: DataFrame, export: str) -> DataFrame:
    """Per field with a non-null scalar somewhere: lines with a value and one column type."""
    f = scalar_fields(parsed)
    agg = f.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("json_type") != "integer").alias("_not_int"),
        F.count_if(~F.col("json_type").isin("integer", "float", "bigint_overflow")).alias("_not_num"),
        F.count_if(F.col("json_type") != "boolean").alias("_not_bool"),
    )
    kind = (
        F.when(F.col("_not_int") == 0, F.lit("bigint"))
        .when(F.col("_not_num") == 0, F.lit("double"))
        .when(F.col("_not_bool") == 0, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return agg.select(F.lit(export).alias("export"), "field", kind.alias("type"), "n_values")


def field_type_profile(parsed: DataFrame, export: str) -> DataFrame:
    """Lines per field and JSON type, nulls, objects and arrays included."""
    f = any_fields(parsed)
    jt = F.when(F.col("json_type") == "bigint_overflow", F.lit("float")).otherwise(F.col("json_type"))
    return (
        f.groupBy("field", jt.alias("json_type"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(F.lit(export).alias("export"), "field", "json_type", "n_lines")
    )


def case_variant_fields(parsed_by_export: dict[str, DataFrame]) -> DataFrame:
    """Pairs of field names of one export equal after lower-casing, with line counts."""
    counts = _union(
        [
            scalar_fields(p).groupBy("field").agg(F.count(F.lit(1)).alias("n")).select(F.lit(e).alias("export"), "field", "n")
            for e, p in parsed_by_export.items()
        ]
    )
    a = counts.select("export", F.col("field").alias("field_a"), F.col("n").alias("n_a"), F.lower("field").alias("_low"))
    b = counts.select(F.col("export").alias("_e"), F.col("field").alias("field_b"), F.col("n").alias("n_b"), F.lower("field").alias("_lowb"))
    pairs = a.join(b, (a["export"] == b["_e"]) & (a["_low"] == b["_lowb"]) & (a["field_a"] < b["field_b"]))
    return pairs.select("export", "field_a", "field_b", "n_a", "n_b")


def file_summary(parsed: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines, unkeyed lines, distinct ids and distinct texts.

    A line's id and blankness follow from its text, so lines are first counted
    per (file, text); the per-file totals then need a single distinct count
    (ids) instead of two, which would copy every line once per distinct count.
    """
    key = J.field(R.KEY_FIELD, "bigint", key=True)
    rows = parsed.select("file_name", "landed_at", "line", J.is_blank(F.col("line")).alias("_blank"), key.alias("_id"))
    per_text = rows.groupBy("file_name", "line").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("_n"),
        F.first("_blank").alias("_blank"),
        F.first("_id").alias("_id"),
    )
    return per_text.groupBy("file_name").agg(
        export_of("file_name").alias("export"),
        F.max("landed_at").alias("landed_at"),
        F.sum("_n").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("_blank"), F.col("_n"))), F.lit(0)).alias("n_blank"),
        F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0)).alias("n_unkeyed"),
        F.count_distinct("_id").alias("n_ids"),
        F.count(F.lit(1)).alias("n_texts"),
    ).select("file_name", "export", "landed_at", "n_lines", "n_blank", "n_unkeyed", "n_ids", "n_texts")


def duplicate_keys(parsed: DataFrame, export: str) -> DataFrame:
    """Ids on two or more lines, with the number of distinct line texts among them."""
    key = J.field(R.KEY_FIELD, "bigint", key=True)
    rows = parsed.select(key.alias("id"), "line").where(F.col("id").isNotNull())
    return (
        rows.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("line").alias("n_texts"))
        .where(F.col("n_lines") >= 2)
        .select(F.lit(export).alias("export"), "id", "n_lines", "n_texts")
    )


def exact_duplicate_lines(lines: DataFrame, export: str | None = None) -> DataFrame:
    """Line texts occurring more than once within an export."""
    exp: Column = F.lit(export) if export else export_of("file_name")
    return (
        lines.groupBy(exp.alias("export"), "line")
        .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") >= 2)
        .select("export", "first_line_id", "n_lines")
    )


def doc_mismatches(pessoa: DataFrame, score1: DataFrame) -> DataFrame:
    """Score lines whose doc differs byte for byte from the joined person line's doc."""
    p = pessoa.select(F.col("line_id").alias("pessoa_line_id"), "pessoa_id", "pessoa_doc").where(F.col("pessoa_doc").isNotNull())
    s = score1.select(F.col("line_id").alias("score1_line_id"), "score1_id", "score1_doc").where(F.col("score1_doc").isNotNull())
    j = p.join(s, p["pessoa_id"] == s["score1_id"])
    return j.where(F.col("pessoa_doc") != F.col("score1_doc")).select(
        "pessoa_line_id", "score1_line_id", F.col("pessoa_id").alias("id"), "pessoa_doc", "score1_doc"
    )


def late_versions(pessoa: DataFrame) -> DataFrame:
    """Person lines that landed after a newer version of the same person had landed.

    Versions are reduced to one row per (person, landing time) before the
    running maximum, so the window only ever orders a person's landing times.
    """
    rows = pessoa.where(F.col("pessoa_id").isNotNull() & F.col("pessoa_updated_at").isNotNull())
    per_landing = rows.groupBy("pessoa_id", "landed_at").agg(F.max("pessoa_updated_at").alias("_max_here"))
    w = Window.partitionBy("pessoa_id").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    newest_before = per_landing.select("pessoa_id", "landed_at", F.max("_max_here").over(w).alias("newest_updated_at"))
    j = rows.join(newest_before, ["pessoa_id", "landed_at"])
    return j.where(F.col("newest_updated_at") > F.col("pessoa_updated_at")).select(
        "line_id", "pessoa_id", "pessoa_updated_at", "landed_at", "newest_updated_at"
    )


def lookup_table_problems(dim: DataFrame, dimension: str) -> DataFrame:
    """Null ids, repeated ids and null labels of a dimension (typed _id, _nome)."""
    per_id = dim.groupBy("_id").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("_nome").isNull()).alias("n_null_label"))
    null_id = per_id.where(F.col("_id").isNull()).select(F.lit(None).cast("bigint").alias("id"), F.lit("null_id").alias("problem"), "n_lines")
    repeated = per_id.where(F.col("_id").isNotNull() & (F.col("n_lines") >= 2)).select(F.col("_id").alias("id"), F.lit("repeated_id").alias("problem"), "n_lines")
    null_label = per_id.where(F.col("_id").isNotNull() & (F.col("n_null_label") > 0)).select(
        F.col("_id").alias("id"), F.lit("null_label").alias("problem"), F.col("n_null_label").alias("n_lines")
    )
    return null_id.unionByName(repeated).unionByName(null_label).select(F.lit(dimension).alias("dimension"), "id", "problem", "n_lines")


def lookup_misses(fact: DataFrame, column: str, dim_ids: DataFrame, label: str | None = None) -> DataFrame:
    """Non-null ids of ``column`` with no line in the dimension, with line counts.

    The fact side is reduced to one row per id before meeting the dimension.
    """
    from lineweave.operators.joins import load_lookup_table

    counts = fact.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n_lines"))
    ids = load_lookup_table(dim_ids.withColumn("_label", F.lit(None).cast("string")), "_id", "_label", validate=False)
    misses = counts.join(ids.for_join().select("id").distinct(), "id", "left_anti")
    return misses.select(F.lit(label or column).alias("column"), "id", "n_lines")


def unmatched_keys(left: DataFrame, left_key: str, left_name: str, right: DataFrame, right_key: str, right_name: str) -> DataFrame:
    """Keys on exactly one side of a join, with that side's line count."""
    l = left.where(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias("key")).agg(F.count(F.lit(1)).alias("_nl"))
    r = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("key")).agg(F.count(F.lit(1)).alias("_nr"))
    j = l.join(r, "key", "full_outer").where(F.col("_nl").isNull() | F.col("_nr").isNull())
    return j.select(
        "key",
        F.when(F.col("_nr").isNull(), F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        F.coalesce("_nl", "_nr").alias("n_lines"),
    )


def join_fanout(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Per key on both sides: lines per side, output pairs and share of all pairs.

    The total is a single number computed first and folded in as a constant, so
    no global window gathers the rows into one task.
    """
    l = left.where(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias("key")).agg(F.count(F.lit(1)).alias("n_left"))
    r = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("key")).agg(F.count(F.lit(1)).alias("n_right"))
    j = l.join(r, "key").withColumn("n_pairs", F.col("n_left") * F.col("n_right"))
    total = j.agg(F.sum("n_pairs")).first()[0] or 0
    share = F.col("n_pairs") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return j.select("key", "n_left", "n_right", "n_pairs", share.alias("share"))
