"""Runnable jobs over a folder of landed exports.

Each job takes ``(spark, base)`` where ``base`` holds the export landing tables
(``<base>/<export>_export.parquet``), does its work on Spark and returns its
result as a DataFrame.  Jobs that write tables write them below the session's
working folder (``spark.checkpoint.dir``), in a fresh folder per call, and
return the table read back.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lineweave.functions import json_lines as J
from lineweave.operators import columns as C
from lineweave.operators import joins as JN
from lineweave.operators import schema as S
from lineweave.plans import denormalize as D
from lineweave.plans import groups, identity, incremental, nesting, portfolio, profile, quality, timelines, versions
from lineweave.sources import registry as R
from lineweave.sources.exports import read_export_files, read_landing_table, scan_named_lines
from lineweave.sources.tables import read_table, write_table
from lineweave.session import work_path

PESSOA_COLUMNS = [
    "line_id",
    "pessoa_id",
    "pessoa_nome",
    "pessoa_doc",
    "pessoa_score",
    "pessoa_city_id",
    "pessoa_segment_id",
    "pessoa_birth_date",
    "pessoa_active",
    "pessoa_updated_at",
    "pessoa_email",
]


def _run_dir(spark: SparkSession, name: str) -> str:
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _pessoa(spark: SparkSession, base: str, keep=("line_id",)) -> DataFrame:
    return R.load_export(spark, base, "pessoa", keep=keep)


# --- parsing and typing -------------------------------------------------------


def parse_json_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every person line as one typed row of pessoa_<field> columns."""
    return _pessoa(spark, base).select(*PESSOA_COLUMNS)


# The same result stated in SQL over the landing tables (used to check the job).
SCAN_NAMED_LINES_SQL = """
SELECT line_id, file_name, line
FROM inquiry_export
WHERE starts_with(file_name, 'inquiry/')
"""


def scan_named_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the files landed under the 'inquiry' export name, verbatim."""
    lines = read_landing_table(spark, base, "inquiry")
    return scan_named_lines(lines, "inquiry").select("line_id", "file_name", "line")


def json_scalar_typing(spark: SparkSession, base: str) -> DataFrame:
    """Every top-level scalar field of every inquiry line, typed by its own JSON type."""
    return quality.json_scalar_typing(R.parsed_export(spark, base, "inquiry"))


def json_fold_objects(spark: SparkSession, base: str) -> DataFrame:
    """Person lines completing two or more objects, folded into one typed row each."""
    parsed = R.parsed_export(spark, base, "pessoa")
    multi = parsed.where(F.col("n_objects") >= 2)
    return R.typed_export(multi, "pessoa", fields=["id", "nome", "score"], keep=("line_id", "n_objects"))


def json_malformed_lines(spark: SparkSession, base: str, observations: dict[str, Observation] | None = None) -> DataFrame:
    """Lines of the growing exports that are not exactly one JSON object, with their kind.

    ``observations`` gives an observation per export, which holds the count of such
    lines once the result has been written or collected.
    """
    frames = []
    for export in R.GROWING_EXPORTS:
        obs = (observations or {}).get(export) or Observation(f"malformed_{export}")
        frames.append(quality.malformed_lines(R.parsed_export(spark, base, export), export, obs))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def quarantine_unkeyed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the growing exports without an integer id, written as their own table."""
    frames = [quality.unkeyed_lines(R.parsed_export(spark, base, e), e) for e in R.GROWING_EXPORTS]
    q = frames[0].unionByName(frames[1]).unionByName(frames[2])
    target = _run_dir(spark, "quarantine")
    write_table(q, target)
    return read_table(spark, target)


def load_keyed_table(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Score lines keyed by their integer id; lines without one go to the table ``quarantine``."""
    fields = ["id", "doc", "score1", "bureau_id", "scored_at"]
    typed, unkeyed = D.split_keyed(R.parsed_export(spark, base, "score1"), "score1", fields)
    write_table(unkeyed, quarantine or _run_dir(spark, "score1-quarantine"))
    keyed = C.key_by(typed, "score1_id", "key")
    return keyed.select("line_id", "key", "score1_id", "score1_doc", "score1_score1", "score1_bureau_id", "score1_scored_at")


def strict_file_load(spark: SparkSession, base: str, refused: str | None = None) -> DataFrame:
    """Score lines of the files in which every line has an integer id; the others go to ``refused``."""
    loaded = D.strict_file_load(spark, base, "score1", ["score1", "bureau_id"], refused or _run_dir(spark, "refused-files"))
    return loaded.select("line_id", "file_name", "key", "score1_score1", "score1_bureau_id")


def raw_line_index(spark: SparkSession, base: str) -> DataFrame:
    """Where each line of the raw person files below ``base`` lies, and whose it is.

    With it :func:`lineweave.sources.exports.read_line` reads a line again without its file.
    """
    lines = J.parse_lines(read_export_files(spark, base, "pessoa"))
    return R.typed_export(lines, "pessoa", fields=["id"], keep=("file_name", "byte_offset", "n_bytes"))


def namespace_columns(spark: SparkSession, base: str) -> DataFrame:
    """Inquiry lines typed with plain field names, then namespaced inquiry_<field>."""
    plain = R.typed_export(R.parsed_export(spark, base, "inquiry"), "inquiry", namespace="")
    plain = plain.toDF(*[c if c == "line_id" else c[1:] for c in plain.columns])
    return C.namespace_columns(plain, "inquiry")


def key_by(spark: SparkSession, base: str, observation: Observation | None = None) -> DataFrame:
    """Inquiry lines keyed by inquiry id, re-keyed by person id; null new keys are dropped.

    ``observation`` holds their count once the result has been written or collected.
    """
    typed = R.load_export(spark, base, "inquiry", fields=["id", "pessoa_id"])
    loaded = C.key_by(typed, "inquiry_id", "key")
    return C.key_by(loaded, "inquiry_pessoa_id", "key", observation=observation).select("line_id", "key", "inquiry_id", "inquiry_pessoa_id")


def project_to_schema(spark: SparkSession, base: str) -> DataFrame:
    """Person rows projected to a declared schema with a column absent from the data."""
    declared = [
        S.FieldSpec("line_id", "bigint"),
        S.FieldSpec("pessoa_id", "bigint"),
        S.FieldSpec("pessoa_nome", "string"),
        S.FieldSpec("pessoa_score", "bigint"),
        S.FieldSpec("pessoa_nickname", "string"),
        S.FieldSpec("pessoa_city_id", "bigint"),
    ]
    return S.project_to_schema(_pessoa(spark, base), declared)


def set_column(spark: SparkSession, base: str) -> DataFrame:
    """Score rows with a derived band column and the doc trimmed of spaces."""
    typed = R.load_export(spark, base, "score1", fields=["id", "doc", "score1"])
    banded = C.set_column(typed, "score1", "band", F.floor(F.col("score1_score1") / 100).cast("bigint"))
    trimmed = C.set_column(banded, "score1", "doc", F.btrim(F.col("score1_doc"), F.lit(" ")))
    return trimmed.select("line_id", "score1_id", "score1_doc", "score1_score1", "score1_band")


def replace_column(spark: SparkSession, base: str) -> DataFrame:
    """Person emails lower-cased where present; replacing an absent column adds nothing."""
    df = _pessoa(spark, base)
    df = C.replace_column(df, "pessoa_email", F.lower)
    df = C.replace_column(df, "pessoa_phone", F.lower)
    return df.select("line_id", "pessoa_id", "pessoa_email")


def drop_column(spark: SparkSession, base: str) -> DataFrame:
    """Person rows without the email column (and without an absent phone column)."""
    df = C.drop_column(C.drop_column(parse_json_lines(spark, base), "pessoa_email"), "pessoa_phone")
    return df


def conform_types(spark: SparkSession, base: str, observation: Observation | None = None) -> DataFrame:
    """Inquiry fields kept as text, then held to declared types, a required id and descriptions.

    ``observation`` holds the count of rows dropped for want of an id once the result has
    been written or collected.
    """
    parsed = R.parsed_export(spark, base, "inquiry")
    as_text = J.fields_as_text(parsed, ["id", "pessoa_id", "amount", "reason", "at"], prefix="inquiry_")
    specs = [
        S.FieldSpec("inquiry_id", "bigint", True, "Inquiry id"),
        S.FieldSpec("inquiry_pessoa_id", "bigint", False, "Id of the person inquired about"),
        S.FieldSpec("inquiry_amount", "double", False, "Requested amount"),
        S.FieldSpec("inquiry_reason", "string", False, "Stated reason, verbatim"),
        S.FieldSpec("inquiry_at", "timestamp", False, "Time of the inquiry, UTC"),
    ]
    return S.conform_types(as_text, specs, keep=("line_id",), on_required="drop", observation=observation)


def required_field_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking required fields of the person and score tables; a guarded write is refused."""
    pessoa = R.load_export(spark, base, "pessoa", fields=["id", "nome"])
    score1 = R.load_export(spark, base, "score1", fields=["id", "score1"])
    p = S.required_violations(pessoa, ["pessoa_id", "pessoa_nome"], "pessoa")
    s = S.required_violations(score1, ["score1_id", "score1_score1"], "score1")
    violations = p.unionByName(s)
    target = f"{_run_dir(spark, 'required_checked')}/target"
    try:
        S.check_required(violations)
        write_table(pessoa, target)
    except S.RequiredFieldError:
        pass
    return violations


# --- pipelines and sinks -------------------------------------------------------


def denormalize_etl(spark: SparkSession, base: str) -> DataFrame:
    """The shipped person-score job, writing its target and quarantine tables."""
    run = _run_dir(spark, "denormalize_etl")
    return D.denormalize_etl(spark, base, f"{run}/target", quarantine=f"{run}/quarantine")


def denormalize_with_lookups(spark: SparkSession, base: str) -> DataFrame:
    run = _run_dir(spark, "denormalize_with_lookups")
    return D.denormalize_with_lookups(spark, base, f"{run}/target", quarantine=f"{run}/quarantine")


def load_table_with_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Persons from ``<base>/pessoa.json`` keyed by id, with the names of their city and segment."""
    lookups = {"city_id": "city", "segment_id": "segment"}
    quarantine = f"{_run_dir(spark, 'load_with_lookups')}/quarantine"
    loaded = D.load_table_with_lookups(spark, base, "pessoa", lookups, quarantine, ["nome", "doc", "score", *lookups])
    return loaded.select("key", "pessoa_id", "pessoa_nome", "pessoa_doc", "pessoa_score", "pessoa_city_id", "pessoa_segment_id")


def join_chain(spark: SparkSession, base: str) -> DataFrame:
    return D.join_chain(spark, base, f"{_run_dir(spark, 'join_chain')}/target")


def denormalize_score_regions(spark: SparkSession, base: str) -> DataFrame:
    """Persons with their scores and city in one wide table, for reports by region."""
    return D.denormalize_score_regions(spark, base, f"{_run_dir(spark, 'score_regions')}/target")


def denormalize_latest(spark: SparkSession, base: str) -> DataFrame:
    latest = versions.latest_person(_pessoa(spark, base))
    return D.denormalize_latest(spark, base, f"{_run_dir(spark, 'denormalize_latest')}/target", latest)


def denormalize_export_graph(spark: SparkSession, base: str) -> DataFrame:
    """Inquiries with person, city, segment and bureau names along the default key graph."""
    flat = D.denormalize_graph(spark, base, D.default_export_graph())
    target = f"{_run_dir(spark, 'export_graph')}/target"
    write_table(flat, target)
    return read_table(spark, target)


def write_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace a table holding unrelated rows with the typed person rows."""
    target = f"{_run_dir(spark, 'write_table')}/target"
    write_table(spark.range(3).select(F.col("id").alias("other"), F.lit("old").alias("note")), target)
    rows = parse_json_lines(spark, base)
    schema = [S.FieldSpec(f.name, f.dataType.simpleString()) for f in rows.schema.fields]
    write_table(rows, target, overwrite=True, schema=schema)
    return read_table(spark, target)


def _landed(year: int):
    """Lines landed in a calendar year (UTC), as a filter on raw lines."""
    start = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)
    return (F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end))


def _landed_late(late: bool):
    """Raw lines landed from 2026 on, or all others: two batches that leave no line out."""
    recent = F.coalesce(F.col("landed_at") >= F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)), F.lit(False))
    return recent if late else ~recent


def append_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Two runs, 2025 lines then 2026 lines, the second with overwrite off."""
    target = f"{_run_dir(spark, 'append')}/target"
    for year, overwrite in ((2025, True), (2026, False)):
        rows = R.load_export(spark, base, "pessoa", line_filter=_landed(year))
        write_table(rows.select(*PESSOA_COLUMNS), target, overwrite=overwrite)
    return read_table(spark, target)


def safe_replace_table(spark: SparkSession, base: str) -> DataFrame:
    """A replace that fails its required-field check keeps the old rows; a clean one replaces them."""
    target = f"{_run_dir(spark, 'safe_replace')}/target"
    write_table(R.load_export(spark, base, "pessoa", line_filter=_landed(2025)).select(*PESSOA_COLUMNS), target)
    rows = _pessoa(spark, base)
    strict = [S.FieldSpec(c, rows.schema[c].dataType.simpleString(), required=(c == "pessoa_id")) for c in PESSOA_COLUMNS]
    try:
        write_table(rows.select(*PESSOA_COLUMNS), target, schema=strict)
    except Exception as refusal:
        if "required field" not in str(refusal):
            raise
    else:
        raise RuntimeError("a replace with null required fields was not refused")
    write_table(rows.where(F.col("pessoa_id").isNotNull()).select(*PESSOA_COLUMNS), target, schema=strict)
    return read_table(spark, target)


def incremental_denormalize(spark: SparkSession, base: str) -> DataFrame:
    """Person-score pairs kept current over four runs with rising landing cutoffs."""
    root = _run_dir(spark, "incremental")
    cutoffs = [
        dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc),
        dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc),
    ]
    for cut in cutoffs:
        incremental.run_until(spark, base, root, cut)
    return read_table(spark, f"{root}/target").select(*incremental.PAIR_COLUMNS)


def append_changed_schema(spark: SparkSession, base: str) -> DataFrame:
    """Person lines appended in three loads that declare different columns.

    The second load widens the score and adds the e-mail address, the third leaves the
    score out.  Loads that declare an address as a boolean, or a column that differs from
    another only by case, are refused.
    """
    target = _run_dir(spark, "changed-schema")
    landed = F.col("landed_at")
    months = [F.lit(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc)) for y, m in ((2025, 7), (2026, 1))]
    email = S.FieldSpec("pessoa_email", "string")
    line, person = S.FieldSpec("line_id", "bigint"), S.FieldSpec("pessoa_id", "bigint")

    def load(when: Column, declared: list[S.FieldSpec]) -> None:
        rows = R.load_export(spark, base, "pessoa", fields=["id", "score", "email"], line_filter=when)
        narrow = {f.name: F.col(f.name).try_cast(f.type) for f in declared if f.name == "pessoa_score"}
        write_table(rows.withColumns(narrow), target, overwrite=False, schema=declared)

    load(landed < months[0], [line, person, S.FieldSpec("pessoa_score", "int")])
    load((landed >= months[0]) & (landed < months[1]), [line, person, S.FieldSpec("pessoa_score", "bigint"), email])
    load(landed >= months[1], [email, person, line])
    for wrong in (S.FieldSpec("pessoa_email", "boolean"), S.FieldSpec("PESSOA_EMAIL", "string")):
        try:
            write_table(spark.createDataFrame([], S.to_struct([line, wrong])), target, overwrite=False)
        except S.SchemaConflict:
            continue
        raise RuntimeError(f"{wrong} was accepted")
    return read_table(spark, target).select("line_id", "pessoa_id", "pessoa_score", "pessoa_email")


# --- joins ---------------------------------------------------------------------


def _pessoa_keyed(spark: SparkSession, base: str, fields: list[str]) -> DataFrame:
    return D.keyed_lines(R.parsed_export(spark, base, "pessoa"), "pessoa", fields)


def inner_join(spark: SparkSession, base: str) -> DataFrame:
    """Person lines joined to inquiry lines on person id, every pair."""
    p = _pessoa_keyed(spark, base, ["nome"]).withColumnRenamed("line_id", "pessoa_line_id")
    i = R.load_export(spark, base, "inquiry", fields=["pessoa_id", "amount"]).withColumnRenamed("line_id", "inquiry_line_id")
    i = i.where(F.col("inquiry_pessoa_id").isNotNull())
    j = JN.inner_join(p, i, "pessoa_id", "inquiry_pessoa_id")
    return j.select("pessoa_line_id", "inquiry_line_id", "pessoa_id", "inquiry_pessoa_id", "pessoa_nome", "inquiry_amount")


def cogroup(spark: SparkSession, base: str) -> DataFrame:
    p = R.load_export(spark, base, "pessoa", fields=["id"])
    s = R.load_export(spark, base, "score1", fields=["id"])
    out = JN.cogroup(p, s, "pessoa_id", "score1_id")
    return out.select("key", "n_left", "n_right", F.col("left_line_ids"), F.col("right_line_ids"))


def merge_columns(spark: SparkSession, base: str) -> DataFrame:
    """2025 person lines merged with 2026 lines of the same id, later non-null values winning."""
    cols = ["line_id", "pessoa_id", "pessoa_nome", "pessoa_score", "pessoa_city_id", "pessoa_email"]
    fields = ["id", "nome", "score", "city_id", "email"]
    left = R.load_export(spark, base, "pessoa", fields=fields, line_filter=_landed(2025)).select(*cols)
    right = R.load_export(spark, base, "pessoa", fields=fields, line_filter=_landed(2026)).select(*cols)
    return JN.merge_columns(left, right, "pessoa_id", "pessoa_id")


def lookup_decode(spark: SparkSession, base: str) -> DataFrame:
    city = D.dimension_labels(spark, base, "city")
    fact = R.load_export(spark, base, "pessoa", fields=["id", "city_id"])
    return JN.lookup_decode(fact, "pessoa_city_id", city).select("line_id", "pessoa_id", "pessoa_city_id")


def lookup_decode_many(spark: SparkSession, base: str) -> DataFrame:
    city = D.dimension_labels(spark, base, "city")
    segment = D.dimension_labels(spark, base, "segment")
    bureau = D.dimension_labels(spark, base, "bureau")
    fact = R.load_export(spark, base, "pessoa", fields=["id", "city_id", "segment_id"])
    specs = [JN.lookup(bureau, "segment_id"), JN.lookup(city, "city_id"), JN.lookup(segment, "segment_id")]
    return JN.lookup_decode_many(fact, "pessoa", specs).select("line_id", "pessoa_id", "pessoa_city_id", "pessoa_segment_id")


def load_lookup_table(spark: SparkSession, base: str) -> DataFrame:
    table = D.dimension_labels(spark, base, "city")
    return table.frame


def lookup_miss_report(spark: SparkSession, base: str) -> DataFrame:
    dims = {d: R.load_export(spark, base, d, namespace="", fields=["id"]) for d in R.DIMENSIONS}
    pessoa = R.load_export(spark, base, "pessoa", fields=["city_id", "segment_id"])
    score1 = R.load_export(spark, base, "score1", fields=["bureau_id"])
    inquiry = R.load_export(spark, base, "inquiry", fields=["bureau_id"])
    parts = [
        quality.lookup_misses(pessoa, "pessoa_city_id", dims["city"]),
        quality.lookup_misses(pessoa, "pessoa_segment_id", dims["segment"]),
        quality.lookup_misses(score1, "score1_bureau_id", dims["bureau"]),
        quality.lookup_misses(inquiry, "inquiry_bureau_id", dims["bureau"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_join_keys(spark: SparkSession, base: str) -> DataFrame:
    p = R.load_export(spark, base, "pessoa", fields=["id"])
    s = R.load_export(spark, base, "score1", fields=["id"])
    return quality.unmatched_keys(p, "pessoa_id", "pessoa", s, "score1_id", "score1")


def join_fanout_profile(spark: SparkSession, base: str) -> DataFrame:
    p = R.load_export(spark, base, "pessoa", fields=["id"])
    i = R.load_export(spark, base, "inquiry", fields=["pessoa_id"])
    return quality.join_fanout(p, "pessoa_id", i, "inquiry_pessoa_id")


def doc_mismatch_report(spark: SparkSession, base: str) -> DataFrame:
    p = R.load_export(spark, base, "pessoa", fields=["id", "doc"])
    s = R.load_export(spark, base, "score1", fields=["id", "doc"])
    return quality.doc_mismatches(p, s)


# --- nested records --------------------------------------------------------------


def _person_and_inquiries(spark: SparkSession, base: str):
    pessoa = R.load_export(spark, base, "pessoa", fields=["id", "nome"])
    inquiry = R.load_export(spark, base, "inquiry", fields=["id", "pessoa_id", "amount", "reason", "at"])
    return pessoa, inquiry


def nested_person_inquiries(spark: SparkSession, base: str) -> DataFrame:
    """Persons with their inquiries nested and split at 1001 / 1000 children; target replaced."""
    pessoa, inquiry = _person_and_inquiries(spark, base)
    nested = nesting.nested_person_inquiries(pessoa, inquiry)
    target = f"{_run_dir(spark, 'nested')}/target"
    write_table(nested, target)
    return read_table(spark, target)


def project_nested(spark: SparkSession, base: str) -> DataFrame:
    pessoa, inquiry = _person_and_inquiries(spark, base)
    nested = nesting.nested_person_inquiries(pessoa, inquiry)
    child = [("inquiry_at", "timestamp"), ("inquiry_amount", "double"), ("inquiry_channel", "string")]
    return nesting.projected_children(nested, child)


def split_repeated(spark: SparkSession, base: str) -> DataFrame:
    pessoa, inquiry = _person_and_inquiries(spark, base)
    return nesting.chunk_profile(pessoa, inquiry)


def flatten_rows(spark: SparkSession, base: str) -> DataFrame:
    pessoa, inquiry = _person_and_inquiries(spark, base)
    return nesting.flattened_inquiries(nesting.nested_person_inquiries(pessoa, inquiry))


def split_two_lists(spark: SparkSession, base: str) -> DataFrame:
    pessoa = R.load_export(spark, base, "pessoa", fields=["id", "nome"])
    score1 = R.load_export(spark, base, "score1", fields=["id"])
    inquiry = R.load_export(spark, base, "inquiry", fields=["id", "pessoa_id"])
    return nesting.two_list_profile(pessoa, score1, inquiry)


def person_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of every person with all scores and inquiries nested; target replaced."""
    score1 = R.load_export(spark, base, "score1", fields=["id", "score1", "bureau_id", "scored_at"])
    profiles = nesting.person_profiles(versions.latest_person(_pessoa(spark, base)), score1, _inquiries_once(spark, base))
    target = f"{_run_dir(spark, 'profiles')}/target"
    write_table(profiles, target, schema=nesting.PROFILE_SCHEMA)
    return read_table(spark, target)


# --- export quality ------------------------------------------------------------------


def infer_export_schema(spark: SparkSession, base: str) -> DataFrame:
    frames = [quality.infer_schema(R.parsed_export(spark, base, e), e) for e in R.ALL_EXPORTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def field_type_profile(spark: SparkSession, base: str) -> DataFrame:
    frames = [quality.field_type_profile(R.parsed_export(spark, base, e), e) for e in R.GROWING_EXPORTS]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def case_variant_fields(spark: SparkSession, base: str) -> DataFrame:
    return quality.case_variant_fields({e: R.parsed_export(spark, base, e) for e in R.ALL_EXPORTS})


def export_file_summary(spark: SparkSession, base: str) -> DataFrame:
    frames = [quality.file_summary(R.parsed_export(spark, base, e)) for e in R.ALL_EXPORTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_key_report(spark: SparkSession, base: str) -> DataFrame:
    frames = [quality.duplicate_keys(R.parsed_export(spark, base, e), e) for e in R.GROWING_EXPORTS]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# Repeated line texts per export, stated in SQL over the six landing tables.
EXACT_DUPLICATE_LINES_SQL = """
WITH all_lines AS (
    SELECT line_id, file_name, line FROM pessoa_export
    UNION ALL SELECT line_id, file_name, line FROM score1_export
    UNION ALL SELECT line_id, file_name, line FROM inquiry_export
    UNION ALL SELECT line_id, file_name, line FROM city_export
    UNION ALL SELECT line_id, file_name, line FROM segment_export
    UNION ALL SELECT line_id, file_name, line FROM bureau_export
)
SELECT split_part(file_name, '/', 1) AS export, min(line_id) AS first_line_id, count(*) AS n_lines
FROM all_lines
GROUP BY split_part(file_name, '/', 1), line
HAVING count(*) >= 2
"""


def exact_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    frames = [quality.exact_duplicate_lines(read_landing_table(spark, base, e)) for e in R.ALL_EXPORTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_person_version(spark: SparkSession, base: str) -> DataFrame:
    """Person versions upserted, in two landing halves, into the current person table."""
    table = f"{_run_dir(spark, 'latest_person')}/current"
    rank = versions.person_rank(None)
    # The later half lands first, so older versions arriving afterwards must not win.
    for late in (True, False):
        rows = R.load_export(spark, base, "pessoa", line_filter=_landed_late(late))
        merged = versions.upsert_latest(spark, table, rows, "pessoa_id", rank, versions.PERSON_COLUMNS)
    return merged


def latest_inquiry_version(spark: SparkSession, base: str) -> DataFrame:
    table = f"{_run_dir(spark, 'latest_inquiry')}/current"
    rank = [F.col("landed_at"), F.col("line_id")]
    cols = versions.INQUIRY_COLUMNS + ["landed_at"]
    for late in (False, True):
        rows = R.load_export(
            spark, base, "inquiry", fields=["id", "pessoa_id", "amount", "at"], keep=("line_id", "landed_at"), line_filter=_landed_late(late)
        )
        merged = versions.upsert_latest(spark, table, rows, "inquiry_id", rank, cols)
    return merged.select(*versions.INQUIRY_COLUMNS)


def late_version_report(spark: SparkSession, base: str) -> DataFrame:
    rows = R.load_export(spark, base, "pessoa", fields=["id", "updated_at"], keep=("line_id", "landed_at"))
    return quality.late_versions(rows)


def lookup_table_check(spark: SparkSession, base: str) -> DataFrame:
    frames = [quality.lookup_table_problems(R.load_export(spark, base, d, namespace="", fields=["id", "nome"]), d) for d in R.DIMENSIONS]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def doc_linked_person_groups(spark: SparkSession, base: str) -> DataFrame:
    return groups.linked_groups(R.load_export(spark, base, "pessoa", fields=["id", "doc"]))


# --- profiles -------------------------------------------------------------------------


def approx_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    p = profile.approx_distinct(R.load_export(spark, base, "pessoa", fields=["id"]), "pessoa", ["pessoa_id"])
    s = profile.approx_distinct(R.load_export(spark, base, "score1", fields=["id"]), "score1", ["score1_id"])
    i = profile.approx_distinct(R.load_export(spark, base, "inquiry", fields=["id", "pessoa_id"]), "inquiry", ["inquiry_id", "inquiry_pessoa_id"])
    return p.unionByName(s).unionByName(i)


def approx_join_size(spark: SparkSession, base: str) -> DataFrame:
    p = R.load_export(spark, base, "pessoa", fields=["id"])
    i = R.load_export(spark, base, "inquiry", fields=["pessoa_id"])
    return profile.join_size(p, "pessoa_id", i, "inquiry_pessoa_id")


def approx_hot_keys(spark: SparkSession, base: str) -> DataFrame:
    return profile.hot_keys(R.load_export(spark, base, "inquiry", fields=["pessoa_id"]), "inquiry_pessoa_id")


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    qs = [0.25, 0.5, 0.75, 0.99]
    p = profile.value_quantiles(R.load_export(spark, base, "pessoa", fields=["score"]).where(F.col("pessoa_score").isNotNull()), "pessoa_score", qs)
    i = profile.value_quantiles(R.load_export(spark, base, "inquiry", fields=["amount"]).where(F.col("inquiry_amount").isNotNull()), "inquiry_amount", qs)
    return p.unionByName(i)


def sample_lines_for_audit(spark: SparkSession, base: str) -> DataFrame:
    frames = [profile.audit_sample(read_landing_table(spark, base, e), e) for e in R.GROWING_EXPORTS]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# --- reports along time -------------------------------------------------------


def _inquiries_once(spark: SparkSession, base: str) -> DataFrame:
    fields = ["id", "pessoa_id", "amount", "at"]
    return versions.latest_inquiry(R.load_export(spark, base, "inquiry", fields=fields, keep=("line_id", "landed_at")))


def person_score_history(spark: SparkSession, base: str) -> DataFrame:
    """Every score line in the order scored, per person, with the bureau's name."""
    return timelines.score_history(R.load_export(spark, base, "score1"), D.dimension_labels(spark, base, "bureau"))


def person_version_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Every person version with the time span in which it held."""
    return timelines.version_intervals(_pessoa(spark, base))


def inquiry_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Inquiries per day, bureau and reason, re-sends and corrections counted once."""
    fields = ["id", "bureau_id", "reason", "at"]
    return timelines.daily_volume(R.load_export(spark, base, "inquiry", fields=fields, keep=("line_id", "landed_at")))


def score_at_inquiry(spark: SparkSession, base: str) -> DataFrame:
    """Every inquiry with the score that the person had at that moment."""
    scores = R.load_export(spark, base, "score1", fields=["id", "score1", "scored_at"])
    return timelines.scores_in_force(_inquiries_once(spark, base), scores)


def inquiry_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Every inquiry with the number of the person's inquiries in the 30 days up to it."""
    return timelines.inquiry_rates(_inquiries_once(spark, base))


# --- portfolio and identity -----------------------------------------------------


def _city(spark: SparkSession, base: str) -> DataFrame:
    return R.load_export(spark, base, "city", fields=["id", "uf"])


def inquiry_amounts_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Requested credit per city and region, with subtotals; re-sends and corrections count once."""
    persons = versions.latest_person(_pessoa(spark, base))
    return portfolio.amounts_by_region(_inquiries_once(spark, base), persons, _city(spark, base))


def portfolio_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Persons and their mean score at every month's end of 2025 and 2026, by region and segment."""
    intervals = timelines.version_intervals(_pessoa(spark, base))
    return portfolio.portfolio_by_month(intervals, _city(spark, base), D.dimension_labels(spark, base, "segment"), first=2025, months=24)


def person_change_report(spark: SparkSession, base: str) -> DataFrame:
    """Field by field, what a person table made from the lines of 2026 changes against that of 2025."""
    old, new = (versions.latest_person(R.load_export(spark, base, "pessoa", line_filter=_landed(year))) for year in (2025, 2026))
    fields = ["pessoa_nome", "pessoa_doc", "pessoa_score", "pessoa_city_id", "pessoa_segment_id", "pessoa_active"]
    return portfolio.changed_fields(old, new, "pessoa_id", fields)


def match_scores_by_document(spark: SparkSession, base: str) -> DataFrame:
    """The person, by document number, of each score line that joins none on id."""
    score1 = R.load_export(spark, base, "score1", fields=["id", "doc", "score1"])
    return identity.match_by_document(score1, R.load_export(spark, base, "pessoa", fields=["id", "doc"]))


def pseudonymize_exports(spark: SparkSession, base: str, secret: bytes | None = None) -> DataFrame:
    """Person and score lines without identities that still join.  Without a ``secret`` one is drawn for this run."""
    return identity.pseudonymized(spark, base, secret or secrets.token_bytes(32))


def erase_persons(spark: SparkSession, base: str) -> DataFrame:
    """What remains of the growing exports once all lines of inactive persons are erased."""
    inactive = versions.latest_person(_pessoa(spark, base)).where("not pessoa_active").select("pessoa_id")
    root = _run_dir(spark, "erasure")
    identity.erase_persons(spark, base, inactive, root)
    frames = [read_table(spark, f"{root}/{e}").select(F.lit(e).alias("export"), "line_id", "line") for e in R.GROWING_EXPORTS]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
