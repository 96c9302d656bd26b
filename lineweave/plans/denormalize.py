"""Denormalization pipelines: person, score and inquiry exports into flat tables.

Every pipeline reads exports through :mod:`lineweave.sources.registry`, sets
aside lines without an integer id, joins on integer keys and writes its target
through :func:`lineweave.sources.tables.write_table`, so a failed run never
leaves a partial target.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.functions.json_lines import parse_lines
from lineweave.operators.columns import key_by
from lineweave.operators.joins import (
    hot_keys,
    inner_join,
    load_lookup_table,
    lookup,
    lookup_decode,
    lookup_decode_many,
    merged_join,
    spread_join,
)
from lineweave.operators.schema import FieldSpec
from lineweave.plans import quality
from lineweave.session import stored
from lineweave.sources import registry as R
from lineweave.sources.exports import read_named_file
from lineweave.sources.tables import read_table, write_table

# One line in this many is read to find hot keys.
SAMPLED = 32

# Output of the shipped person-score job.
PERSON_SCORE_SCHEMA = [
    FieldSpec("pessoa_id", "bigint"),
    FieldSpec("pessoa_nome", "string"),
    FieldSpec("pessoa_doc", "string"),
    FieldSpec("pessoa_score", "bigint"),
    FieldSpec("score1_score1", "bigint"),
]


def keyed_lines(parsed: DataFrame, export: str, fields: list[str], keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed, namespaced lines of a parsed export whose integer ``id`` is present."""
    typed = R.typed_export(parsed, export, fields=list(dict.fromkeys(["id", *fields])), keep=keep)
    return typed.where(F.col(f"{export}_id").isNotNull())


def person_score_pairs(pessoa: DataFrame, score1: DataFrame) -> DataFrame:
    """Every pair of a person line and a score line with the same id, both line ids kept."""
    p = pessoa.withColumnRenamed("line_id", "pessoa_line_id")
    s = score1.withColumnRenamed("line_id", "score1_line_id")
    return inner_join(p, s, "pessoa_id", "score1_id")


def split_keyed(parsed: DataFrame, export: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Typed keyed lines and quarantined lines of one parsed export, from one parse.

    The narrow projection both outputs need (typed fields; line text and reason
    only on unkeyed lines) is written to the working folder, so the JSON is parsed
    once although two tables are written from it, and every run reads the lines anew.
    """
    reasons = quality.unkeyed_lines(parsed, export, keep_all=True)
    typed = R.typed_export(reasons, export, fields=list(dict.fromkeys(["id", *fields])), keep=("line_id", "line", "reason"))
    slim = stored(
        typed.select(
            "line_id",
            *[c for c in typed.columns if c.startswith(f"{export}_")],
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            "reason",
        ),
        f"split-{export}",
    )
    keyed = slim.where(F.col(f"{export}_id").isNotNull()).drop("line", "reason")
    unkeyed = slim.where(F.col("reason").isNotNull()).select(F.lit(export).alias("export"), "line_id", "line", "reason")
    return keyed, unkeyed


def strict_file_load(spark: SparkSession, base: str, export: str, fields: list[str], refused: str) -> DataFrame:
    """Lines of the files of ``export`` in which every line has an integer id, keyed by it.

    A file with any other line is not loaded at all; these lines are written to the table
    ``refused`` with their file and what is wrong with them.  Lines are parsed once.
    """
    marked = quality.unkeyed_lines(R.parsed_export(spark, base, export), export, keep_all=True)
    typed = R.typed_export(marked, export, fields=list(dict.fromkeys(["id", *fields])), keep=("line_id", "file_name", "line", "reason"))
    typed = stored(typed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), f"strict-{export}")
    broken = typed.where("reason is not null").select("file_name", "line_id", "line", "reason")
    write_table(broken, refused)
    whole = typed.join(broken.select("file_name").distinct(), "file_name", "left_anti").drop("line", "reason")
    return key_by(whole, f"{export}_id", on_null="error")


def denormalize_etl(spark: SparkSession, base: str, target: str, quarantine: str | None = None, overwrite: bool = True) -> DataFrame:
    """The shipped job: persons joined to scores on id, five declared columns, target replaced.

    Lines without an integer id are written to ``quarantine`` (when given) with
    their reason; they can join nothing.  Each export is parsed once for both
    tables.
    """
    pessoa, p_bad = split_keyed(R.parsed_export(spark, base, "pessoa"), "pessoa", ["nome", "doc", "score"])
    score1, s_bad = split_keyed(R.parsed_export(spark, base, "score1"), "score1", ["score1"])
    if quarantine is not None:
        write_table(p_bad.unionByName(s_bad), quarantine, overwrite=True)
    pairs = person_score_pairs(pessoa, score1)
    write_table(pairs, target, overwrite=overwrite, schema=PERSON_SCORE_SCHEMA)
    return read_table(spark, target)


def dimension_labels(spark: SparkSession, base: str, export: str):
    """Validated id -> nome lookup of a dimension export (fails on null or repeated ids)."""
    dim = R.load_export(spark, base, export, namespace="", fields=["id", "nome"])
    return load_lookup_table(dim, "_id", "_nome")


def load_table_with_lookups(
    spark: SparkSession, base: str, name: str, lookups: dict[str, str], quarantine: str, fields: list[str] | None = None
) -> DataFrame:
    """One export read from ``<base>/<name>.json``, keyed by id, with ids decoded to names.

    ``lookups`` maps a field to the dimension, also a file below ``base``, that names its
    ids; a dimension with a null or repeated id fails the load.  Lines without an integer
    id are written to ``quarantine`` with their reason.
    """
    specs = []
    for column, dimension in lookups.items():
        dim = R.typed_export(parse_lines(read_named_file(spark, base, dimension)), dimension, namespace="", fields=["id", "nome"])
        specs.append(lookup(load_lookup_table(dim, "_id", "_nome"), column))
    parsed = parse_lines(read_named_file(spark, base, name))
    keyed, unkeyed = split_keyed(parsed, name, fields or [f for f, _ in R.EXPORT_FIELDS[name]])
    write_table(unkeyed, quarantine, overwrite=True)
    return key_by(lookup_decode_many(keyed, name, specs), f"{name}_id", "key").drop("line_id")


def denormalize_with_lookups(spark: SparkSession, base: str, target: str, quarantine: str | None = None) -> DataFrame:
    """Person-score pairs with city, segment and bureau ids decoded to their names."""
    city = dimension_labels(spark, base, "city")
    segment = dimension_labels(spark, base, "segment")
    bureau = dimension_labels(spark, base, "bureau")
    pessoa, p_bad = split_keyed(R.parsed_export(spark, base, "pessoa"), "pessoa", ["nome", "doc", "score", "city_id", "segment_id"])
    score1, s_bad = split_keyed(R.parsed_export(spark, base, "score1"), "score1", ["score1", "bureau_id"])
    if quarantine is not None:
        write_table(p_bad.unionByName(s_bad), quarantine, overwrite=True)
    pessoa = lookup_decode(lookup_decode(pessoa, "pessoa_city_id", city), "pessoa_segment_id", segment)
    score1 = lookup_decode(score1, "score1_bureau_id", bureau)
    pairs = person_score_pairs(pessoa, score1)
    schema = [
        FieldSpec("pessoa_id", "bigint"),
        FieldSpec("pessoa_nome", "string"),
        FieldSpec("pessoa_doc", "string"),
        FieldSpec("pessoa_score", "bigint"),
        FieldSpec("pessoa_city_id", "string"),
        FieldSpec("pessoa_segment_id", "string"),
        FieldSpec("score1_score1", "bigint"),
        FieldSpec("score1_bureau_id", "string"),
    ]
    write_table(pairs, target, overwrite=True, schema=schema)
    return read_table(spark, target)


def denormalize_score_regions(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Persons, their scores and their city in one wide table; replaces ``target``.

    Scores share the persons' namespace, so the document is the score line's where it has
    one, else the person's.  Persons without a score line or a known city give no row.
    """
    pessoa = R.load_export(spark, base, "pessoa", fields=["id", "nome", "doc", "score", "city_id"])
    score1 = R.load_export(spark, base, "score1", namespace="pessoa", fields=["id", "doc", "score1"])
    city = R.load_export(spark, base, "city", namespace="pessoa_city").drop("line_id")
    scored = merged_join(
        pessoa.withColumnRenamed("line_id", "pessoa_line_id"), score1.withColumnRenamed("line_id", "score1_line_id"), "pessoa_id", "pessoa_id"
    )
    schema = [
        FieldSpec("pessoa_line_id", "bigint"),
        FieldSpec("score1_line_id", "bigint"),
        FieldSpec("pessoa_id", "bigint"),
        FieldSpec("pessoa_nome", "string"),
        FieldSpec("pessoa_doc", "string"),
        FieldSpec("pessoa_score", "bigint"),
        FieldSpec("pessoa_score1", "bigint"),
        FieldSpec("pessoa_city_id", "bigint"),
        FieldSpec("pessoa_city_nome", "string"),
        FieldSpec("pessoa_city_uf", "string"),
    ]
    write_table(merged_join(scored, city, "pessoa_city_id", "pessoa_city_id"), target, overwrite=True, schema=schema)
    return read_table(spark, target)


def hot_in_export(spark: SparkSession, base: str, export: str, field: str) -> list[int]:
    """Values of ``field`` with more lines than one task should hold, found in a sample of the lines."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = R.load_export(spark, base, export, fields=[field], line_filter=F.pmod(F.xxhash64("line_id"), F.lit(SAMPLED)) == 0)
    return hot_keys(sample, R.prefixed(export, field), share=min(0.5, 1 / tasks))


def join_chain(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Persons joined to scores on id, re-keyed by person id, joined to inquiries."""
    pessoa = keyed_lines(R.parsed_export(spark, base, "pessoa"), "pessoa", ["nome"])
    score1 = keyed_lines(R.parsed_export(spark, base, "score1"), "score1", ["score1", "bureau_id"])
    inquiry = R.load_export(spark, base, "inquiry", fields=["id", "pessoa_id", "amount", "at"]).drop("line_id")
    first = person_score_pairs(pessoa, score1).drop("pessoa_line_id", "score1_line_id")
    rekeyed = key_by(first, "pessoa_id", key_name="_chain_key")
    hot = hot_in_export(spark, base, "inquiry", "pessoa_id")
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chained = spread_join(rekeyed, inquiry, "_chain_key", "inquiry_pessoa_id", hot, pieces)
    schema = [
        FieldSpec("pessoa_id", "bigint"),
        FieldSpec("pessoa_nome", "string"),
        FieldSpec("score1_score1", "bigint"),
        FieldSpec("score1_bureau_id", "bigint"),
        FieldSpec("inquiry_id", "bigint"),
        FieldSpec("inquiry_amount", "double"),
        FieldSpec("inquiry_at", "timestamp"),
    ]
    write_table(chained, target, overwrite=True, schema=schema)
    return read_table(spark, target)


def distinct_score_lines(score1: DataFrame) -> DataFrame:
    """Score lines with verbatim re-sends counted once (smallest line_id kept).

    ``score1`` must carry the raw ``line``.  The reduction is a hash aggregate
    on the text, combined map-side before its shuffle.
    """
    cols = [c for c in score1.columns if c not in ("line", "line_id")]
    best = score1.groupBy("line").agg(F.min_by(F.struct("line_id", *cols), F.col("line_id")).alias("_b"))
    return best.select("_b.*")


def denormalize_latest(spark: SparkSession, base: str, target: str, latest: DataFrame) -> DataFrame:
    """Newest person versions joined to de-duplicated scores; replaces ``target``."""
    score1 = keyed_lines(R.parsed_export(spark, base, "score1"), "score1", ["score1"], keep=("line_id", "line"))
    scores = distinct_score_lines(score1).withColumnRenamed("line_id", "score1_line_id")
    pairs = inner_join(latest, scores, "pessoa_id", "score1_id")
    schema = [
        FieldSpec("pessoa_id", "bigint"),
        FieldSpec("line_id", "bigint"),
        FieldSpec("pessoa_nome", "string"),
        FieldSpec("pessoa_doc", "string"),
        FieldSpec("pessoa_score", "bigint"),
        FieldSpec("score1_score1", "bigint"),
        FieldSpec("score1_line_id", "bigint"),
    ]
    write_table(pairs, target, overwrite=True, schema=schema)
    return read_table(spark, target)


@dataclass(frozen=True)
class ExportNode:
    """One export in a denormalization graph: its fields and the namespace used."""

    export: str
    fields: tuple[str, ...]
    namespace: str = ""

    @property
    def ns(self) -> str:
        return self.namespace or self.export


@dataclass(frozen=True)
class KeyLink:
    """Join the table built so far on ``left_column`` to ``node`` on its ``right_field``.

    ``lookup=True`` decodes ``left_column`` in place with the node's ``nome``
    instead of joining (for dimension exports).
    """

    left_column: str
    node: ExportNode
    right_field: str = "id"
    lookup: bool = False


@dataclass
class ExportGraph:
    root: ExportNode
    links: list[KeyLink] = field(default_factory=list)


def denormalize_graph(spark: SparkSession, base: str, graph: ExportGraph) -> DataFrame:
    """Denormalize exports along declared key links into one flat table.

    Starting from the root export, each link either re-keys the result by its
    left column and inner-joins the next export on the given field, or decodes
    the column with a dimension lookup.  Lines without an integer key on a join
    side take no part in that join.  Rows of keys that hold a large share of an export
    are dealt over many tasks in every join.
    """
    root, pieces = graph.root, int(spark.conf.get("spark.sql.shuffle.partitions"))
    origin = {R.prefixed(root.ns, f): (root.export, f) for f in root.fields}
    hot: dict[tuple[str, str] | None, list[int]] = {}
    out = R.load_export(spark, base, root.export, namespace=root.ns, fields=list(root.fields), keep=("line_id",))
    out = out.withColumnRenamed("line_id", f"{root.ns}_line_id")
    for link in graph.links:
        node = link.node
        if link.lookup:
            out = lookup_decode(out, link.left_column, dimension_labels(spark, base, node.export))
            continue
        right = R.load_export(spark, base, node.export, namespace=node.ns, fields=list(dict.fromkeys([link.right_field, *node.fields])))
        right = right.withColumnRenamed("line_id", f"{node.ns}_line_id")
        right_key = R.prefixed(node.ns, link.right_field)
        right = right.where(F.col(right_key).isNotNull())
        keyed = key_by(out, link.left_column, key_name=f"_k_{node.ns}")
        source = origin.get(link.left_column)  # none for line ids, which don't repeat in an export
        if source and source not in hot:
            hot[source] = hot_in_export(spark, base, *source)
        joined = spread_join(right, keyed, right_key, f"_k_{node.ns}", hot.get(source, []), pieces)
        out = joined.select(*out.columns, *right.columns)
        # Joined keys are equal, so those that are hot on the left stay so under the new name.
        origin |= {R.prefixed(node.ns, f): (node.export, f) for f in node.fields} | ({right_key: source} if source else {})
    return out


def default_export_graph() -> ExportGraph:
    """Inquiries with their person and its scores, the person's city and segment names and the bureau name."""
    inquiry = ExportNode("inquiry", ("id", "pessoa_id", "bureau_id", "amount", "reason", "at"))
    pessoa = ExportNode("pessoa", ("id", "nome", "doc", "score", "city_id", "segment_id"))
    return ExportGraph(
        root=inquiry,
        links=[
            KeyLink("inquiry_pessoa_id", pessoa),
            KeyLink("pessoa_id", ExportNode("score1", ("id", "score1"))),
            KeyLink("pessoa_city_id", ExportNode("city", ("id", "nome")), lookup=True),
            KeyLink("pessoa_segment_id", ExportNode("segment", ("id", "nome")), lookup=True),
            KeyLink("inquiry_bureau_id", ExportNode("bureau", ("id", "nome")), lookup=True),
        ],
    )
