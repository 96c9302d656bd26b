"""Who a line belongs to: finding lost persons, hiding persons, erasing them."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.session import stored
from lineweave.sources import registry as R
from lineweave.sources.tables import read_table, write_table

DOCUMENT_DIGITS = 11
#: The column of each growing export that names the line's person.
PERSON_COLUMNS = {"pessoa": "pessoa_id", "score1": "score1_id", "inquiry": "inquiry_pessoa_id"}


def document_digits(doc: Column) -> Column:
    """A document number without punctuation and with the leading zeros it may have lost; null without a digit."""
    digits = F.regexp_replace(doc, "[^0-9]", "")
    return F.when(digits != "", F.when(F.length(digits) < DOCUMENT_DIGITS, F.lpad(digits, DOCUMENT_DIGITS, "0")).otherwise(digits))


def match_by_document(score1: DataFrame, pessoa: DataFrame) -> DataFrame:
    """Score lines that join no person on id, with the person who has their document number.

    ``pessoa_id`` is given only where exactly one person ever had the document.
    """
    persons = stored(pessoa.where("pessoa_id is not null").select("pessoa_id", document_digits(F.col("pessoa_doc")).alias("_doc")).distinct(), "person-documents")
    lost = score1.join(persons.select(F.col("pessoa_id").alias("_id")).distinct(), F.col("score1_id") == F.col("_id"), "left_anti")
    holders = persons.where("_doc is not null").groupBy("_doc").agg(F.count(F.lit(1)).alias("_n"), F.min("pessoa_id").alias("_person"))
    found = lost.withColumn("doc", document_digits(F.col("score1_doc"))).join(holders, F.col("doc") == F.col("_doc"), "left")
    return found.select(
        F.col("line_id").alias("score1_line_id"),
        "score1_id",
        F.col("score1_score1").alias("score"),
        "doc",
        F.coalesce("_n", F.lit(0)).alias("n_persons"),
        F.when(F.col("_n") == 1, F.col("_person")).alias("pessoa_id"),
    )


def pseudonym(value: Column, secret: bytes, purpose: str) -> Column:
    """A token for ``value`` that only the holder of ``secret`` can work out; null stays null.

    Tokens are keyed hashes (HMAC-SHA-256).  Another ``purpose`` gives the same value another
    token.  The secret travels inside a function, not as a literal, so that no query plan
    or event log shows it.
    """
    key = hmac.digest(secret, purpose.encode(), "sha256")

    @F.pandas_udf("string")
    def token(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else hmac.digest(key, v.encode(), "sha256").hex() for v in values], dtype=object)

    return token(value.cast("string"))


def pseudonymized(spark: SparkSession, base: str, secret: bytes) -> DataFrame:
    """Person and score lines with tokens for person and document, which still join with each other."""
    parts = []
    for export, score in (("pessoa", "score"), ("score1", "score1")):
        lines = R.load_export(spark, base, export, fields=["id", "doc", score])
        parts.append(lines.select(F.lit(export).alias("export"), "line_id", F.col(f"{export}_id").alias("id"), F.col(f"{export}_doc").alias("doc"), F.col(f"{export}_{score}").alias("score")))
    both = parts[0].unionByName(parts[1])
    return both.select("export", "line_id", pseudonym(F.col("id"), secret, "person").alias("person_token"), pseudonym(F.col("doc"), secret, "document").alias("doc_token"), "score")


def erase_persons(spark: SparkSession, base: str, requests: DataFrame, root: str) -> DataFrame:
    """Write the growing exports to ``<root>/<export>`` without the lines of requested persons.

    ``requests`` has one column of person ids.  A well-formed line with a person goes if
    that person is requested.  Any other line goes if a requested id stands in its text as a
    whole run of digits, since what is left of a broken line may still tell about the person.
    Returns how many lines of each export were erased, also kept as ``<root>/erased``.
    """
    ids = stored(requests.select(F.col(requests.columns[0]).alias("_id")).where("_id is not null").distinct(), "erasure-requests")
    counts = []
    for export, column in PERSON_COLUMNS.items():
        landed = ("line_id", "file_name", "landed_at", "line")
        typed = R.typed_export(R.parsed_export(spark, base, export), export, fields=[column.removeprefix(f"{export}_")], keep=(*landed, "kind"))
        plain = F.col(column).isNotNull() & (F.coalesce("kind", F.lit("ok")) == "ok")
        lines = stored(typed.select(*landed, F.when(plain, F.col(column)).alias("_person")), f"owned-{export}")
        kept = lines.where("_person is not null").join(ids, F.col("_person") == F.col("_id"), "left_anti")
        unclear = lines.where("_person is null")
        numbers = unclear.select("line_id", F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0)))).alias("_number"))
        named = numbers.join(ids, F.col("_number") == F.col("_id").cast("string"), "left_semi").select("line_id").distinct()
        write_table(kept.unionByName(unclear.join(named, "line_id", "left_anti")).select(*landed), f"{root}/{export}")
        counts.append((export, lines.count() - read_table(spark, f"{root}/{export}").count()))
    write_table(spark.createDataFrame(counts, "export string, n_erased long"), f"{root}/erased")
    return read_table(spark, f"{root}/erased")
