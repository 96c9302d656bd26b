"""From raw documents to token ids: the stages of preparing a training corpus.

Every stage takes ``(spark, docs, base)`` and works on all documents that the stage
before it kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from lineweave.llm.near_duplicates import without_near_duplicates
from lineweave.llm.piece_encoding import encode_texts, read_vocabulary
from lineweave.llm.secret_scan import learn_formats, scan_secrets
from lineweave.llm.source_mixing import mixed_documents
from lineweave.session import stored


#: Texts are long; handed to Python in larger batches, they would take most of a task's memory.
BATCH_BYTES = 8 << 20


def _in_small_batches(spark: SparkSession) -> None:
    """Limit the batches that this session hands to Python from here on."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language is more likely than not; ``lang`` becomes that language."""
    _in_small_batches(spark)
    found = identify_languages(docs, fit_language_model(docs))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _in_small_batches(spark)
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` brought up to date."""
    _in_small_batches(spark)
    found = scan_secrets(docs, learn_formats(docs))
    return found.withColumn("text", F.col("masked")).withColumn("n_chars", F.length("masked").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target sizes."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with their token ids."""
    _in_small_batches(spark)
    return encode_texts(docs, read_vocabulary())


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents.parquet`` below ``base``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
