"""Jobs over whole tables of a corpus.

Every function takes ``(spark, base)``, where ``base`` holds Parquet tables such as
``documents.parquet``, and returns one row per row of the table it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.llm import (
    conversation_trie,
    language_id,
    metric_search,
    near_duplicates,
    piece_encoding,
    quality_model,
    quality_rules,
    repeated_text,
    secret_scan,
    source_mixing,
    text_likelihood,
    token_alignment,
    warc_archive,
)
from lineweave.session import stored, work_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text measures and the verdict of the adaptive quality rules for every document."""
    judged = quality_rules.judge_documents(_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix to source weights takes."""
    taken = source_mixing.copies_to_take(_table(spark, base, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def predict_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = _table(spark, base, "documents")
    model = language_id.fit_language_model(docs.where(~held_out()))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials found in every document."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, secret_scan.learn_formats(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones that are not held out."""
    docs = _table(spark, base, "documents")
    scored = quality_model.score_quality(docs, _table(spark, base, "labels"), learn=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to WARC archives, read them back and describe each record."""
    folder = work_path(spark, "warc", uuid.uuid4().hex)
    manifest = warc_archive.write_archive(_table(spark, base, "pages"), folder)
    return warc_archive.read_archive(spark, folder, manifest).drop("url", "payload")


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document, by three-word shingles and a similarity of 0.85."""
    return near_duplicates.near_duplicate_groups(_table(spark, base, "documents"), size=3, percent=85)


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    left = repeated_text.remove_repeats(_table(spark, base, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed_starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    vocabulary = piece_encoding.read_vocabulary()
    docs = _table(spark, base, "documents").select("doc_id", "text")
    decoded = piece_encoding.decode_ids(piece_encoding.encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product of 1/64 steps."""
    table = _table(spark, base, "embeddings")
    number = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = table.where(~F.exists("embedding", number)).select("vec_id", whole.alias("vector"))
    return metric_search.nearest_rows(vectors, F.col("vec_id") % 20 == 0, k=20)


def build_conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """The prefix trie of conversations that borrow up to three opening turns from every twentieth one."""
    sequences = stored(conversation_trie.turn_sequences(_table(spark, base, "conversations")), "turns")
    opening = F.crc32(F.col("conv_id").cast("string")) % 4
    rebuilt = conversation_trie.with_shared_openings(sequences, F.col("conv_id") - F.col("conv_id") % 20, opening, most=3)
    return conversation_trie.prefix_trie(rebuilt)


def align_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary fit together in every document."""
    return token_alignment.align_documents(_table(spark, base, "documents"), token_alignment.read_tokenizers())


def score_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document's text, learned from six in seven documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = text_likelihood.score_texts(_table(spark, base, "documents"), learn=~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes")
