"""Aligning the tokens that two tokenizers make of the same text.

Knowing which tokens of one vocabulary stand where those of another do lets embeddings,
labels or probabilities move from one model to the other.

Tokens are laid over the bytes of a text.  Which token covers or ends at which byte is a
sparse matrix with a row for each token, kept as row bounds and column numbers.  The
product of one tokenizer's matrix with the transpose of the other's links their tokens;
it is computed row by row, each entry of the left row bringing a row of the right.

* Byte against byte gives the tokens that overlap, with the number of bytes they share.
* End against end gives the tokens that end together.  They cut both sequences into the
  smallest groups that cover the same bytes.
* Group against group links all tokens within such a group.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.lookups import common_rows, exploded, gathered, leftovers
from lineweave.llm.work import text_slices
from lineweave.session import stored

#: How texts are split before bytes are merged, in the family of vocabularies read here.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Tokenizers:
    """A byte-level vocabulary (``ranks``: bytes to id) and a SentencePiece model."""

    ranks: dict[bytes, int]
    model: bytes

    def load(self):
        """Both encoders and the bytes of all their tokens, by id."""
        import sentencepiece
        import tiktoken

        left = tiktoken.Encoding("left", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        right = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        left_bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            left_bytes[i] = token
        pieces = [right.id_to_piece(i) for i in range(right.get_piece_size())]
        right_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        return left, right, left_bytes, right_bytes


def read_tokenizers(folder: str | None = None, left: str = "byte_bpe_50k.json", right: str = "piece_bpe_32k.model") -> Tokenizers:
    """Vocabularies from files in ``folder``, by default the one that TOKENIZER_DIR names.

    The byte-level file must list its merges in the order of their tokens' ids, since
    ids then tell which merge comes first.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, left), encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    vocabulary = {t: i for t, i in described["model"]["vocab"].items() if t not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in described["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{left}: merges are not in the order of ids")
    # Bytes that print stand for themselves, the others for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(os.path.join(folder, right), "rb") as file:
        return Tokenizers({bytes(byte_of[c] for c in t): i for t, i in vocabulary.items()}, file.read())


@dataclass
class Rows:
    """A sparse matrix of ones: row i has the columns ``columns[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> Rows:
        """From entries in order of ``rows``."""
        return cls(np.searchsorted(rows, np.arange(n_rows + 1)), columns)


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (row, column, value) of ``left`` times ``right``, in order.

    Every entry of a row of ``left`` brings the row of ``right`` that its column names;
    what arrives in the same place is added up.
    """
    brought = right.bounds[left.columns + 1] - right.bounds[left.columns]
    ends = np.cumsum(brought)
    rows = np.repeat(np.repeat(np.arange(len(left.bounds) - 1), np.diff(left.bounds)), brought)
    places = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - brought, brought) + np.repeat(right.bounds[left.columns], brought)
    columns = right.columns[places]
    width = columns.max(initial=0) + 1
    cells, values = np.unique(rows * width + columns, return_counts=True)
    return cells // width, cells % width, values


def linked(left_sizes: np.ndarray, right_sizes: np.ndarray, by: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (left token, right token, value) between two sequences over the same bytes.

    ``by`` is ``"bytes"``, ``"ends"`` or ``"groups"``.  Sizes are in bytes, none zero.
    """
    left_ends, right_ends = np.cumsum(left_sizes), np.cumsum(right_sizes)
    n_bytes = int(left_ends[-1]) if len(left_ends) else 0
    one_each = np.arange(len(left_ends) + 1)
    if by == "bytes":
        left = Rows(np.append(0, left_ends), np.arange(n_bytes))
        right = Rows(np.arange(n_bytes + 1), np.repeat(np.arange(len(right_ends)), right_sizes))
        return product(left, right)
    found = product(Rows(one_each, left_ends - 1), Rows.of(right_ends - 1, np.arange(len(right_ends)), n_bytes))
    if by == "ends":
        return found
    left_group, right_group = (np.searchsorted(cuts, np.arange(n)) for cuts, n in ((found[0], len(left_ends)), (found[1], len(right_ends))))
    return product(Rows(one_each, left_group), Rows.of(right_group, np.arange(len(right_ends)), len(found[0])))


def _encoded(texts: list[str], left, right, left_bytes: list[bytes], right_bytes: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
    """Ids of both tokenizers for each text; none where their bytes are not a space and the text."""
    left_ids = [left.encode_ordinary(" " + t) if t else [] for t in texts]
    right_ids = right.encode(texts, num_threads=1) if texts else []
    for i, text in enumerate(texts):
        whole = (" " + text).encode()
        if not text or any(b"".join([names[t] for t in ids]) != whole for names, ids in ((left_bytes, left_ids[i]), (right_bytes, right_ids[i]))):
            left_ids[i], right_ids[i] = [], []
    return left_ids, right_ids


def link_tokens(docs: DataFrame, tokenizers: Tokenizers, by: str = "ends") -> DataFrame:
    """doc_id, ``left_ids``, ``right_ids`` and ``links`` (left and right position, value) of each text.

    ``by`` chooses the links as in :func:`linked`.  Texts that are null, empty or not
    covered whole by both vocabularies have no tokens.  Links within groups grow with the
    square of a group, which is one long run of bytes at worst.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = tokenizers.load()
        sizes = [np.array([len(b) for b in names]) for names in loaded[2:]]
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            left, right = _encoded(texts, *loaded)
            links = [np.stack(linked(sizes[0][np.array(a, int)], sizes[1][np.array(b, int)], by), axis=1).tolist() for a, b in zip(left, right, strict=True)]
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (left, right)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *lists, pa.array(links, pa.list_(pa.list_(pa.int64())))], names=["doc_id", "left_ids", "right_ids", "links"])

    return docs.select("doc_id", "text").mapInArrow(link, "doc_id long, left_ids array<int>, right_ids array<int>, links array<array<long>>")


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def _aligned(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Counts and groups of each text, and the pairs of ids that are linked in it."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = tokenizers.load()
        sizes = [np.array([len(b) for b in names]) for names in loaded[2:]]
        # Every id as text, followed by what comes next to it: more of its side, the other side or group.
        written = [np.array([f"{i}{mark}" for mark in marks for i in range(len(s))], dtype=object) for s, marks in zip(sizes, (",|", ",;"), strict=True)]
        for batch in batches:
            all_texts = batch.column("text").fill_null("").to_pylist()
            for start, end in text_slices(all_texts):
                ids = _encoded(all_texts[start:end], *loaded)
                n = [np.array([len(x) for x in side], np.int64) for side in ids]
                a, b = (np.fromiter((t for x in side for t in x), np.int64, total.sum()) for side, total in zip(ids, n, strict=True))
                i, j, _ = linked(sizes[0][a], sizes[1][b], "ends")

                last = [np.zeros(len(x), bool) for x in (a, b)]
                last[0][i], last[1][j] = True, True
                group = [np.cumsum(x) - x for x in last]
                # A group's tokens of one side stand behind those of the other side's earlier (or same) groups.
                text = np.empty(len(a) + len(b), dtype=object)
                text[np.arange(len(a)) + np.append(0, j + 1)[group[0]]] = written[0][a + len(sizes[0]) * last[0]]
                text[np.arange(len(b)) + (i + 1)[group[1]]] = written[1][b + len(sizes[1]) * last[1]]
                bounds = np.append(0, np.cumsum(n[0] + n[1]))
                digests = [hashlib.sha256("".join(text[x:y])[:-1].encode()).hexdigest() if y > x else "" for x, y in zip(bounds[:-1], bounds[1:], strict=True)]

                owner = np.searchsorted(np.cumsum(n[0]), i, side="right")
                n_links = np.bincount(owner, minlength=len(n[0]))
                pairs, times = leftovers(owner, b[j] << 32 | a[i], len(n[0]))
                columns = [batch.column("doc_id").slice(start, end - start).cast(pa.int64()), *n, n_links, n_links, pa.array(digests, pa.string()), pairs, times]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["doc_id", *COUNTS, "groups_sha256", "pairs", "times"])

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``key`` of each pair of linked ids, ``n`` links and whether the right id has none with more (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((np.asarray(b.column("pairs").flatten()), np.asarray(b.column("times").flatten())) for b in batches)
        for keys, times in gathered(parts):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], names=["key", "n"])

    counts = stored(aligned.select("pairs", "times").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "pair-counts")
    right = F.shiftright("key", 32)
    most = counts.groupBy(right.alias("_right")).agg(F.max("n").alias("_most"))  # a row for each id of the vocabulary
    return counts.join(most, right == F.col("_right")).select("key", "n", (F.col("n") == F.col("_most")).alias("best"))


def align_documents(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How the tokens of two vocabularies fit together in every text, and how usual that is.

    One row for each row of ``docs``: doc_id, tokens of both vocabularies (``n_a``,
    ``n_b``), ``n_groups`` that both cut alike, ``n_links`` between tokens that end
    together.  A pair of ids counts as often as it is linked in all texts: ``count_sum``
    adds that up over the links, ``n_best`` counts links whose pair is the most frequent
    of its right id, ties included.  ``groups_sha256`` is the hash of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty or not covered whole by both
    vocabularies have zeros and an empty hash.  Rows that repeat a doc_id are texts of
    their own.
    """
    aligned = stored(_aligned(docs, tokenizers).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(_pair_counts(aligned), "pairs")
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_rows(counts, "n"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, values = pd.Index(common.value["key"]), np.append(common.value["n"].to_numpy(), 0)
        best = np.append(common.value["best"].to_numpy(), False)
        for batch in batches:
            keys, times = (np.asarray(batch.column(c).flatten()) for c in ("pairs", "times"))
            bounds = np.append(0, np.cumsum(np.asarray(batch.column("pairs").value_lengths()), dtype=np.int64))
            places = index.get_indexer(keys)
            added = [np.append(0, np.cumsum(times * x[places]))[bounds] for x in (best, values)]
            rare = np.flatnonzero(places < 0)
            offsets = pa.array(np.searchsorted(rare, bounds), pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[rare])) for x in (keys, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(np.diff(x)) for x in added), *rest], names=["row", "n_best", "count_sum", "keys", "times"])

    found = aligned.select("row", "pairs", "times").mapInArrow(look_up, "row long, n_best long, count_sum long, keys array<long>, times array<long>")
    found = stored(found, "pair-sums")
    rare = exploded(found, "keys", "times").join(counts, "key").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    sums = found.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
