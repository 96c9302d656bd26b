"""Encoding texts with a SentencePiece vocabulary by suffix-array matching.

The distinct words of a batch are laid end to end and all their suffixes sorted.  Every
piece of the vocabulary is then found by binary search: its occurrences are one range of
the sorted suffixes.  Each occurrence is an edge over the text.  Edges are sorted by
position and relaxed: among those that join two current symbols of a word, the edge of
the best piece is taken until none is left, which is the order in which byte-pair
merges apply.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from lineweave.llm.work import text_slices

SPACE = "▁"
#: Pieces hold this mark only in front, so a text can be cut before each run of it.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
OTHER = 0xFFFF


@dataclass
class Vocabulary:
    """Pieces of a model: by id, their text or byte, and whether they may be matched."""

    texts: list[str]
    output: list[bytes]
    priority: np.ndarray
    ids: np.ndarray
    byte_ids: np.ndarray

    def __post_init__(self):
        matched = [self.texts[i] for i in self.ids]
        singles = sorted({c for piece in matched for c in piece})
        self.longest = max(map(len, matched))
        self.codes = np.full(0x110000, OTHER, dtype=">u2")
        self.codes[[ord(c) for c in singles]] = np.arange(1, len(singles) + 1)
        self.single_ids = np.full(len(singles) + 1, -1)
        width = 2 * self.longest
        low, high, long_ids = [], [], []
        for i, piece in zip(self.ids, matched, strict=True):
            if len(piece) == 1:
                self.single_ids[int(self.codes[ord(piece)])] = i
            else:
                key = self.codes[[ord(c) for c in piece]].tobytes()
                low.append(key)
                high.append(key.ljust(width, b"\xff"))
                long_ids.append(i)
        self.low, self.high = np.array(low, f"S{width}"), np.array(high, f"S{width}")
        self.long_ids = np.array(long_ids)
        self.long_sizes = np.array([len(self.texts[i]) for i in long_ids])


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a byte-pair SentencePiece model file with byte fallback.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    texts = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    single_byte = {i: int(texts[i][3:5], 16) for i in range(size) if model.is_byte(i)}
    output = [b"" if special[i] else bytes([single_byte[i]]) if i in single_byte else texts[i].replace(SPACE, " ").encode() for i in range(size)]
    byte_ids = np.zeros(256, np.int64)
    byte_ids[list(single_byte.values())] = list(single_byte)
    priority = np.argsort(np.argsort([-model.get_score(i) for i in range(size)], kind="stable"))
    return Vocabulary(texts, output, priority, np.array([i for i in range(size) if not special[i] and i not in single_byte]), byte_ids)


def match_pieces(codes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and id of every occurrence of a piece of several characters, by position."""
    padded = np.concatenate([codes, np.zeros(vocabulary.longest, codes.dtype)]).astype(">u2")
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, vocabulary.longest)[: len(codes)]).view(vocabulary.low.dtype)[:, 0]
    order = np.argsort(suffixes)
    ordered = suffixes[order]
    low, high = np.searchsorted(ordered, vocabulary.low), np.searchsorted(ordered, vocabulary.high, "right")
    count = high - low
    starts = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    piece = np.repeat(np.arange(len(count)), count)
    by_place = np.argsort(starts)
    starts, piece = starts[by_place], piece[by_place]
    return starts, starts + vocabulary.long_sizes[piece], vocabulary.long_ids[piece]


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``words`` in a row, and how many each word has."""
    text = "\0".join([*words, ""])
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = vocabulary.codes[points]
    # A separator after each word; a null character within a word stays an unknown one.
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    codes[stops] = 0
    symbol = np.where(codes == OTHER, -1, vocabulary.single_ids[np.where(codes == OTHER, 0, codes)])
    border = np.ones(len(codes) + 1, dtype=bool)
    start, end, piece = match_pieces(codes, vocabulary)
    word, priority = np.searchsorted(stops, start), vocabulary.priority[piece]
    while len(start):
        count = np.cumsum(border)
        joins = count[end] - count[start] == 2
        useful = border[start] & border[end] & (count[end] - count[start] >= 2)
        start, end, piece, word, priority, joins = (x[useful] for x in (start, end, piece, word, priority, joins))
        if not joins.any():
            break
        s, e, p, w, rank = (x[joins] for x in (start, end, piece, word, priority))
        firsts = np.flatnonzero(np.concatenate([[True], w[1:] != w[:-1]]))
        best = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(np.append(firsts, len(w))))
        s, e, p = (x[rank == best] for x in (s, e, p))
        # Occurrences of one piece may overlap in a row; every other one is taken, from the left.
        chain = np.concatenate([[False], s[1:] < e[:-1]])
        place = np.arange(len(s))
        taken = (place - np.maximum.accumulate(np.where(chain, 0, place))) % 2 == 0
        s, p = s[taken], p[taken]
        borders = np.flatnonzero(border)
        border[borders[count[s]]] = False
        symbol[s] = p
    begins = np.flatnonzero(border[:-1])
    begins = begins[codes[begins] != 0]
    ids = symbol[begins]
    owner = np.searchsorted(stops, begins)
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        spelled = [vocabulary.byte_ids[list(chr(c).encode())] for c in points[begins[unknown]]]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = [len(b) for b in spelled]
        owner, ids = np.repeat(owner, sizes), np.repeat(ids, sizes)
        ids[ids < 0] = np.concatenate(spelled)
    return ids.astype(np.int32), np.bincount(owner, minlength=len(words))


class Encoder:
    """Encodes batches of texts, remembering up to ``most`` words it has met."""

    def __init__(self, vocabulary: Vocabulary, most: int = 250_000):
        self.vocabulary, self.most = vocabulary, most
        self.clear()

    def clear(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and how many each text has."""
        if len(self.words) > self.most:
            self.clear()
        known = len(self.words)
        found = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        place = self.words.setdefault
        rows = np.array([place(w, len(self.words)) for words in found for w in words], dtype=np.int64)
        fresh = list(self.words)[known:]
        if fresh:
            ids, sizes = encode_words(fresh, self.vocabulary)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
        sizes = self.sizes[rows]
        flat = self.ids[np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, found)])]
        return flat, np.diff(ends)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the ids of each text in ``token_ids``.

    Null and empty texts have no ids.  Characters without a piece are spelled in bytes.
    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in text_slices(texts):
                ids, sizes = encoder.encode(texts[a:b])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, lists], names=[*batch.schema.names, "token_ids"])

    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType(), False))])
    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the text that its ``token_ids`` spell in ``decoded``.

    The space that encoding puts in front is taken off.  Ids of control pieces add
    nothing, bytes that are no UTF-8 become replacement characters, and null stays null.
    """
    output = vocabulary.output

    def decode(rows: pd.Series) -> pd.Series:
        spell = output.__getitem__
        return pd.Series([None if ids is None else b"".join(map(spell, ids.tolist())).decode("utf-8", "replace").removeprefix(" ") for ids in rows], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(decode, "string")("token_ids"))
