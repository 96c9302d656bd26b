"""Removing passages that occur more than once, by blockwise suffix sorting.

A start is a position at which ``length`` bytes follow within its text; it repeats if the
same ``length`` bytes also start elsewhere.  Sorting all starts of a corpus at once is out
of reach, so they are dealt into suffix buckets: the bucket of a start is the least hash
among the short grams of its bytes.  Equal bytes share a bucket, and neighbouring starts
mostly do too, so a bucket holds segments of text, each a run of starts.

1. Segments are cut and described by bucket and digest.  Segments with equal digests
   repeat as a whole.
2. Where a bucket has different segments, or one that may repeat itself, one copy of each
   is fetched and the bucket's suffixes are sorted, a bounded number of bytes at a time.
   Buckets beyond that bound are first cut again by another order of grams.  Suffixes that
   agree in their first bytes are told apart by the ranks of sampled suffixes: the sample is
   a difference cover, so any two positions reach sampled ones by one common small step.
3. Repeated starts go back to the texts, where all bytes they cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.text_bytes import INVERSE, mixed, powers, prefix_sums, utf8
from lineweave.operators.joins import rows_in_use
from lineweave.session import stored

#: Every difference modulo PERIOD is one between two members of COVER.
PERIOD = 7
COVER = (0, 1, 3)
GRAM = 32
#: Bytes of segments that one task sorts at once.
BLOCK_BYTES = 4 << 20
PIECES = ["bucket", "origin", "digest", "offset", "n", "bytes"]


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def _holds_twice(grams: np.ndarray, bucket: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the least gram of a segment occurs in it more than once.

    Only then can a segment repeat some of its own starts.
    """
    width = len(grams) - len(bucket) + 1
    rim = np.zeros(width - 1, np.uint64)
    least = np.flatnonzero(~_sliding_least(~np.concatenate([rim, bucket, rim]), width) == grams)
    low, high = np.searchsorted(least, starts), np.searchsorted(least, ends + width - 1)
    owner = np.repeat(np.arange(len(starts)), high - low)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(high - low) - high, high - low)
    equal = grams[least[place]] == bucket[starts][owner]
    return np.bincount(owner[equal], minlength=len(starts)) > 1


def cut_segments(data: np.ndarray, offsets: np.ndarray, length: int, salt: int = 0) -> tuple[np.ndarray, ...]:
    """Text number, first start, number of starts, bucket and digest of each segment, and whether it may repeat itself.

    Another ``salt`` puts the grams' hashes in another order, and so starts in other buckets.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6
    sums = prefix_sums(data)
    back = powers(INVERSE, len(data) + 1)
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * back[: len(sums) - GRAM])
    grams = mixed(grams + np.uint64(salt)) if salt else grams
    bucket = _sliding_least(grams, length - GRAM + 1)
    valid = np.zeros(len(data) + 1, np.int32)
    longer = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(valid, offsets[longer], 1)
    np.add.at(valid, offsets[longer + 1] - length + 1, -1)
    valid = np.cumsum(valid)[: len(bucket)] > 0
    opens = valid.copy()
    opens[1:] &= (bucket[1:] != bucket[:-1]) | ~valid[:-1]
    opens[offsets[longer]] = True
    starts = np.flatnonzero(opens)
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[text + 1] - length + 1)
    digest = mixed((sums[ends + length - 1] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    return text, starts - offsets[text], ends - starts, bucket[starts].view(np.int64), digest.view(np.int64), _holds_twice(grams, bucket, starts, ends).astype(np.int64)


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks, equal for equal pairs."""
    return np.unique((high.astype(np.uint64) << np.uint64(32)) | low.astype(np.uint64), return_inverse=True)[1]


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, whether its ``length`` bytes also begin at another of them."""
    padded = np.concatenate([data, np.zeros(length + 8 * PERIOD, np.uint8)])
    heads = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data) + 8 * PERIOD]
    heads = np.ascontiguousarray(heads).view(">u8")[:, 0].astype(np.uint64)

    # Ranks of the sampled suffixes by their first bytes, doubling the bytes compared.
    sample = np.flatnonzero(np.isin(np.arange(len(data) + PERIOD) % PERIOD, COVER))
    place = np.zeros(len(data) + length + 8 * PERIOD, np.int64)
    place[sample] = np.arange(len(sample))
    last = len(sample) - 1
    rank = np.unique(heads[sample] >> np.uint64(8), return_inverse=True)[1]
    known, reach = PERIOD, (length - PERIOD + 1) // PERIOD * PERIOD
    while known < reach:
        step = min(known, reach - known)
        ahead = sample + step
        rank = _ranks(rank, rank[np.where(ahead <= sample[last], place[np.minimum(ahead, sample[last])], last)])
        known += step

    # Equal suffixes have equal first and last bytes and equal ranks at a common step.
    rim = np.unique(heads[starts], return_inverse=True)[1]
    for at in range(reach, length, 8):
        tails = np.unique(heads[np.minimum(starts + min(at, length - 8), len(heads) - 1)], return_inverse=True)[1]
        rim = _ranks(rim, tails)
    repeated = np.zeros(len(starts), dtype=bool)
    for step in range(PERIOD):
        own = np.flatnonzero(np.isin((starts + step) % PERIOD, COVER))
        keys = (rim[own].astype(np.uint64) << np.uint64(32)) | rank[place[starts[own] + step]].astype(np.uint64)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        repeated[own[order[1:][same]]] = True
        repeated[own[order[:-1][same]]] = True
    return repeated


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _whole_groups(frames: Iterator[pd.DataFrame], keys: list[str], most: int) -> Iterator[pd.DataFrame]:
    """Frames of complete groups, ``most`` bytes or one group each, from rows sorted by ``keys``.

    Groups that agree in the first key hold copies of the same rows and never share a frame.
    """
    held, size, last = [], 0, None
    for frame in frames:
        values = frame[keys].to_numpy()
        breaks = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(frame)]
        for a, b in zip(breaks[:-1], breaks[1:], strict=True):
            if a == b:
                continue
            if held and tuple(values[a]) != last and (size >= most or values[a][0] == last[0]):
                yield pd.concat(held)
                held, size = [], 0
            held.append(frame.iloc[a:b])
            size += frame["bytes"].iloc[a:b].str.len().sum()
            last = tuple(values[a])
    if held:
        yield pd.concat(held)


def _cut_again(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` of large buckets cut into segments by another order of grams, in buckets of their own.

    A phrase that stands in very many surroundings is the least gram of all of them.  In
    another order it mostly is not, and its surroundings part.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.frombuffer(b, np.uint8) for b in batch.column("bytes").to_pylist()]
            origin, digest = (batch.column(c).to_numpy() for c in ("origin", "digest"))
            text, start, n, bucket, _, _ = cut_segments(np.concatenate(data), np.cumsum([0, *map(len, data)]), length, salt=1)
            both = mixed(origin[text].view(np.uint64) ^ mixed(bucket.view(np.uint64))).view(np.int64)
            found = [data[t][a : a + k + length - 1].tobytes() for t, a, k in zip(text, start, n, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (both, origin[text], digest[text], start, n)), pa.array(found, pa.binary())], names=PIECES)

    return pieces.select(PIECES).mapInArrow(cut, ", ".join(f"{c} {'binary' if c == 'bytes' else 'long'}" for c in PIECES))


def _contested(segments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Repeated runs of starts in segments that differ from others of their bucket or may repeat themselves."""
    kinds = segments.groupBy("bucket", "digest").agg(F.min(F.struct("text_key", "doc_id", "start", "n")).alias("at"), F.max("inner").alias("inner"))
    buckets = kinds.groupBy(F.col("bucket").alias("_bucket")).agg(F.count(F.lit(1)).alias("_kinds"), F.max("inner").alias("_inner"), F.sum(F.col("at.n") + length).alias("_bytes"))
    buckets = buckets.where("_kinds > 1 or _inner > 0")
    rivals = stored(kinds.join(buckets, F.col("bucket") == F.col("_bucket")).select("bucket", "digest", "at", (F.col("_bytes") > BLOCK_BYTES).alias("large")), "rivals")

    def fetched(rows: DataFrame) -> DataFrame:
        """One copy of each segment's text; ``offset`` is the place of a piece in its segment."""
        wanted = rows.groupBy(F.col("at.text_key").alias("_key"), F.col("at.doc_id").alias("_id")).agg(F.collect_list(F.struct("bucket", "digest", "at.start", "at.n")).alias("wanted"))
        # Most texts hold nothing that is wanted; they are left out before the shuffle.
        needed = rows_in_use(texts, "text_key", rows.select("at.text_key"))
        held = needed.join(wanted, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select(F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
        # Positions count from 0 in bytes; substring counts from 1.
        piece = F.substring(F.col("text"), F.col("w.start").cast("int") + 1, F.col("w.n").cast("int") + length - 1)
        return held.select("w.bucket", F.col("w.bucket").alias("origin"), "w.digest", F.lit(0).cast("long").alias("offset"), "w.n", piece.alias("bytes"))

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(frames, keys, BLOCK_BYTES):
            group = group.drop_duplicates([*keys, "origin", "digest", "offset"])
            sizes = group["bytes"].str.len().to_numpy()
            at = np.cumsum(sizes) - sizes
            n = group["n"].to_numpy()
            first = np.cumsum(n) - n
            starts = np.repeat(at - first, n) + np.arange(n.sum())
            flags = repeated_starts(np.frombuffer(b"".join(group["bytes"]), np.uint8), starts, length)
            found = [[x + o for x in runs(flags[a : a + k])] for a, k, o in zip(first, n, group["offset"], strict=True)]
            out = pd.DataFrame({"bucket": group["origin"].to_numpy(), "digest": group["digest"].to_numpy(), "lows": [a for a, _ in found], "highs": [b for _, b in found]})
            yield out[out["lows"].str.len() > 0]

    keys = ["bucket", "low", "high"]
    dealt = fetched(rivals.where("not large")).withColumn("low", F.lit(0)).withColumn("high", F.lit(0))
    if not rivals.where("large").isEmpty():
        again = stored(_cut_again(fetched(rivals.where("large")), length), "segments-cut-again")
        blocks = again.groupBy(F.col("bucket").alias("_bucket")).agg(F.ceil(F.sum(F.length("bytes")) / BLOCK_BYTES).cast("int").alias("blocks"))
        again = again.join(blocks, F.col("bucket") == F.col("_bucket"))
        # Where a bucket is still large, each pair of its blocks is compared.
        own = F.pmod(F.xxhash64("digest", "offset"), F.col("blocks")).cast("int")
        again = again.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        dealt = dealt.unionByName(again.select(*PIECES, F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high")))
    ordered = dealt.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    return ordered.mapInPandas(sort, "bucket long, digest long, lows array<long>, highs array<long>")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every text of ``docs`` without the bytes that repeated passages cover.

    Texts count as UTF-8 bytes, null ones as empty.  A byte goes if some ``length`` bytes
    around it also start elsewhere, in another text or the same; all copies go.  Returns a
    row per row of ``docs``: doc_id, ``n_bytes``, ``n_removed``, ``removed_starts`` and
    ``removed_ends`` of the removed runs, and ``kept``, the bytes left, which may begin or
    end within a character.  Rows that repeat an id or a text are texts of their own.
    """
    if length < GRAM + 2 * PERIOD:
        raise ValueError(f"length must be at least {GRAM + 2 * PERIOD}")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    names = ["doc_id", "text_key", "start", "n", "bucket", "digest", "inner"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), 256):
                batch = whole.slice(i, 256)
                text, *rest = cut_segments(*utf8(batch.column("text")), length)
                row = pa.array(text)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()).take(row), batch.column("text_key").take(row), *map(pa.array, rest)], names=names)

    segments = stored(texts.mapInArrow(cut, ", ".join(f"{n} long" for n in names)), "segments")
    whole = segments.groupBy("bucket", "digest").agg(F.count(F.lit(1)).alias("_seen"), F.first("n").alias("_n")).where("_seen > 1")
    whole = whole.select("bucket", "digest", F.array(F.lit(0).cast("long")).alias("lows"), F.array("_n").alias("highs"))
    marks = _contested(segments, texts, length).unionByName(whole)
    marks = marks.select(F.col("bucket").alias("_bucket"), F.col("digest").alias("_digest"), "lows", "highs")
    found = segments.join(marks, (F.col("bucket") == F.col("_bucket")) & (F.col("digest") == F.col("_digest")))
    spans = found.groupBy(F.col("text_key").alias("_key"), F.col("doc_id").alias("_id")).agg(
        F.flatten(F.collect_list(F.transform("lows", lambda x: x + F.col("start")))).alias("lows"),
        F.flatten(F.collect_list(F.transform("highs", lambda x: x + F.col("start")))).alias("highs"),
    )
    joined = texts.join(spans, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, lows, highs in zip(frame["text"], frame["lows"], frame["highs"], strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                if lows is None:
                    rows.append((len(data), 0, [], [], data.tobytes()))
                    continue
                cover = np.zeros(len(data) + 1, np.int64)
                np.add.at(cover, lows, 1)
                np.add.at(cover, highs + length - 1, -1)
                gone = np.cumsum(cover)[:-1] > 0
                rows.append((len(data), int(gone.sum()), *runs(gone), data[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "removed_starts", "removed_ends", "kept"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return joined.select("doc_id", "text", "lows", "highs").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, removed_starts array<long>, removed_ends array<long>, kept binary"
    )
