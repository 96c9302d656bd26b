"""How likely texts are under a context tree learned from a corpus.

The next byte is told bit by bit.  Each bit has its own tree of contexts, the bytes just
before it, nearest first.  A node predicts from the bits seen in its context, by the
Krichevsky-Trofimov estimate.  Context-tree weighting mixes these predictions over all
depths: a node's weight against the nodes below it is what the estimates themselves say
about the bits seen, so nothing is tuned and no depth is chosen.

1. All runs of :data:`DEPTH` bytes and the byte after them are counted, with those that
   training texts hold.  Only counts leave the tasks.
2. Trees are weighted from the bottom up.  Runs that share their last two bytes are one
   group of bounded size; above that, 65,280 nodes are left, which Spark sums up.
3. Every counted run gets the logarithm of its last byte's probability.  Texts look up
   their runs and add up.

A text is framed by the byte 255, which no UTF-8 text holds: it precedes the text as
often as contexts reach, and its prediction after the last byte ends the text.  So
probabilities of all texts sum to one, and an empty text has one too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineweave.llm.lookups import common_rows, exploded, gathered, leftovers
from lineweave.llm.text_bytes import piece_hashes, utf8, word_bounds
from lineweave.session import stored

#: Bytes of context.
DEPTH = 4
#: Bytes of text worked on at once.
CHUNK = 1 << 21
#: Counted runs weighted at once, within a group.
PART = 1 << 16
FRAME = 255
#: The key of the token that ends every text; words have hashes of 63 bits.
END = 0
SUMS = ["n_tokens", "n_known", "base_score", "score"]
LISTS = ["words", "word_times", "runs", "run_times"]
SCORED = (
    "doc_id long, learned boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double,"
    "words array<long>, word_times array<long>, runs array<long>, run_times array<long>"
)
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _lower(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def context_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, run) for every byte and end of all texts, in pieces of bounded size.

    A run is a number of ``DEPTH + 1`` bytes: the context, nearest byte first, then the byte
    that follows it.
    """
    sizes = np.diff(offsets)
    framed = np.full(len(data) + DEPTH * (len(sizes) + 1), FRAME, np.uint8)
    starts = offsets[:-1] + DEPTH * np.arange(1, len(sizes) + 1)
    ends = starts + sizes
    inside = np.ones(len(framed), bool)
    inside[:DEPTH] = False
    for k in range(DEPTH):
        inside[ends + k] = False
    framed[inside] = data
    inside[ends] = True
    for begin in range(0, len(framed), CHUNK):
        places = begin + np.flatnonzero(inside[begin : begin + CHUNK])
        runs = np.zeros(len(places), np.int64)
        for back in range(1, DEPTH + 1):
            runs = runs << 8 | framed[places - back]
        yield np.searchsorted(ends, places), runs << 8 | framed[places]


def words(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, hash) of all words and of the end of every text, in pieces cut at blanks."""
    texts, begin = np.arange(len(offsets) - 1), 0
    while begin < len(data):
        end = min(begin + CHUNK, len(data))
        while end < len(data) and not BLANKS[data[end : end + 64]].any():
            end += 64
        end = min(end + int(BLANKS[data[end : end + 64]].argmax()), len(data)) if end < len(data) else len(data)
        starts, ends, before = word_bounds(data[begin:end], np.clip(offsets, begin, end) - begin)
        yield np.repeat(texts, np.diff(before)), (piece_hashes(data[begin:end], starts, ends) >> np.uint64(1)).view(np.int64)
        begin = end
    yield texts, np.full(len(texts), END)


def counted(docs: DataFrame, learn: Column, split) -> DataFrame:
    """``key``, its occurrences ``n`` and those to learn from (``learned``), over all texts.

    ``split`` gives the keys of texts, :func:`words` or :func:`context_runs`.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                data, offsets = utf8(batch.column("text"))
                marks = np.asarray(batch.column("learn")).astype(np.int64)
                for text, keys in split(_lower(data), offsets):
                    yield np.unique(keys << 1 | marks[text], return_counts=True)

        for keys, n in gathered(parts()):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["marked", "n"])

    found = docs.select("text", F.coalesce(learn, F.lit(False)).cast("int").alias("learn")).mapInArrow(count, "marked long, n long")
    marked = F.col("marked").bitwiseAND(1) == 1
    return found.groupBy(F.shiftrightunsigned("marked", 1).alias("key")).agg(F.sum("n").alias("n"), F.sum(F.when(marked, F.col("n")).otherwise(0)).alias("learned"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series from x + 6 on."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to bits with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


def weighted(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight of a node's own prediction, that prediction of a one, and the log probability of its tree.

    ``below`` is the log probability that the nodes below give to the same bits.
    """
    own = estimate(zeros, ones)
    both = np.logaddexp(own, below)
    return np.exp(own - both), (ones + 0.5) / (zeros + ones + 1), both - np.log(2)


def _sums(places: np.ndarray, values: list[np.ndarray], n: int) -> list[np.ndarray]:
    return [np.bincount(places, v, n) for v in values]


def _deep_nodes(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Mix all depths from 3 on, for runs that share their last two bytes.

    Gives, for the eight bits of each run's last byte, the bits and the probabilities of a
    one, and for each of 256 beginnings of a byte the sums over depth 3: zeros, ones and
    log probabilities.
    """
    place = np.arange(8)
    last = (keys & 255)[:, None]
    bits = last >> (7 - place) & 1
    node, of_run = np.unique(keys[:, None] >> 8 << 8 | 1 << place | last >> (8 - place), return_inverse=True)
    of_run, seen = of_run.reshape(-1), np.repeat(learned, 8)
    ones, total = _sums(of_run, [seen * bits.reshape(-1), seen], len(node))
    zeros = total - ones
    tree, chance, path = estimate(zeros, ones), (ones + 0.5) / (total + 1), np.arange(len(node))
    for _ in range(DEPTH, 3, -1):
        node, above = np.unique(node >> 16 << 8 | node & 255, return_inverse=True)
        zeros, ones, below = _sums(above, [zeros, ones, tree], len(node))
        weight, own, tree = weighted(zeros, ones, below)
        path = above[path]
        chance = (weight * own)[path] + (1 - weight[path]) * chance
    return bits, chance[of_run].reshape(-1, 8), _sums(node & 255, [zeros, ones, tree], 256)


def _parts(runs: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Runs and counts in order, cut where the third last byte changes, once a part is large."""
    keys, learned = (runs.column(c).to_numpy() for c in ("key", "learned"))
    order = np.argsort(keys)
    keys, learned = keys[order], learned[order].astype(np.float64)
    heads = np.flatnonzero(np.diff(keys >> 8 * (DEPTH - 2), prepend=-1))
    cuts = heads[np.flatnonzero(np.diff(heads // PART, prepend=-1))]
    return [(keys[a:b], learned[a:b]) for a, b in zip(cuts, np.append(cuts[1:], len(keys)), strict=True)]


def _second_depth(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    zeros, ones, below = (sum(x) for x in zip(*(_deep_nodes(*part)[2] for part in parts), strict=True))
    return zeros, ones, *weighted(zeros, ones, below)


def _upper_depths(runs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How the depths 0 and 1 mix with those below, by last byte and beginning of the next.

    The probability of a one is ``fixed + share * p``, where p comes from depth 2.
    """

    def add_up(group: pa.Table) -> pa.Table:
        zeros, ones, _, _, tree = _second_depth(_parts(group))
        near = np.full(256, group.column("key")[0].as_py() >> 8 * DEPTH)
        return pa.table({"near": near, "start": np.arange(256), "zeros": zeros, "ones": ones, "tree": tree}).filter(pa.array(zeros + ones > 0))

    pairs = runs.where("learned > 0").groupBy(F.shiftright("key", 8 * (DEPTH - 1))).applyInArrow(add_up, "near long, start long, zeros double, ones double, tree double")
    nodes = pairs.groupBy("near", "start").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "tree")]).toArrow()  # 65,280 rows at most
    sums = np.zeros((3, 256, 256))
    for i, name in enumerate(("zeros", "ones", "tree")):
        sums[i, nodes.column("near").to_numpy(), nodes.column("start").to_numpy()] = nodes.column(name).to_numpy()
    weight, own, tree = weighted(*sums)
    top_weight, top, _ = weighted(sums[0].sum(axis=0), sums[1].sum(axis=0), tree.sum(axis=0))
    return top_weight * top + (1 - top_weight) * weight * own, (1 - top_weight) * (1 - weight)


def run_scores(runs: DataFrame) -> DataFrame:
    """``key``, ``n`` and the log10 probability ``value`` of each run's last byte after the others."""
    fixed, share = _upper_depths(runs)

    def score(group: pa.Table) -> pa.Table:
        parts, found = _parts(group), []
        _, _, weight, own, _ = _second_depth(parts)
        for keys, learned in parts:
            bits, chance, _ = _deep_nodes(keys, learned)
            place = np.arange(8)
            start = 1 << place | (keys & 255)[:, None] >> (8 - place)
            near = (keys >> 8 * DEPTH)[:, None]
            chance = weight[start] * own[start] + (1 - weight[start]) * chance
            chance = fixed[near, start] + share[near, start] * chance
            found.append(np.log10(np.where(bits == 1, chance, 1 - chance)).sum(axis=1))
        table = group.select(["key", "n"]).sort_by("key")
        return table.append_column("value", pa.array(np.concatenate(found)))

    return runs.groupBy(F.shiftright("key", 8 * (DEPTH - 1))).applyInArrow(score, "key long, n long, value double")


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """How likely each text is, under models learned from the rows where ``learn`` holds.

    One row for each row of ``docs``, in which A-Z count as a-z and null as an empty text:
    doc_id; ``learned``; ``n_tokens``, words and one end; ``n_known``, those that training
    texts hold; ``train_tokens``, all tokens of these; ``base_score``, the log10 probability
    by word frequencies, one added to each; ``score``, the log10 probability by the context
    tree.  ``n_bytes`` turns it into a code length: ``-score * log2(10) / (n_bytes + 1)``
    bits a byte.  Without any training text all bits are equally likely.  Rows that repeat
    a doc_id are texts of their own.
    """
    spark = docs.sparkSession
    vocabulary = stored(counted(docs, learn, words), "words")
    runs = stored(run_scores(stored(counted(docs, learn, context_runs), "runs")), "run-scores")
    size = vocabulary.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count(F.when(F.col("learned") > 0, 1))).first()
    total = size[0] + size[1] + 1
    log_share = lambda learned: np.log10((learned + 1) / total)
    common = spark.sparkContext.broadcast((common_rows(vocabulary, "n"), common_rows(runs, "n")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_runs = common.value
        word_index, run_index = pd.Index(known_words["key"]), pd.Index(known_runs["key"])
        seen, values = np.append(known_words["learned"].to_numpy(), 0), np.append(known_runs["value"].to_numpy(), 0.0)
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            data, n = _lower(data), len(batch)
            n_tokens, n_known, base, own, rest = *np.zeros((2, n), np.int64), *np.zeros((2, n)), ([], [])
            for text, keys in words(data, offsets):
                places = word_index.get_indexer(keys)
                n_tokens += np.bincount(text, minlength=n)
                n_known += np.bincount(text[seen[places] > 0], minlength=n)
                base += np.bincount(text, np.where(places < 0, 0, log_share(seen[places])), n)
                rest[0].append((text[places < 0], keys[places < 0]))
            for text, keys in context_runs(data, offsets):
                places = run_index.get_indexer(keys)
                own += np.bincount(text, values[places], n)
                rest[1].append((text[places < 0], keys[places < 0]))
            lists = [x for parts in rest for x in leftovers(*(np.concatenate(c) for c in zip(*parts, strict=True)), n)]
            columns = [batch.column("doc_id").cast(pa.int64()), batch.column("learned"), *map(pa.array, (np.diff(offsets), n_tokens, n_known, base, own)), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "learned", "n_bytes", *SUMS, *LISTS])

    measured = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned")).mapInArrow(score, SCORED)
    measured = stored(measured.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    times, none = F.col("times"), F.lit(0)
    rare_words = exploded(measured, "words", "word_times").join(vocabulary, "key").select("row", F.when(F.col("learned") > 0, times).otherwise(none).alias("n_known"), (times * F.log10((F.col("learned") + 1) / total)).alias("base_score"), none.alias("score"))
    rare_runs = exploded(measured, "runs", "run_times").join(runs, "key").select("row", none.alias("n_known"), none.alias("base_score"), (times * F.col("value")).alias("score"))
    added = ["n_known", "base_score", "score"]
    rare = rare_words.unionByName(rare_runs).groupBy("row").agg(*[F.sum(c).alias(f"_{c}") for c in added])
    return measured.join(rare, "row", "left").select(
        "doc_id",
        "learned",
        "n_bytes",
        "n_tokens",
        F.lit(size[0]).alias("train_tokens"),
        *[(F.col(c) + F.coalesce(f"_{c}", none)).alias(c) for c in added],
    )
