"""Near-duplicate documents by MinHash.

1. Every document becomes a set of word shingles and a signature of universal hash
   minima.  Documents with equal sets are one class from here on.
2. Signatures are cut into bands.  Classes that agree in a band are joined to the
   smallest class of that band, and the connected components of these edges hold every
   two similar classes together.
3. Within a component, whole signatures are compared.  Classes whose signatures agree
   well enough form the candidate clusters; the others need no text again.
4. The full shingle sets of a cluster meet in one task, which confirms links by exact
   intersection.  Only texts of clusters are read for that.
5. Connected components of the confirmed links are the groups.

Steps 3 and 4 walk from class to linked class and compare each only with those not
reached yet.  Components and clusters beyond a size are dealt over blocks, of which every
pair meets, so no task holds an unbounded one and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.text_bytes import mixed, piece_hashes, utf8, word_bounds
from lineweave.operators.components import connected_components
from lineweave.session import stored

#: Classes of a cluster in a block, and shingles in their sets; a task compares two blocks at once.
BLOCK = 4_000
BLOCK_SHINGLES = 2_000_000
#: Classes of a component in a block when signatures are compared.
BLOCK_SIGNATURES = 10_000
#: Size in bits of the table that tells which texts are needed again: 4 MB.
FILTER_BITS = 1 << 24
#: Groups with more than this share of all documents are few enough to be sent to every task.
LARGE_GROUP = 1 / 10_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of ``size`` words of each text, sorted.

    A-Z count as a-z.  A text with fewer words is one shingle, a text without words has
    none.
    """
    for start in range(0, len(texts), 256):
        data, offsets = utf8(texts.slice(start, 256))
        capital = (data >= 65) & (data <= 90)
        data = data + capital.astype(np.uint8) * np.uint8(32)
        starts, ends, before = word_bounds(data, offsets)
        words = piece_hashes(data, starts, ends)
        whole = max(0, len(words) - size + 1)
        rolled = np.zeros(whole, np.uint64)
        for k in range(size):
            rolled = mixed(rolled * np.uint64(3) + words[k : k + whole])
        for first, last in zip(before[:-1], before[1:], strict=True):
            if last - first >= size:
                yield np.unique(rolled[first : last - size + 1])
            else:
                few = np.zeros(min(1, last - first), np.uint64)
                for word in words[first:last]:
                    few = mixed(few * np.uint64(3) + word)
                yield few


def _signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Minima of the hashes ``factor * x + shift`` modulo 2^64 over the set."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 8192):
        part = shingles[None, i : i + 8192] * factors[:, None]
        part += shifts[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def signatures(docs: DataFrame, size: int, rows: int, bands: int, seed: int = 1) -> DataFrame:
    """doc_id, a hash of the text, ``n_shingles``, a hash ``set_id`` of the shingle set, one hash per band and a byte of every minimum."""
    draw = np.random.default_rng(seed)
    factors, shifts = (draw.integers(0, 1 << 63, rows * bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
    places = mixed(np.arange(1, rows * bands + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sets, keys, signed = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                sets.append(mixed(shingles).sum(dtype=np.uint64))
                signed.append(None)
                if len(shingles):
                    least = mixed(_signature(shingles, factors, shifts) ^ places)
                    keys.append(least.reshape(bands, rows).sum(axis=1, dtype=np.uint64))
                    signed[-1] = least.astype(np.uint8).tobytes()
            lists = np.where(np.array(counts) > 0, bands, 0)
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    batch.column("text_key"),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(sets, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lists)]), pa.int32()), pa.array(flat)),
                    pa.array(signed, pa.binary()),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_id", "bands", "signature"],
            )

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return texts.mapInArrow(sign, "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>, signature binary")


def _with_roots(found: DataFrame) -> DataFrame:
    """set_id and cluster of all nodes of connected components, their smallest ones included."""
    nodes = found.select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    return nodes.unionByName(found.select(F.col("component").alias("set_id"), F.col("component").alias("cluster")).distinct())


def _block_pairs(rows: DataFrame) -> DataFrame:
    """``rows`` dealt over ``blocks`` blocks of their cluster, once for every pair of blocks (``low``, ``high``) they are in."""
    dealt = rows.withColumn("_own", F.pmod("set_id", F.col("blocks")).cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other")).drop("_own", "_other", "blocks")


def similar_signatures(ids: np.ndarray, signed: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs (id, root) that connect the rows of ``signed`` of which neighbours agree in at least ``least`` columns."""
    left, pairs = np.arange(len(ids)), []
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = (signed[left] == signed[queue.pop()]).sum(axis=1) >= least
            queue.extend(left[near].tolist())
            pairs.extend((ids[i], ids[root]) for i in left[near])
            left = left[~near]
    return pairs


def candidate_clusters(signed: DataFrame, percent: int) -> DataFrame:
    """Classes whose signature is like that of another one: set_id, cluster, n_shingles and the least doc_id as ``holder``.

    A signature samples the similarity of two sets.  Pairs pass down to five standard
    errors below ``percent``, so one in a million true pairs is missed here.
    """
    described = [F.min("doc_id").alias("holder"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "signature")]]
    classes = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(*described), "classes")
    keys = stored(classes.select("set_id", F.explode("bands").alias("key")), "band-keys")
    shared = keys.groupBy(F.col("key").alias("k")).agg(F.min("set_id").alias("b"), F.max("set_id").alias("_most")).where("b != _most")
    edges = keys.join(shared, F.col("key") == F.col("k")).select(F.col("set_id").alias("a"), "b")
    agreeing = stored(_with_roots(connected_components(edges)), "band-components")
    members = stored(agreeing.join(classes.drop("bands"), "set_id"), "band-members")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(len(frame), -1)
        share, n = percent / 100, signatures.shape[1]
        least = n * share - 5 * np.sqrt(n * share * (1 - share))
        return pd.DataFrame(similar_signatures(frame["set_id"].to_numpy(), signatures, least), columns=["a", "b"], dtype="int64")

    sizes = members.groupBy(F.col("cluster").alias("_cluster")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_SIGNATURES).cast("int").alias("blocks"))
    dealt = _block_pairs(members.select("cluster", "set_id", "signature").join(sizes, F.col("cluster") == F.col("_cluster")))
    verified = dealt.groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long")
    return _with_roots(connected_components(verified)).join(members.drop("cluster", "signature"), "set_id")


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (id, root) that connect just those sets that links connect.

    Two sets are linked if 100 * intersection size >= percent * union size.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    marked = np.zeros(codes.max() + 1, dtype=bool)
    open_nodes, left_codes, left_owner = np.ones(len(sets), dtype=bool), codes, owner
    pairs = []
    for root in range(len(sets)):
        if not open_nodes[root]:
            continue
        open_nodes[root] = False
        queue = [root]
        while queue:
            node = queue.pop()
            own = codes[bounds[node] : bounds[node + 1]]
            marked[own] = True
            common = np.bincount(left_owner[marked[left_codes]], minlength=len(sets))
            marked[own] = False
            near = np.flatnonzero(open_nodes & (100 * common >= percent * (sizes[node] + sizes - common)))
            if len(near):
                open_nodes[near] = False
                queue.extend(near.tolist())
                pairs.extend((ids[i], ids[root]) for i in near)
                left = open_nodes[left_owner]
                left_codes, left_owner = left_codes[left], left_owner[left]
            if not len(left_owner):
                break
    return pairs


def _maybe_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``maybe``: true if their ``key`` is among ``keys`` (one column), and for few others.

    The keys mark bits of a table of fixed size, which every task holds.  The more keys
    there are, the more other rows are marked; none that is meant is missed.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
    marks = keys.select(place(keys.columns[0]).alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(_place & 63)))").alias("_marks"))
    found = rows.withColumn("_place", place("key")).join(F.broadcast(marks), F.shiftright("_place", 6) == F.col("_word"), "left")
    marked = F.expr("coalesce(shiftrightunsigned(_marks, int(_place & 63)) & 1 = 1, false)")
    return found.select(*rows.columns, marked.alias("maybe"))


def confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) between classes, confirmed on full shingle sets within clusters."""
    needed = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = clusters.groupBy(F.col("cluster").alias("_cluster")).agg(F.ceil(needed).cast("int").alias("_blocks"))
    members = clusters.join(blocks, F.col("cluster") == F.col("_cluster"))
    members = members.select("cluster", "set_id", "_blocks", F.col("holder").alias("_holder"))
    texts = _maybe_among(docs.select("doc_id", "text", F.col("doc_id").alias("key")), clusters.select("holder")).where("maybe")
    texts = texts.select("doc_id", "text").join(members, F.col("doc_id").eqNullSafe(F.col("_holder"))).drop("doc_id", "_holder")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), size))
            found = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
            # Rows that repeat an id may hold another text than the one meant.
            meant = np.flatnonzero(found == batch.column("set_id").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(meant)) for c in ("cluster", "set_id", "_blocks")), pa.array([sets[i].tobytes() for i in meant], pa.binary())],
                names=["cluster", "set_id", "blocks", "shingles"],
            )

    dealt = _block_pairs(texts.mapInArrow(shingle, "cluster long, set_id long, blocks int, shingles binary"))

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("set_id").sort_values("set_id")
        pairs = linked(frame["set_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in frame["shingles"]], percent)
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return dealt.select("cluster", "low", "high", "set_id", "shingles").groupBy("cluster", "low", "high").applyInPandas(link, "a long, b long")


def _grouped(docs: DataFrame, size: int, percent: int, rows: int, bands: int) -> DataFrame:
    """doc_id, text_key and ``n_shingles`` of every row of ``docs``, and the first row (doc_id, text_key) of its group, null without words."""
    signed = stored(signatures(docs, size, rows, bands), "signatures")
    clusters = stored(candidate_clusters(signed, percent), "clusters")
    links = connected_components(confirmed_links(docs, clusters, size, percent))
    placed = signed.select("doc_id", "text_key", "n_shingles", "set_id").join(links, F.col("set_id") == F.col("node"), "left")
    placed = placed.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("group"))
    placed = stored(placed, "groups")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    named = placed.where("group is not null").groupBy(F.col("group").alias("_of")).agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("_n"))
    named = stored(named.where("_n > 1"), "group-firsts")
    # Documents of large groups meet the group's first row where they are; only the others are shuffled.
    large = named.where(F.col("_n") > LARGE_GROUP * placed.count()).drop("_n")
    known = placed.join(F.broadcast(large), F.col("group") == F.col("_of"), "left")
    others = known.where("_of is null").drop("_of", "first").join(named.drop("_n"), F.col("group") == F.col("_of"), "left")
    found = known.where("_of is not null").unionByName(others)
    return found.select("doc_id", "text_key", "n_shingles", F.when(F.col("group").isNotNull(), F.coalesce("first", row)).alias("first"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, rows: int = 5, bands: int = 28) -> DataFrame:
    """doc_id, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles share ``percent``
    percent of their union; ``component_id`` is the smallest doc_id a document reaches,
    and ``kept`` marks the document of that id.  ``rows`` and ``bands`` set the signature:
    at the defaults a pair at the limit is overlooked once in 60,000 times, if nothing
    else connects it.  Documents without words are linked with nothing.  Rows that
    repeat a doc_id are documents of their own with one id; a null id is never a
    component's id unless the whole component has none.
    """
    found = _grouped(docs, size, percent, rows, bands)
    least = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return found.select("doc_id", "n_shingles", least.alias("component_id"), F.col("doc_id").eqNullSafe(least).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, rows: int = 5, bands: int = 28) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, linked as in :func:`near_duplicate_groups`.

    The row with the smallest doc_id stays; among texts that share it, the one of smallest
    hash.  Rows of one doc_id with unlike texts are documents of their own.  Rows without
    words all stay.
    """
    found = stored(_grouped(docs, size, percent, rows, bands).where("first is not null"), "grouped")
    first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    # Rows that go, and rows of which equal copies are there; all others stay without a shuffle.
    fates = found.groupBy("doc_id", "text_key").agg(F.every(first).alias("stays"), F.count(F.lit(1)).alias("_n")).where("not stays or _n > 1")
    fates = stored(fates.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "stays"), "fates")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")).withColumn("key", F.xxhash64("row.doc_id", "text_key"))
    keyed = _maybe_among(keyed, fates.select(F.xxhash64("_id", "_key")))
    looked_up = keyed.where("maybe").join(fates, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    once = looked_up.where("stays").withColumn("_id", F.col("row.doc_id")).dropDuplicates(["_id", "text_key"])
    left = keyed.where("not maybe").select("row").unionByName(looked_up.where("stays is null").select("row")).unionByName(once.select("row"))
    return left.select("row.*")
