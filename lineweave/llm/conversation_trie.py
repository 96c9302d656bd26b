"""A trie of conversations: what conversations with a common beginning share.

A node stands for a sequence of turns with which at least one conversation begins.
Training or serving on conversations one by one repeats the work on shared beginnings;
``saved_tokens`` tells how many words are worked on once instead of once a conversation.

1. Turns become pairs of 64-bit hashes of role and text, and each conversation one row
   of such ids.
2. Rows are sorted over shards by range, ids first and conversation last, so every node
   is one run of neighbouring rows, and even equal conversations can be cut apart.
3. In a shard the ids lie in padded matrices.  ``np.lexsort`` orders the rows, and masks
   of changed columns, accumulated by OR along each row, mark where nodes start.
   ``reduceat`` then sums up the nodes of all depths at once.
4. Each shard also sees its neighbours' nearest rows, so it knows which nodes run on
   beyond its ends.  Only those, at most a path at either end, are put together again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave.llm.source_mixing import word_count
from lineweave.session import stored

#: Turns that a shard holds, about.
SHARD_TURNS = 300_000
#: Columns of the padded matrices; longer conversations take several.
WIDTH = 8

MEASURES = "n_convs long, n_children long, n_leaves long, saved_tokens long"
PARTS = f"conv_id long, depth long, parent_conv_id long, {MEASURES}, ends_sha256 string, node binary, parent binary, shard int, ends binary"
WHOLE = f"conv_id long, depth long, {MEASURES}, ends_sha256 string, node binary, parent binary"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id, ``turns`` (two hashes for each turn, in order) and ``words`` of each turn.

    Turns stand in order of ``turn``, null first; equal ones by role, then by hash.  A null
    role or text is an empty one.  Rows that repeat stay turns of their own; rows without
    a conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").isNotNull().alias("numbered"),
            F.coalesce("turn", F.lit(0)).alias("turn"),
            role.alias("role"),
            F.xxhash64(role, text).alias("high"),
            F.xxhash64(F.lit(1), text, role).alias("low"),
            word_count(text).cast("int").alias("words"),
        ).alias("entry"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return ordered.select(
        "conv_id",
        F.flatten(F.transform("entries", lambda x: F.array(x["high"], x["low"]))).alias("turns"),
        F.transform("entries", lambda x: x["words"]).alias("words"),
    )


def with_shared_openings(sequences: DataFrame, base: Column, turns: Column, most: int) -> DataFrame:
    """``sequences`` whose first ``turns`` turns, ``most`` at most, are replaced by those of conversation ``base``.

    A base that is not there gives no turns, a shorter one all it has.
    """
    wanted = sequences.withColumn("_base", base).withColumn("_n", turns.cast("int"))
    bases = wanted.where("_base = conv_id")
    openings = bases.select(F.col("conv_id").alias("_of"), F.slice("turns", 1, 2 * most).alias("_turns"), F.slice("words", 1, most).alias("_words"))
    found = wanted.join(openings, F.col("_base") == F.col("_of"), "left")

    def joined(own: str, first: str, size: int) -> Column:
        count = F.col("_n") * size
        rest = F.slice(own, count + 1, F.size(own))
        return F.concat(F.slice(F.coalesce(first, F.array()), F.lit(1), count), rest)

    return found.select("conv_id", joined("turns", "_turns", 2).alias("turns"), joined("words", "_words", 1).alias("words"))


def _padded(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
    """Turn ids of ``rows`` from ``depth`` on, one column a turn, -1 beyond a row's end."""
    columns = depth + np.arange(WIDTH)
    inside = columns < sizes[rows, None]
    return np.where(inside, codes[np.where(inside, starts[rows, None] + columns, 0)], -1)


def _row_order(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows in order of their turns, a row before those that continue it, equal ones by id.

    The last columns are sorted first; the order found there breaks ties further left.
    """
    n = len(ids)
    rank = np.empty(n, np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(n)
    for depth in range(0, sizes.max(initial=0), WIDTH)[::-1]:
        rows = np.flatnonzero(sizes > depth)
        order = np.lexsort([rank[rows], *_padded(codes, starts, sizes, rows, depth).T[::-1]])
        rank[rows[order]] = n + np.arange(len(rows))
    return np.argsort(rank)


def _shared_turns(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each row has in common with the row before it; -1 for the first."""
    shared = np.zeros(len(sizes), np.int64)
    shared[:1] = -1
    equal, depth = np.arange(1, len(sizes)), 0
    while len(equal):
        equal = equal[np.minimum(sizes[equal], sizes[equal - 1]) > depth]
        here, before = (_padded(codes, starts, sizes, rows, depth) for rows in (equal, equal - 1))
        changed = np.logical_or.accumulate((here != before) | (here < 0), axis=1)
        shared[equal] += WIDTH - changed.sum(axis=1)
        equal, depth = equal[~changed[:, -1]], depth + WIDTH
    return shared


def _path_names(turns: np.ndarray, depth: int) -> Iterator[bytes]:
    """Names of the nodes on a row's path from the root to ``depth``."""
    digest = hashlib.sha256()
    yield digest.digest()
    for i in range(depth):
        digest.update(turns[2 * i : 2 * i + 2].tobytes())
        yield digest.copy().digest()


def shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard, or their parts where they run on into another shard.

    ``side`` is 0 for the shard's own rows, -1 and 1 for the nearest rows of the shards
    before and after it.
    """
    rows = rows.combine_chunks()
    turns, words = (rows.column(c).combine_chunks() for c in ("turns", "words"))
    pairs, n_words = (np.asarray(c.flatten()) for c in (turns, words))
    ids, side = (rows.column(c).to_numpy() for c in ("conv_id", "side"))
    sizes = np.asarray(words.value_lengths()).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]

    high, low = pairs[0::2], pairs[1::2]
    by_turn = np.lexsort([low, high])
    new = np.ones(len(high), bool)
    new[1:] = (high[by_turn][1:] != high[by_turn][:-1]) | (low[by_turn][1:] != low[by_turn][:-1])
    codes = np.empty(len(high), np.int64)
    codes[by_turn] = np.cumsum(new) - 1

    order = _row_order(codes, starts, sizes, ids)
    starts, sizes, ids, own = starts[order], sizes[order], ids[order], side[order] == 0
    shared = _shared_turns(codes, starts, sizes)
    ahead = np.append(shared[1:], -1)
    starts, sizes, ids, shared, ahead = (x[own] for x in (starts, sizes, ids, shared, ahead))
    n = len(ids)

    # One cell for each row and depth from 0 to its length; row by row, and ordered by depth.
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    row = np.repeat(np.arange(n), sizes + 1)
    depth = np.arange(first[-1]) - first[row]
    by_depth = np.argsort(depth, kind="stable")
    opens = (depth > shared[row])[by_depth]
    opens[1:] |= np.diff(depth[by_depth]) != 0
    opens[0] = True
    heads = np.flatnonzero(opens)
    group = np.empty(len(row), np.int64)
    group[by_depth] = np.cumsum(opens) - 1

    total = lambda cells: np.add.reduceat(cells[by_depth].astype(np.int64), heads)
    sums = np.concatenate([[0], np.cumsum(n_words, dtype=np.int64)])
    until, since = starts[row] + shared[row], starts[row] + np.maximum(depth, 1) - 1
    saved = np.where(until > since, sums[np.maximum(until, since)] - sums[since], 0)
    smallest = np.minimum.reduceat(ids[row][by_depth], heads)
    level = depth[by_depth][heads]
    above = np.where(level > 0, group[by_depth[heads] - 1], -1)

    names: dict[int, bytes] = {}
    for r, depths in ((0, shared[0]), (n - 1, ahead[-1])):
        if depths >= 0:
            names.update((group[first[r] + d], name) for d, name in enumerate(_path_names(pairs[2 * starts[r] :], depths)))

    ends, digests = {}, np.full(len(heads), hashlib.sha256().hexdigest(), dtype=object)
    last = group[first[1:] - 1]
    bounds = np.flatnonzero(np.diff(last, prepend=-1, append=-1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        text = ",".join(map(str, ids[a:b].tolist())).encode()
        ends[last[a]] = text
        digests[last[a]] = hashlib.sha256(text).hexdigest()
    for g in names:
        digests[g] = None

    parents = [names.get(g) for g in above.tolist()]
    known = np.array([p is None for p in parents]) & (above >= 0)
    return pa.table(
        {
            "conv_id": smallest,
            "depth": level,
            "parent_conv_id": pa.array(smallest[above], mask=~known),
            "n_convs": np.diff(np.append(heads, len(row))),
            "n_children": total((shared[row] <= depth) & (depth < sizes[row])),
            "n_leaves": total((ahead < sizes)[row]),
            "saved_tokens": total(saved),
            "ends_sha256": pa.array(digests, pa.string()),
            "node": pa.array([names.get(g) for g in range(len(heads))], pa.binary()),
            "parent": pa.array(parents, pa.binary()),
            "shard": pa.array(np.full(len(heads), rows.column("shard")[0].as_py()), pa.int32()),
            "ends": pa.array([ends.get(g, b"") if g in names else None for g in range(len(heads))], pa.binary()),
        }
    )


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its parts, which follow each other in order of shards.

    The ids of conversations that end in a node are hashed as they pass, never gathered.
    """
    fields = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    names = ["conv_id", "depth", *fields, "ends_sha256", "node", "parent"]
    node, digest, empty = None, None, True

    def finished() -> pa.RecordBatch:
        values = {**node, "ends_sha256": digest.hexdigest()}
        binary = {"node": pa.binary(), "parent": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([values[c]], binary.get(c)) for c in names], names=names)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    yield finished()
                node, digest, empty = part, hashlib.sha256(), True
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for field in fields:
                    node[field] += part[field]
            if part["ends"]:
                digest.update(part["ends"] if empty else b"," + part["ends"])
                empty = False
    if node is not None:
        yield finished()


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``sequences`` (conv_id, ``turns``, ``words``).

    ``conv_id`` is the smallest conversation that begins with the node's turns and ``depth``
    their number; ``parent_conv_id`` belongs to the node one turn shorter, null for the
    root.  ``n_convs`` counts conversations, ``n_children`` nodes one turn longer,
    ``n_leaves`` nodes without children at or below the node.  ``saved_tokens`` sums, over
    the node and all below it, the words of the last turn for every conversation but one.
    ``ends_sha256`` is the hash of the comma-joined ids of the conversations that end here.

    Conversations without turns end in the root.  No conversations give no nodes.  A task
    holds whole conversations, at 20 bytes a turn.
    """
    rows = stored(sequences, "turn-sequences")
    turns = rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    ranged = stored(rows.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id()), "turn-shards")

    row = F.struct("turns", "conv_id", "words")
    borders = ranged.groupBy("shard").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    along = Window.orderBy("shard")  # one row a shard
    near = borders.select("shard", F.lag("high").over(along).alias("before"), F.lead("low").over(along).alias("after"))
    guests = near.select("shard", F.explode(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("row")), F.struct(F.lit(1).alias("side"), F.col("after").alias("row")))).alias("guest"))
    guests = guests.where("guest.row is not null").select("guest.row.conv_id", "guest.row.turns", "guest.row.words", "shard", "guest.side")
    members = ranged.withColumn("side", F.lit(0)).unionByName(guests)
    parts = stored(members.groupBy("shard").applyInArrow(shard_nodes, PARTS), "trie-parts")

    cut = parts.where("node is not null").select("conv_id", "depth", *(m.split()[0] for m in MEASURES.split(", ")), "node", "parent", "shard", "ends")
    whole = stored(cut.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(_put_together, WHOLE), "cut-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = parts.where("node is null")
    parents = whole.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    below = inner.where("parent is not null").drop("parent_conv_id", "node", "shard", "ends").unionByName(whole.where("parent is not null").drop("node"))
    found = below.join(parents, F.col("parent") == F.col("_node")).withColumn("parent_conv_id", F.col("_conv_id"))
    root = whole.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return inner.where("parent is null").select(columns).unionByName(found.select(columns)).unionByName(root.select(columns))
