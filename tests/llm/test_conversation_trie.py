"""The conversation trie against a brute-force version.

All conversations here are made up for the tests.
"""

import collections
import hashlib
import random
import re

import pytest

from lineweave.llm import conversation_trie, jobs

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The nodes of a trie, each built from the list of its members."""
    members = collections.defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    for path in members:
        children[path[:-1]] += len(path) > 0
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(convs) - 1) * words
    found = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        found.add((convs[0], len(path), parent, len(convs), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def ordered(rows) -> dict[int, list[tuple[str, str]]]:
    turns = collections.defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}


def nodes(frame) -> list[tuple]:
    return [tuple(r) for r in frame.select(COLUMNS).collect()]


@pytest.fixture(scope="module")
def rows():
    """Shared beginnings, equal conversations, one long one, null and repeated rows."""
    draw, rows = random.Random(4), []
    for conv_id in range(400):
        size = draw.choice([0, 1, 2, 3, 5, 9, 17])
        for turn in range(size):
            rows.append((conv_id, turn, ["user", "assistant"][turn % 2], f"say {'it ' * draw.randint(1, 2)}" if turn < 12 else f"{draw.random()}", "clash", 1))
    rows += [(conv_id, turn, "user", "the same\ttwo  words", None, None) for conv_id in range(1000, 1300) for turn in range(3)]
    rows += [(c, turn, "user", f"line {turn}", None, None) for c in (2000, 2001) for turn in range(60 + c % 2)]
    rows += [(3000, None, None, None, None, None), (3000, 1, "user", "x", None, None), (3000, 1, "user", "x", None, None), (None, 0, "user", "nobody's", None, None)]
    return rows


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_trie_matches_brute_force(spark, rows, partitions):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, shard int").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = nodes(conversation_trie.prefix_trie(conversation_trie.turn_sequences(table)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = brute_force(ordered(rows))
    assert len(found) == len(expected) and set(found) == expected


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert nodes(conversation_trie.prefix_trie(conversation_trie.turn_sequences(table))) == []


def test_borrowed_openings_match_brute_force(spark, sf001):
    """The job over a whole table, conversations rebuilt here by the same rule."""
    import zlib

    own = ordered(tuple(r) for r in spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect())
    rebuilt = {}
    for conv_id, turns in own.items():
        n = zlib.crc32(str(conv_id).encode()) % 4
        rebuilt[conv_id] = own.get(conv_id - conv_id % 20, [])[:n] + turns[n:]
    found = nodes(jobs.build_conversation_trie(spark, sf001))
    expected = brute_force(rebuilt)
    assert len(found) == len(expected) and set(found) == expected
