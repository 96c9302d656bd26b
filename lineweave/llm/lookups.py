"""Counting keys over a corpus, and looking them up again for every text.

A corpus has more words, n-grams or token pairs than a task can hold, but a few make up
nearly all occurrences.  Tasks hold the :data:`COMMON` most frequent keys; occurrences of
the others travel to the table that holds them all, by an ordinary join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that every task holds, at most.
COMMON = 1_000_000
#: Distinct keys that a counting task gathers before it passes them on.
GATHERED = 2_000_000


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, with the sums of their rows of ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1) != 0) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def gathered(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``parts`` of (keys, rows of counts) merged into few large ones, each key once in a part."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= GATHERED:
            held = [summed(*(np.concatenate(x) for x in zip(*held, strict=True)))]
            size = len(held[0][0])
            if size >= GATHERED // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield summed(*(np.concatenate(x) for x in zip(*held, strict=True)))


def common_rows(table: DataFrame, by: str, most: int = COMMON) -> pd.DataFrame:
    """The rows of ``table`` of greatest ``by``, at most ``most``, sorted by ``key``.

    The least value that is still taken is found from the number of rows in steps of
    a sixteenth of a doubling; rows at or below zero are never taken.
    """
    step = F.floor(F.log2(by) * 16)
    steps = table.where(F.col(by) > 0).groupBy(step.alias("step")).count().collect()  # one row a step, about 1,000 at most
    least, taken = None, 0
    for row in sorted(steps, key=lambda r: -r["step"]):
        taken += row["count"]
        if taken > most:
            break
        least = row["step"]
    found = table.where(F.col(by) > 0).where(step >= least) if least is not None else table.limit(0)
    return found.toArrow().to_pandas().sort_values("key", ignore_index=True)


def leftovers(rows: np.ndarray, keys: np.ndarray, n_rows: int) -> tuple[pa.Array, pa.Array]:
    """For each of ``n_rows`` rows the distinct keys it holds, and how often."""
    order = np.lexsort([keys, rows])
    rows, keys = rows[order], keys[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
    heads = np.flatnonzero(new)
    offsets = pa.array(np.searchsorted(rows[heads], np.arange(n_rows + 1)), pa.int32())
    times = np.diff(np.append(heads, len(rows)))
    return pa.ListArray.from_arrays(offsets, pa.array(keys[heads], pa.int64())), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))


def exploded(scored: DataFrame, keys: str, times: str) -> DataFrame:
    """``row``, ``key`` and ``times`` of all leftover keys."""
    return scored.select("row", F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(times).alias("times"))).alias("left")).select("row", "left.key", "left.times")
