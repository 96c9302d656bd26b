"""Samples of rows and slices of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(df: DataFrame, key: str, rows: int, by: str) -> DataFrame:
    """About ``rows`` rows of ``df``, all of them if it has no more.

    Every value of ``by`` gets an equal part, and what rare values leave of theirs goes to
    the others.  Rows are chosen by a hash of ``key``, so reruns choose alike.  Models are fitted
    on such samples; what they score is never sampled.
    """
    counts = sorted(df.groupBy(by).count().collect(), key=lambda r: r["count"])
    if sum(r["count"] for r in counts) <= rows:
        return df
    steps, left, limits = 1 << 30, rows, []
    for i, (value, n) in enumerate(counts):
        part = min(n, left / (len(counts) - i))
        left -= part
        limits += [F.lit(value), F.lit(int(steps * part / n))]
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(steps)) < F.create_map(*limits)[F.col(by)])


def text_slices(texts, most: int = 500_000):
    """Index ranges of ``texts`` holding about ``most`` characters each, at least one text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
