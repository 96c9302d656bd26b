"""Cheap profiles for planning: distinct keys, join size, hot keys, quantiles, audit samples.

All are single aggregate passes with bounded state per task (HyperLogLog++,
per-key counts combined map-side, quantile sketches) or per-line decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of HyperLogLog++ (5 deviations fit in 5%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, export: str, fields: list[str]) -> DataFrame:
    """Estimated distinct non-null values per field, one row per (export, field)."""
    agg = df.agg(*[F.approx_count_distinct(F.col(c), DISTINCT_RSD).alias(c) for c in fields])
    stacked = agg.select(F.explode(F.array(*[F.struct(F.lit(c.split("_", 1)[1]).alias("field"), F.col(c).cast("double").alias("n_distinct")) for c in fields])).alias("s"))
    return stacked.select(F.lit(export).alias("export"), "s.field", "s.n_distinct")


def join_size(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Output rows of an inner equi-join, from per-key counts of both sides.

    Each side is reduced to (key, count) with map-side combining, so hot keys
    are counted exactly and the join itself never runs.
    """
    l = left.where(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias("k")).agg(F.count(F.lit(1)).alias("nl"))
    r = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("k")).agg(F.count(F.lit(1)).alias("nr"))
    return l.join(r, "k").agg(F.coalesce(F.sum(F.col("nl") * F.col("nr")), F.lit(0)).cast("double").alias("est_pairs"))


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a non-null key, with their share.

    The total is one number computed first; per-key counts are combined map-side.
    """
    rows = df.where(F.col(key).isNotNull())
    total = rows.count()
    if total == 0:
        return rows.select(F.col(key).alias("pessoa_id"), F.lit(None).cast("double").alias("share")).limit(0)
    counts = rows.groupBy(F.col(key).alias("pessoa_id")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select("pessoa_id", (F.col("n") / F.lit(float(total))).alias("share"))


def value_quantiles(df: DataFrame, column: str, qs: list[float], label: str | None = None) -> DataFrame:
    """Approximate quantiles of a numeric column (nulls excluded), one row per q."""
    agg = df.agg(F.percentile_approx(F.col(column).cast("double"), qs, QUANTILE_ACCURACY).alias("v"))
    rows = agg.select(F.posexplode("v").alias("i", "value"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return rows.select(F.lit(label or column).alias("column"), F.element_at(qarr, F.col("i") + 1).alias("q"), "value")


def audit_sample(lines: DataFrame, export: str, rate: float = 0.001, seed: int = 20250101) -> DataFrame:
    """Repeatable Bernoulli sample of lines: membership from (export, line_id, seed) only."""
    h = F.xxhash64(F.lit(export), F.col("line_id"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    return lines.where(u < F.lit(rate)).select(F.lit(export).alias("export"), "line_id", "line")
