"""A quality classifier: regularised quadratic discriminant over text statistics.

Each class of labelled documents is described by the mean and covariance of its
transformed text measures, the covariance shrunk towards its own diagonal and the
pooled one.  A document's score follows from the difference of its Mahalanobis
distances to the classes, computed from Cholesky factors kept with the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineweave.llm.quality_rules import text_measures
from lineweave.session import stored


def features() -> dict[str, Column]:
    """Transformed measures, each of a spread near one."""
    share = lambda name: F.sqrt(F.col(name)) * 4
    return {
        "length": F.log1p("n_words") / 2,
        "word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))) * 4,
        **{name: share(name) for name in ("symbol_share", "upper_share", "mark_share", "dup_line_share", "repeat_word_share")},
    }


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and log prior less half the log determinant."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        densities = [o - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, o in zip(self.means, self.whiten, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -700, 700)))


def fit_discriminant(labelled: DataFrame, shrink: float = 0.1, pool: float = 0.05, floor: float = 0.02) -> Discriminant | None:
    """A model from rows with ``label`` 0 or 1 and the columns of :func:`features`.

    Only sums and sums of products leave the cluster, over all labelled rows.
    ``shrink`` pulls covariances towards their diagonal, ``pool`` towards the
    covariance of both classes, and ``floor`` is added to variances.  Without rows of
    both classes there is no model.
    """
    names = list(features())
    k = len(names)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(c) for c in names]).alias("s"),
        F.array(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).alias("p"),
    )
    rows = {r["label"]: r for r in sums.where("label in (0, 1)").collect()}
    if len(rows) < 2:
        return None
    counts = np.array([rows[c]["n"] for c in (0, 1)], dtype=float)
    means = np.array([rows[c]["s"] for c in (0, 1)]) / counts[:, None]
    spread = np.zeros((2, k, k))
    for c in (0, 1):
        for (i, j), p in zip(pairs, rows[c]["p"], strict=True):
            spread[c, i, j] = spread[c, j, i] = p / counts[c] - means[c, i] * means[c, j]
    both = np.tensordot(counts / counts.sum(), spread, axes=1)
    whiten, offsets = [], []
    for c in (0, 1):
        own = (1 - pool) * spread[c] + pool * both
        own = (1 - shrink) * own + shrink * np.diag(np.diag(own)) + floor * np.eye(k)
        factor = np.linalg.cholesky(own)
        whiten.append(np.linalg.inv(factor))
        offsets.append(np.log(counts[c] / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(offsets))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, cut: float = 0.7) -> DataFrame:
    """doc_id, ``score`` (0 to 1) and ``predicted`` (1 from ``cut`` on) for every row of ``docs``.

    ``labels`` has doc_id and ``quality``; documents whose labels are null or disagree
    teach nothing, nor do rows of ``docs`` for which ``learn`` is not true.  Only the
    text decides a score: null and empty texts have zero measures and are scored like
    any other.  Without labels of both classes every score is 0.5.  Further columns of
    either table are ignored.
    """
    used = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    measured = stored(text_measures(docs.select("doc_id", "text", used.alias("learn")), ["doc_id", "learn"]).select("doc_id", "learn", *[c.alias(n) for n, c in features().items()]), "quality-features")
    agreed = labels.where("quality is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").alias("label"), F.max("quality").alias("_most")).where("label = _most")
    model = fit_discriminant(measured.where("learn").join(agreed, F.col("doc_id") == F.col("_id")))
    names = list(features())

    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows))) if len(rows) else pd.Series(dtype=float)

    value = F.pandas_udf(score, "double")(F.array(*names)) if model else F.lit(0.5)
    return measured.select("doc_id", value.alias("score")).withColumn("predicted", (F.col("score") >= cut).cast("int"))
