"""Language identification by words first, character n-grams second.

The model holds the frequency of words in each language.  A word it knows adds the
logarithm of these frequencies to the languages' scores.  A word it does not know is
cut into character n-grams, the longest first; the first length of which the model
knows any n-gram decides, and shorter ones are tried only if none is known.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineweave.llm.work import sampled, text_slices
from lineweave.session import stored

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 4


def letter_runs(text: str) -> list[str]:
    """The runs of letters of ``text``; signs such as a half or a two in a circle are none."""
    found = LETTERS.findall(text)
    if not found or "".join(found).isalpha():
        return found
    return ["".join(run) for letters, run in groupby(text, str.isalpha) if letters]


@dataclass
class LanguageModel:
    """Log frequencies by language: a row of ``logs`` for each known word and n-gram.

    ``rows[0]`` maps words to rows, ``rows[n]`` character n-grams of length n.
    """

    languages: list[str]
    rows: list[dict[str, int]]
    logs: np.ndarray

    def unseen(self, words: list[str]) -> np.ndarray:
        """Scores of words that are not known, from the longest n-grams that are."""
        scores = np.zeros((len(words), len(self.languages)))
        left = np.arange(len(words))
        for n in range(LONGEST_GRAM, 0, -1):
            known = self.rows[n].get
            marked = [f"<{words[i]}>" for i in left]
            found = np.array([known(m[i : i + n], -1) for m in marked for i in range(len(m) - n + 1)], dtype=np.int64)
            owner = np.repeat(left, [max(0, len(m) - n + 1) for m in marked])[found >= 0]
            found = found[found >= 0]
            hits = np.bincount(owner, minlength=len(words))
            for k in range(len(self.languages)):
                scores[:, k] += np.bincount(owner, self.logs[found, k], len(words)) / np.maximum(hits, 1)
            left = left[hits[left] == 0]
            if not len(left):
                break
        return scores

    def posteriors(self, texts: list[str]) -> np.ndarray:
        """Probability of each language (columns) for each text; zeros for texts without letters."""
        found = [letter_runs(t.lower()) for t in texts]
        known = self.rows[0].get
        rows = [known(w, -1) for words in found for w in words]
        table = self.logs
        if -1 in rows:
            flat = [w for words in found for w in words]
            fresh: dict[str, int] = {}
            rows = [fresh.setdefault(w, len(table) + len(fresh)) if r < 0 else r for w, r in zip(flat, rows, strict=True)]
            table = np.vstack([table, self.unseen(list(fresh))])
        lengths = np.array([len(words) for words in found])
        sums = np.zeros((len(texts), len(self.languages)))
        if rows:
            some = lengths > 0
            starts = (np.cumsum(lengths) - lengths)[some]
            sums[some] = np.add.reduceat(table[rows], starts, axis=0)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        return np.where(lengths[:, None] > 0, odds / odds.sum(axis=1, keepdims=True), 0.0)


def fit_language_model(labelled: DataFrame, max_docs: int = 6_000, max_words: int = 50_000, max_grams: int = 20_000) -> LanguageModel:
    """A model from the ``text`` and ``lang`` of about ``max_docs`` rows of ``labelled``.

    Rows without lang or text teach nothing.  Rare languages are drawn in full.  Per language the ``max_words`` most
    frequent words seen twice or more are kept, and per language and length the
    ``max_grams`` most frequent n-grams, so the model's size does not follow the
    corpus.
    """
    rows = sampled(labelled.where("lang is not null and text is not null"), "doc_id", max_docs, by="lang")
    words = rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("entry"))
    words = stored(words.groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n")), "language-words")
    marked = F.concat(F.lit("<"), F.col("entry"), F.lit(">"))
    grams = words.select("lang", "n", marked.alias("m"), F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("k"))
    grams = grams.where(F.length("m") >= F.col("k")).select(
        "lang", "n", "k", F.explode(F.transform(F.sequence(F.lit(1), F.length("m") - F.col("k") + 1), lambda i: F.substring(F.col("m"), i, F.col("k")))).alias("g")
    )
    grams = grams.groupBy("lang", "k", F.col("g").alias("entry")).agg(F.sum("n").alias("n"))
    counts = words.where("n > 1").select("lang", F.lit(0).alias("k"), "entry", "n").unionByName(grams)
    first = Window.partitionBy("lang", "k").orderBy(F.desc("n"), "entry")
    limit = F.when(F.col("k") == 0, max_words).otherwise(max_grams)
    table = counts.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= limit).drop("_place").toPandas()

    languages = sorted(table["lang"].unique())
    rows, logs, size = [], [], 0
    for k in range(LONGEST_GRAM + 1):
        own = table[table["k"] == k]
        codes, entries = pd.factorize(own["entry"])
        seen = np.zeros((len(entries), len(languages)))
        seen[codes, pd.Categorical(own["lang"], categories=languages).codes] = own["n"]
        rows.append({e: size + i for i, e in enumerate(entries)})
        logs.append(np.log((seen + 0.1) / (seen.sum(axis=0) + 0.1 * max(1, len(entries)))))
        size += len(entries)
    return LanguageModel(languages, rows, np.vstack(logs))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``.

    Only ``text`` is looked at.  A text that is null or has no letter gets ``und`` and
    score 0, as does every text if the model has learned no language.  Ties go to the
    language first in alphabetical order.  Columns of these names in ``docs`` are
    replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
        for a, b in text_slices(texts) if model.languages else ():
            p = model.posteriors(texts[a:b])
            score[a:b] = p.max(axis=1)
            best[a:b] = np.where(score[a:b] > 0, p.argmax(axis=1), len(model.languages))
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    # Were it deterministic, a filter on the result would make Spark predict every text twice.
    predicted = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    return docs.withColumn("_found", predicted("text")).select(*docs.columns, "_found.lang_pred", "_found.score")
