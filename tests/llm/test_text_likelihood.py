"""Text probabilities against brute-force versions.  All texts are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineweave.llm import text_likelihood

DEPTH = text_likelihood.DEPTH


def brute_force(texts: list[str], learned: list[bool]) -> list[float]:
    """Log10 probability of each text from trees kept as dictionaries, one bit after another."""
    seen = collections.defaultdict(lambda: [0, 0])

    def steps(text):
        data = [255] * DEPTH + list(re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()) + [255]
        for i in range(DEPTH, len(data)):
            start = 1
            for k in range(7, -1, -1):
                bit = data[i] >> k & 1
                yield [(start, tuple(data[i - d : i])[::-1]) for d in range(DEPTH + 1)], bit
                start = 2 * start + bit

    for text, use in zip(texts, learned, strict=True):
        if use:
            for path, bit in steps(text):
                for node in path:
                    seen[node][bit] += 1
    below, weight = collections.defaultdict(float), {}
    for node in sorted(seen, key=lambda x: -len(x[1])):
        zeros, ones = seen[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
        tree = own if len(node[1]) == DEPTH else np.logaddexp(own, below[node]) - math.log(2)
        weight[node] = 1.0 if len(node[1]) == DEPTH else math.exp(own - math.log(2) - tree)
        if node[1]:
            below[node[0], node[1][:-1]] += tree
    scores = []
    for text in texts:
        total = 0.0
        for path, bit in steps(text):
            chance = None
            for node in reversed(path):
                zeros, ones = seen.get(node, (0, 0))
                own = (ones + 0.5) / (zeros + ones + 1)
                part = weight.get(node, 1.0 if len(node[1]) == DEPTH else 0.5)
                chance = own if chance is None else part * own + (1 - part) * chance
            total += math.log10(chance if bit else 1 - chance)
        scores.append(total)
    return scores


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [" ".join("".join(draw.choices(["ka", "lo", "Mi", "é"], k=draw.randint(1, 3))) for _ in range(draw.randint(1, 40))) for _ in range(30)]
    return [*made, made[0], None, "", " \t", "🙂 北京", "x" * 700, "never seen QZ"]


@pytest.mark.parametrize("common", [1_000_000, 30, 0])
def test_scores_match_brute_force(spark, texts, monkeypatch, common):
    """However many keys the tasks hold and however texts are cut, with repeated ids and clashing columns."""
    found = text_likelihood.common_rows
    monkeypatch.setattr(text_likelihood, "common_rows", lambda table, by: found(table, by, common))
    monkeypatch.setattr(text_likelihood, "CHUNK", 150)
    monkeypatch.setattr(text_likelihood, "PART", 5)
    learned = [i % 3 != 1 for i in range(len(texts) - 1)] + [False]
    rows = [(i // 2, t, use, 5, "x") for i, (t, use) in enumerate(zip(texts, learned, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, use boolean, row int, words string").repartition(3)
    scored = text_likelihood.score_texts(docs, F.col("use")).collect()

    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = collections.Counter(w for ws, use in zip(tokens, learned, strict=True) if use for w in ws)
    total = sum(counts.values())
    expected = []
    for (doc_id, *_), ws, use, score in zip(rows, tokens, learned, brute_force(texts, learned), strict=True):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        expected.append((doc_id, use, len(ws), sum(counts[w] > 0 for w in ws), total, base, score))
    order = lambda r: (r[0], r[2], r[5], r[6])
    actual = [(r.doc_id, r.learned, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in scored]
    for mine, theirs in zip(sorted(actual, key=order), sorted(expected, key=order), strict=True):
        assert mine[:5] == theirs[:5]
        assert mine[5:] == pytest.approx(theirs[5:], rel=1e-6)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in text_likelihood.score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert scores == pytest.approx({1: 3 * 8 * math.log10(0.5), 2: 8 * math.log10(0.5)})
    assert text_likelihood.score_texts(docs.limit(0), F.lit(True)).count() == 0
