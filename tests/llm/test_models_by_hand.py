"""Verdicts, scores and samples of the corpus operators recomputed by plain loops.

All texts and credentials here are made up for the tests.
"""

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineweave.llm import  secret_scan, source_mixing


def test_known_credentials_match_a_plain_scan(spark):
    draw, pieces = random.Random(9), ['password = "', "API_KEY:", "apikey=", "token'  : '", "secret", "AKIA", "AKIAKIA", " ", "\n", "é", "=", "a1b2c3" * 4, "0" * 23, "f" * 30, "Zz9/+._-", "QWERTY12345678901234", "x"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 14))) for _ in range(300)] + [None, ""]
    rows = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {}).collect()
    for row in rows:
        text, spans = texts[row.doc_id] or "", []
        for m in re.finditer(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
            spans += [(m.start(), 0, m.end())] if len(m[1]) >= 6 else []
        at = 0
        for inside, run in itertools.groupby(text, lambda c: c in "0123456789abcdef"):
            size = len(list(run))
            spans += [(at, 2, at + size)] if inside and size >= 24 else []
            at += size
        at = text.find("AKIA")
        while at >= 0:
            end = at + 4
            while end < len(text) and re.match("[A-Z0-9]", text[end]):
                end += 1
            spans += [(at, 1, end)] if end - at >= 20 else []
            at = text.find("AKIA", end if end > at + 4 else at + 1)
        spans.sort()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        written = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)
        assert row.spans == written and row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()


def test_mix_takes_each_boundary_once(spark):
    """Targets by filling up step by step; copies by walking along each source."""
    draw = random.Random(10)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "b", "b", "b", "b", "c", "d", None])) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [F.floor(8 * F.log2(F.lit(1) + source_mixing.word_count(F.col("text")))), F.pmod(F.xxhash64("doc_id", F.lit(0)), F.lit(source_mixing.SALTS)), source_mixing.word_count(F.col("text")), F.col("doc_id")]
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(0)), F.lit(source_mixing.OFFSET_STEPS)) / source_mixing.OFFSET_STEPS
    placed = table.select("source", offset.alias("offset"), F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)]).alias("at")).collect()
    found = {r.doc_id: r for r in source_mixing.copies_to_take(table).collect()}

    names = [*sorted({s for _, _, s in rows if s}), None]
    sizes = {s: sum(len(t.split()) for _, t, o in rows if o == s) for s in names}
    weights = dict(zip(names, itertools.cycle((5, 2, 1))))
    targets, left, open_names = {}, sum(sizes.values()), set(names)
    while open_names:
        level = left / sum(weights[s] for s in open_names)
        full = {s for s in open_names if level * weights[s] > 3 * sizes[s]}
        for s in full or open_names:
            targets[s] = 3 * sizes[s] if full else level * weights[s]
            left -= targets[s]
        open_names -= full or open_names
    for source in names:
        total = None
        for row in sorted((r for r in placed if r.source == source), key=lambda r: tuple(r["at"])):
            total = row.offset if total is None else total
            before, total = math.floor(total + 1e-9), total + targets[source] / sizes[source]
            taken = found[row["at"].o3]
            assert taken.target == pytest.approx(targets[source]) and taken.copies == math.floor(total + 1e-9) - before
