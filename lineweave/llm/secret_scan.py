"""Finding credentials by known forms and by formats learned from them.

Three patterns find credentials of known form.  The values they find, labelled by
pattern, teach one probabilistic automaton each: a prefix tree of the values whose
states are merged while their futures are statistically alike.  Tokens that no
pattern caught are then scored by the likelihood of each format against that of
ordinary tokens, so a key standing in the text without its usual surroundings is
found too.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.session import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
KINDS = ("assign", "access", "hex", "format")
PLAIN = "plain"

#: Characters that the automata tell apart only by class, each with its class.
CLASSES = {c: group[0] for group in ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ") for c in group}
CLASS_LOG_SIZE = {"0": math.log(10), "a": math.log(6), "g": math.log(20), "A": math.log(6), "G": math.log(20)}
RARE = math.log(1e-4)
#: Characters of an example that an automaton follows; a longer one teaches no end.
FOLLOWED = 200

Span = tuple[int, int, int, str]


def known_spans(text: str) -> list[Span]:
    """(start, kind number, end, value) of the credentials of known form, in text order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, known: list[Span]) -> Iterator[tuple[int, int, str]]:
    """(start, end, token) of long tokens that touch no known span."""
    known, i, reach = [*known, (len(text) + 1, 0, 0, "")], 0, 0
    for m in TOKEN.finditer(text):
        while known[i][0] < m.end():
            reach = max(reach, known[i][2])
            i += 1
        if reach <= m.start():
            yield m.start(), m.end(), m[0]


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from example values."""

    def __init__(self, values: Iterable[str], alpha: float = 0.01):
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]
        for value in values:
            state = 0
            for c in value[:FOLLOWED]:
                c = CLASSES.get(c, c)
                self.uses[state][c] = self.uses[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.uses.append({})
                    self.ends.append(0)
                state = self.next[state][c]
            self.ends[state] += len(value) <= FOLLOWED
        self._spread = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        self._logs = self._log_probabilities()

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(self.uses[state].values())

    def _alike(self, one: int, other: int) -> bool:
        """Whether all futures of two states are compatible by Hoeffding's bound."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            bound = self._spread * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(c, 0) / n - self.uses[b].get(c, 0) / m) > bound:
                    return False
                if c in self.next[a] and c in self.next[b] and self.next[a][c] != a:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, other: int) -> None:
        """Add the counts of the subtree at ``other`` to the states it now follows."""
        pairs = [(into, other)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for c, n in self.uses[b].items():
                self.uses[a][c] = self.uses[a].get(c, 0) + n
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            fringe = [(-self._total(t), s, c) for s in settled for c, t in self.next[s].items() if t not in settled]
            if not fringe:
                return
            _, parent, c = min(fringe)
            state = self.next[parent][c]
            for candidate in settled:
                if self._alike(candidate, state):
                    self.next[parent][c] = candidate
                    self._fold(candidate, state)
                    break
            else:
                settled.append(state)

    def _log_probabilities(self) -> list[dict[str, tuple[float, int]]]:
        logs = []
        for state, uses in enumerate(self.uses):
            total = self._total(state) + 1
            logs.append({c: (math.log(n / total) - CLASS_LOG_SIZE.get(c, 0.0), self.next[state][c]) for c, n in uses.items()})
            logs[-1][""] = (math.log((self.ends[state] + 0.1) / total), state)
        return logs

    def log_likelihood(self, value: str) -> float:
        state, total = 0, 0.0
        for c in value:
            log, state = self._logs[state].get(CLASSES.get(c, c), (RARE, state))
            total += log
        return total + self._logs[state][""][0]


def learn_formats(docs: DataFrame, max_values: int = 1_000) -> dict[str, FormatAutomaton]:
    """One automaton per kind of known credential, and one for ``plain`` tokens.

    Examples come from all documents; of each kind the ``max_values`` distinct ones with
    the least hashes are learned.  Kinds without an example get no automaton.
    """

    def examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = set()
            for text in frame["text"]:
                known = known_spans(text)
                rows.update((KINDS[k], value[: FOLLOWED + 1]) for _, k, _, value in known)
                rows.update((PLAIN, value[: FOLLOWED + 1]) for _, _, value in other_tokens(text, known))
            yield pd.DataFrame(sorted(rows), columns=["kind", "value"])

    rows = docs.where("text is not null").select("text")
    found = stored(rows.mapInPandas(examples, "kind string, value string").distinct(), "credential-examples")
    found = found.withColumn("hash", F.xxhash64("value"))
    # Hashes are spread evenly, so the least ones of a kind lie below a known share of their range.
    near = F.lit(False)
    for kind, n in found.groupBy("kind").count().collect():
        share = (max_values + 6 * max_values**0.5 + 20) / n
        near |= (F.col("kind") == kind) & (F.col("hash") / 2.0**64 + 0.5 <= share)
    least = found.where(near).toPandas().sort_values(["kind", "hash", "value"]).groupby("kind").head(max_values)
    return {kind: FormatAutomaton(values) for kind, values in least.groupby("kind")["value"]}


def all_spans(text: str, formats: dict[str, FormatAutomaton], min_log_odds: float) -> list[Span]:
    """Known spans and those whose format speaks for a credential, in text order.

    Ordinary tokens may be written in capitals, so the plain format is tried in lower
    case too.
    """
    known = known_spans(text)
    plain = formats.get(PLAIN)
    secret = [a for kind, a in formats.items() if kind != PLAIN]
    if not secret or not plain:
        return known
    more = [
        (start, 3, end, token)
        for start, end, token in other_tokens(text, known)
        if max(a.log_likelihood(token) for a in secret) - max(plain.log_likelihood(t) for t in (token, token.lower())) >= min_log_odds
    ]
    return sorted(known + more)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def _masked(text: str, spans: list[Span], mask: str) -> str:
    parts, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, formats: dict[str, FormatAutomaton], min_log_odds: float = 12.0, mask: str = "<secret>") -> DataFrame:
    """``docs`` with the credentials found in each text.

    Adds ``n_assign``, ``n_access``, ``n_hex`` and ``n_format``; ``base_spans`` and
    ``spans``, lists of ``kind:start:end`` in code points, end exclusive, by start and
    then kind; ``base_sha256`` of ``base_spans``; and ``masked``, the text with every
    span replaced by ``mask``.  A null text has no spans and stays null.  Columns of
    these names in ``docs`` are replaced.
    """
    added = {f"n_{k}": "long" for k in KINDS} | {"base_spans": "string", "spans": "string", "base_sha256": "string", "masked": "string"}
    docs = docs.drop(*added)

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = all_spans(text, formats, min_log_odds) if text else []
            base = _joined([s for s in found if s[1] < 3])
            kinds = [s[1] for s in found]
            rows.append((*(kinds.count(k) for k in range(4)), base, _joined(found), hashlib.sha256(base.encode()).hexdigest(), _masked(text, found, mask) if found else None))
        return pd.DataFrame(rows, columns=list(added))

    found = F.pandas_udf(scan, ", ".join(f"{c} {t}" for c, t in added.items()))
    # Texts without a credential, nearly all, do not come back from Python.
    results = [F.coalesce("_found.masked", "text").alias(c) if c == "masked" else F.col(f"_found.{c}") for c in added]
    return docs.withColumn("_found", found("text")).select(*docs.columns, *results)
