"""Fold the top-level JSON objects of one irregular text line.

Only a small share of export lines are not exactly one JSON object (blank lines,
truncated text, two objects on one line, an array of objects, junk after an
object).  Only their text is handed here, in Arrow batches, by
:func:`lineweave.functions.json_lines.parse_lines`; every regular line is parsed
in the JVM and crosses as a null.

The scan walks the line the way a streaming JSON tokenizer would: every object
met at the top level, or inside top-level arrays, that closes before the first
syntax error counts as completed.  Scalars between values are skipped.  Parsing
is strict: single quotes, ``NaN`` and ``Infinity`` are errors.

Two folds are produced, both as canonical one-object JSON text so that Spark can
parse them with the same code path as regular lines:

* ``folded``: per field, the last non-null scalar of any completed object.
* ``folded_any``: per field, the value from the last completed object holding the
  field, whatever its type (nested values reduced to ``{}`` or ``[]``).

Numbers keep their exact source text, so big integers and decimals are typed
the same way as on regular lines.
"""

from __future__ import annotations

import json
import re

_WS = " \t\n\r"
_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


class _Number(str):
    """A JSON number kept as its source text."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _object_hook(pairs):
    # A repeated name keeps its last value; dict() does exactly that.
    return dict(pairs)


def make_decoder() -> json.JSONDecoder:
    """A strict decoder keeping number text and the last value of a repeated name.

    Built per batch rather than at import, so the functions of this module can be
    shipped to executors by value.
    """
    return json.JSONDecoder(
        object_pairs_hook=_object_hook,
        parse_float=_Number,
        parse_int=_Number,
        parse_constant=_reject_constant,
        strict=True,
    )


_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _skip_ws(text: str, i: int) -> int:
    n = len(text)
    while i < n and text[i] in _WS:
        i += 1
    return i


def _scan_array(text: str, i: int, out: list, dec: json.JSONDecoder) -> tuple[int, bool]:
    """Scan an array starting after its '['; collect objects met inside it, however deep arrays nest.

    Returns the index after the array and whether the scan may go on.
    """
    depth, opened = 1, True
    while True:
        i = _skip_ws(text, i)
        if i >= len(text):
            return i, False
        if text[i] == "[":
            i, depth, opened = i + 1, depth + 1, True
            continue
        if not (opened and text[i] == "]"):
            try:
                value, i = dec.raw_decode(text, i)
            except (ValueError, RecursionError):
                return i, False
            if isinstance(value, dict):
                out.append(value)
            i = _skip_ws(text, i)
        while i < len(text) and text[i] == "]":
            i, depth = i + 1, depth - 1
            if not depth:
                return i, True
            i = _skip_ws(text, i)
        if i >= len(text) or text[i] != ",":
            return i, False
        i, opened = i + 1, False


def completed_objects(text: str, dec: json.JSONDecoder) -> list[dict]:
    """Objects completed on a line, left to right, before any syntax error."""
    out: list[dict] = []
    i = 0
    n = len(text)
    while True:
        i = _skip_ws(text, i)
        if i >= n:
            return out
        if text[i] == "[":
            i, ok = _scan_array(text, i + 1, out, dec)
            if not ok:
                return out
            continue
        try:
            value, i = dec.raw_decode(text, i)
        except (ValueError, RecursionError):
            return out
        if isinstance(value, dict):
            out.append(value)


def line_kind(text: str, n_objects: int, dec: json.JSONDecoder) -> str:
    """Classify a line: 'ok', 'blank', 'no_object', 'multiple' or 'extra_text'."""
    if _BLANK.fullmatch(text):
        return "blank"
    if n_objects == 0:
        return "no_object"
    if n_objects > 1:
        return "multiple"
    stripped = text.strip(_WS)
    if stripped.startswith("{"):
        try:
            _, end = dec.raw_decode(stripped, 0)
        except (ValueError, RecursionError):
            return "extra_text"
        if end == len(stripped):
            return "ok"
    return "extra_text"


def _encode(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{}"
    if isinstance(value, list):
        return "[]"
    return json.dumps(value, ensure_ascii=False)


def _encode_object(fields: dict) -> str:
    text = "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _encode(v) for k, v in fields.items()) + "}"
    # Half a surrogate pair has no UTF-8 form.
    return _LONE_SURROGATE.sub("\ufffd", text)


def _is_scalar(value) -> bool:
    return value is not None and not isinstance(value, (dict, list))


def fold_line(text: str | None, dec: json.JSONDecoder | None = None) -> tuple[int, str, str | None, str | None]:
    """Return (n_objects, kind, folded, folded_any) for one line."""
    if text is None:
        return 0, "no_object", None, None
    dec = dec or make_decoder()
    objects = completed_objects(text, dec)
    kind = line_kind(text, len(objects), dec)
    if not objects:
        return 0, kind, None, None
    scalars: dict = {}
    anything: dict = {}
    for obj in objects:
        for key, value in obj.items():
            anything.pop(key, None)
            anything[key] = value
            if _is_scalar(value):
                scalars.pop(key, None)
                scalars[key] = value
    return len(objects), kind, _encode_object(scalars), _encode_object(anything)


def fold_series(texts):
    """Fold a pandas Series of texts (nulls skipped) into a frame of the four results."""
    import pandas as pd

    dec = make_decoder()
    n_objects, kinds, folded, folded_any = [], [], [], []
    for t in texts:
        if t is None or (isinstance(t, float) and t != t):
            n_objects.append(None)
            kinds.append(None)
            folded.append(None)
            folded_any.append(None)
            continue
        n, k, f, a = fold_line(t, dec)
        n_objects.append(n)
        kinds.append(k)
        folded.append(f)
        folded_any.append(a)
    return pd.DataFrame(
        {
            "n_objects": pd.array(n_objects, dtype="Int32"),
            "kind": kinds,
            "folded": folded,
            "folded_any": folded_any,
        }
    )
