"""A slow, independent model of line parsing, used to check the Spark jobs.

It walks each line with Python's own JSON decoder, one value at a time, and
applies the typing rules field by field in plain Python.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re


class _Num(str):
    pass


def _decoder():
    def bad(name):
        raise ValueError(name)

    return json.JSONDecoder(object_pairs_hook=dict, parse_int=_Num, parse_float=_Num, parse_constant=bad)


def objects(line: str) -> list[dict]:
    """Objects completed on a line: top level or inside top-level arrays."""
    dec = _decoder()
    out: list[dict] = []
    pos = 0
    stack = 0
    n = len(line)
    while pos < n:
        c = line[pos]
        if c in " \t\r\n":
            pos += 1
            continue
        if c == "[":
            stack += 1
            pos += 1
            continue
        if stack and c == ",":
            pos += 1
            continue
        if stack and c == "]":
            stack -= 1
            pos += 1
            continue
        try:
            value, pos = dec.raw_decode(line, pos)
        except ValueError:
            break
        if isinstance(value, dict):
            out.append(value)
    return out


def fold(line: str) -> dict:
    merged: dict = {}
    for obj in objects(line):
        for k, v in obj.items():
            if v is None or isinstance(v, (dict, list)):
                continue
            merged[k] = v
    return merged


_INT = re.compile(r"-?(0|[1-9][0-9]*)")


def to_type(v, t: str, key: bool = False):
    if v is None or isinstance(v, (dict, list)):
        return None
    is_num = isinstance(v, _Num)
    is_int = is_num and _INT.fullmatch(v) is not None
    if t == "bigint":
        if is_int:
            x = int(v)
            return x if -(2**63) <= x < 2**63 else None
        if key:
            return None
        if isinstance(v, bool):
            return None
        if is_num:
            f = float(v)
            if math.isfinite(f) and f == int(f) and -(2**63) <= int(f) < 2**63:
                return int(f)
            return None
        if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
            x = int(v)
            return x if x < 2**63 else None
        return None
    if t == "double":
        if is_num:
            return float(v)
        if isinstance(v, bool):
            return None
        if isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", v):
            return float(v)
        return None
    if t == "boolean":
        return v if isinstance(v, bool) else None
    if t == "string":
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)
    if t == "timestamp":
        if is_int:
            return dt.datetime.fromtimestamp(int(v), dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, str) and not is_num:
            for fmt, pat in (("%Y-%m-%d %H:%M:%S", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"), ("%Y-%m-%dT%H:%M:%SZ", r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ")):
                if re.fullmatch(pat, v):
                    try:
                        return dt.datetime.strptime(v, fmt)
                    except ValueError:
                        return None
        return None
    raise ValueError(t)
