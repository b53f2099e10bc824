"""Row-multiset comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _sort_key(row, decimals):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, decimals)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple], tol: float = 1e-9,
                     decimals: int = 6, max_mismatches: int = 0) -> None:
    """Equal as multisets, floats within ``tol`` (relative to magnitude >= 1)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: _sort_key(r, decimals))
    e = sorted((tuple(_norm(v) for v in r) for r in expected),
               key=lambda r: _sort_key(r, decimals))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e)
           if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert len(bad) <= max_mismatches, f"{len(bad)} mismatched rows, first: {bad[:3]}"
