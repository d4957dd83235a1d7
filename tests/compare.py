"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

ORDER_COLUMNS = {"position", "line_no"}


def _plain(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 8), ""))
        elif v is None:
            out.append((0, 0, ""))
        else:
            out.append((2, 0, repr(v)))
    return out


def same(a, b, rel=1e-9, abs_tol=1e-13) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def normalise(rows, columns, drop=()):
    keep = [i for i, c in enumerate(columns) if c not in drop]
    return sorted((tuple(_plain(r[i]) for i in keep) for r in rows), key=_sort_key)


def diff_rows(left, right, columns, drop=()):
    """None when the two row lists match as multisets, else a short description."""
    a = normalise(left, columns, drop)
    b = normalise(right, columns, drop)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not same(x, y):
            return f"first difference: {x!r} vs {y!r}"
    return None
