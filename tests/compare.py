"""Comparison of result rows as multisets, with a relative tolerance for floats."""

import datetime
import math
from decimal import Decimal


def _plain(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((v is None, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            key.append((v is None, str(v)))
    return tuple(key)


def normalized(rows):
    return sorted((tuple(_plain(v) for v in row) for row in rows), key=_sort_key)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12 if max(abs(a), abs(b)) < 1 else 1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), (ra, re_)
