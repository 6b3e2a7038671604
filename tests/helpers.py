"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_bag(rows, columns, digits=9) -> Counter:
    """Rows (Spark Rows or dicts) as a multiset of tuples over ``columns``."""
    out = Counter()
    for r in rows:
        get = r.asDict() if hasattr(r, "asDict") else r
        out[tuple(_norm(get[c], digits) for c in columns)] += 1
    return out


def assert_same_bag(actual, expected, columns, digits=9):
    a, e = as_bag(actual, columns, digits), as_bag(expected, columns, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"bags differ: {sum((e - a).values())} missing e.g. {missing}; {sum((a - e).values())} extra e.g. {extra}")
