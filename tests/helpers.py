"""Helpers to compare Spark results with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(v):
    """Round floats, make timestamps naive UTC and turn nested values into tuples."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(actual, expected) -> None:
    a, b = bag(actual), bag(expected)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"rows differ\n  only actual:   {only_a}\n  only expected: {only_b}")
