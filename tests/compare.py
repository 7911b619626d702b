"""Order-insensitive comparison of Spark rows with rows from DuckDB or a Python model."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return (0, "")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, repr(round(v, 9)))
    if isinstance(v, (dt.datetime, dt.date)):
        return (1, v.isoformat())
    return (1, str(v))


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, b = bag(actual), bag(expected)
    if a != b:
        extra = list((a - b).elements())[:3]
        missing = list((b - a).elements())[:3]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(b.values())}; extra {extra}; missing {missing}")
