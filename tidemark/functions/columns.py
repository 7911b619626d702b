"""Names and null-safe predicates used by the history merge."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Validity columns of a history table and the end date of an open version.
START_COL = "start_date__"
END_COL = "end_date__"
OPEN_END = dt.date(9999, 12, 31)
# Suffix that marks the batch side of the merge join.
SUFFIX = "__"


def as_date(value: str | dt.date) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def all_equal_null_safe(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """True when every pair is equal, NULL counting as equal to NULL."""
    tests = [a.eqNullSafe(b) for a, b in pairs]
    if not tests:
        return F.lit(True)
    return reduce(lambda x, y: x & y, tests)


def is_marker(column: Column, value: str) -> Column:
    """Exact, case-sensitive marker test that is False (never NULL) for a NULL flag."""
    return column.eqNullSafe(F.lit(value))


def with_suffix(df: DataFrame, columns: Sequence[str] | None = None, suffix: str = SUFFIX) -> DataFrame:
    """Rename ``columns`` (default: all) by appending ``suffix``, in one projection."""
    names = list(df.columns if columns is None else columns)
    return df.withColumnsRenamed({c: c + suffix for c in names})


def without_suffix(df: DataFrame, suffix: str = SUFFIX) -> DataFrame:
    """Strip ``suffix`` from every column that carries it."""
    return df.withColumnsRenamed({c: c[: -len(suffix)] for c in df.columns if c.endswith(suffix)})


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the values of ``columns``. A hash by itself skips NULLs, so
    which columns are NULL is hashed as well: a value that moves to the next column changes both."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.xxhash64(*columns, nulls), F.xxhash64(F.lit(1), *columns, nulls)
