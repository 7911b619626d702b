"""Count reports, filters, distinct rows and a global sort.

All aggregates here are partial-then-final hash aggregates, so a hot group (one station
holding a tenth of all rows, say) is combined on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import row_hashes


def count_by_group(df: DataFrame, group_col: str, counted_col: str) -> DataFrame:
    """Non-NULL values of ``counted_col`` per ``group_col`` group, as ``count_<counted_col>``.

    Groups are values exactly as stored; NULL is one group.
    """
    return df.groupBy(group_col).agg(F.count(F.col(counted_col)).alias(f"count_{counted_col}"))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows where ``column`` equals ``value``; a text column is compared after ``try_cast``
    so stray text never raises under ANSI mode."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType) and not isinstance(value, str):
        c = c.try_cast("bigint" if isinstance(value, int) else "double")
    return df.where(c == F.lit(value))


def filtered_count_reports(df: DataFrame, predicate: Column, dimensions: Sequence[str]) -> DataFrame:
    """One filter, then per dimension the count of non-NULL grouping values per group.

    The grouping column itself is counted, so a NULL group reports 0. All dimensions are
    computed in one scan and one aggregate: rows are unpivoted to (dimension, value).
    """
    pairs = ", ".join(f"'{d}', cast(`{d}` as string)" for d in dimensions)
    long = df.where(predicate).selectExpr(f"stack({len(dimensions)}, {pairs}) as (dimension, value)")
    return long.groupBy("dimension", "value").agg(F.count(F.col("value")).alias("count"))


def count_report(df: DataFrame, predicate: Column, dimension: str) -> DataFrame:
    """One filtered report: group by ``dimension`` and count it (NULL group reports 0)."""
    return df.where(predicate).groupBy(dimension).agg(F.count(F.col(dimension)).alias("count"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (NULL equal to NULL)."""
    return df.distinct()


def sort_global(df: DataFrame, column: str) -> DataFrame:
    """One total ascending order (NULLs first); text sorts by code point, so "10" < "2".

    Rows with equal values may come in any order, so ties are broken by a hash of the whole
    row: the range partitioner can then split a value held by many rows across tasks
    instead of sending all of them to one.
    """
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.orderBy(F.col(column).asc_nulls_first(), tie)


def daily_report(
    rows: DataFrame, content: Sequence[str], id_col: str, group_col: str, time_col: str, sum_col: str, landed_col: str
) -> DataFrame:
    """Per day of ``time_col`` and group: how many distinct rows, the sum of ``sum_col`` and how many
    landed ``late``, that is first on a later day.

    Rows equal in ``content`` are one, in whatever files and however often they came, so a file sent
    again under a new name changes nothing. Rows are told apart by their id and two hashes; long texts
    are not shuffled.
    """
    x, y = row_hashes(content)
    day = F.to_date(time_col)
    once = rows.groupBy(F.col(id_col), day.alias("day"), F.col(group_col), F.col(sum_col), x.alias("__x"), y.alias("__y"))
    once = once.agg(F.min(landed_col).alias("__landed"))
    late = F.count_if(F.to_date("__landed") > F.col("day"))
    return once.groupBy("day", group_col).agg(
        F.count("*").alias("rows"), F.sum(F.col(sum_col).cast("long")).alias(f"{sum_col}_sum"), late.alias("late")
    )
