"""Type 2 history from the batches of many days at once, whatever order they arrived in.

A merge day by day reads the open versions once a day. :func:`replay` gives the same rows in one
pass: a key's valid batch rows, in order of day, fall into stretches of equal values, and each
stretch is one version. A batch that lands late is one more row in that order, so histories that
were published without it are corrected by replaying the keys it names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import END_COL, OPEN_END, START_COL, all_equal_null_safe, is_marker
from tidemark.operators.scd2 import DELETE_MARKER

_DAY, _UNTIL, _DELETE, _FIRST = "_day__", "_until__", "_delete__", "_first__"


def _stretches(batches: DataFrame, key: str, values: Sequence[str], day_col: str, flag_col: str | None, delete_value: str) -> DataFrame:
    """The days on which a key's delivered state changes: ``_day__``, the day of the next change
    (``_until__``), whether the key is deleted then, and whether it is the key's first day."""
    in_order = Window.partitionBy(key).orderBy(_DAY)
    delete = is_marker(F.col(flag_col), delete_value) if flag_col else F.lit(False)
    rows = batches.select(key, F.col(day_col).alias(_DAY), delete.alias(_DELETE), *values)
    # The values sent along with a delete do not matter.
    before = {c: F.lag(c).over(in_order) for c in (_DELETE, *values)}
    same_values = all_equal_null_safe((F.col(c), before[c]) for c in values)
    same = F.col(_DELETE).eqNullSafe(before[_DELETE]) & (F.col(_DELETE) | same_values)
    marked = rows.withColumns({_FIRST: F.row_number().over(in_order) == 1, "_same__": same})
    changes = marked.where(F.col(_FIRST) | ~F.col("_same__")).drop("_same__")
    return changes.withColumn(_UNTIL, F.coalesce(F.lead(_DAY).over(in_order), F.lit(OPEN_END)))


def replay(
    opened: DataFrame,
    batches: DataFrame,
    key: str,
    values: Sequence[str],
    day_col: str = "run_date",
    flag_col: str | None = "flag",
    delete_value: str = DELETE_MARKER,
) -> DataFrame:
    """The versions that follow from ``opened`` when ``batches`` are merged day after day.

    ``opened`` holds versions that were open before the first batch (a key may have several, or rows
    without a key, which stay as they are); ``batches`` holds at most one row per key and day, as
    :func:`tidemark.operators.scd2.valid_batch` returns with ``by=(day_col,)``. A key's rows in
    ``opened`` are never brought together in one task: each meets only the key's first change.
    """
    changes = _stretches(batches, key, values, day_col, flag_col, delete_value)
    first = changes.where(_FIRST).select(
        F.col(key).alias("_key__"), _DAY, _UNTIL, _DELETE, *[F.col(c).alias(f"_sent_{c}") for c in values]
    )
    met = opened.join(first, opened[key] == F.col("_key__"), "left")
    kept = F.col(_DAY).isNotNull() & ~F.col(_DELETE) & all_equal_null_safe((F.col(c), F.col(f"_sent_{c}")) for c in values)
    met = met.withColumn("_kept__", kept)
    end = F.when(F.col("_kept__"), F.col(_UNTIL)).when(F.col(_DAY).isNotNull(), F.col(_DAY)).otherwise(F.col(END_COL))
    columns = [key, *values, START_COL, END_COL]
    stored = met.withColumn(END_COL, end).select(columns)

    # A first change whose values were open already goes on with the stored version.
    went_on = met.where("_kept__").select(key).distinct().withColumn(_FIRST, F.lit(True))
    new = changes.where(~F.col(_DELETE)).join(went_on, [key, _FIRST], "left_anti")
    return stored.unionByName(new.select(key, *values, F.col(_DAY).alias(START_COL), F.col(_UNTIL).alias(END_COL)))
