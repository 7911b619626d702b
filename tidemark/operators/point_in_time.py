"""Joining facts to the version of a dimension that was valid on the day of each fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import END_COL, START_COL


def with_version_on_day(
    facts: DataFrame, versions: DataFrame, key: str, day: str, values: Sequence[str], count_col: str = "versions"
) -> DataFrame:
    """``facts``, each row once, with the ``values`` of the version valid on its ``day``.

    A version of ``versions`` is valid for its ``key`` from ``start_date__`` until the day before
    ``end_date__``; exact copies count once, NULL equal to NULL. ``count_col`` says how many versions
    are valid. The ``values`` are NULL unless it is exactly one, so a fact never takes the values of a
    version picked at random. A NULL key or day matches nothing.

    No fact is paired with all versions of its key. The starts and ends of a key's versions are summed
    up per day, with each version's number as weight: where one version is valid, the running sum of
    the numbers is its own. Only the distinct days of the facts take part in that sweep, so a key that
    holds a third of all facts sends it no more rows than the calendar has days. The facts themselves
    are joined last, to at most one row each, which lets Spark split a hot key.
    """
    clash = {count_col, *values} & set(facts.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} are in the facts already")
    keyed = versions.where(F.col(key).isNotNull() & (F.col(START_COL) < F.col(END_COL)))
    distinct = keyed.groupBy(*versions.columns).agg(F.lit(True).alias("__seen"))
    in_order = Window.partitionBy(key).orderBy(*[c for c in versions.columns if c != key])
    numbered = distinct.select(F.col(key).alias("__key"), START_COL, END_COL, F.row_number().over(in_order).cast("decimal(38)").alias("__number"), F.struct(*values).alias("__values"))

    edge = lambda column, sign: F.struct(F.col(column).alias("__day"), F.lit(sign).alias("__more"), (sign * F.col("__number")).cast("decimal(38)").alias("__sum"))
    edges = numbered.select("__key", F.explode(F.array(edge(START_COL, 1), edge(END_COL, -1))).alias("e")).select("__key", "e.*")
    edges = edges.groupBy("__key", "__day").agg(F.sum("__more").alias("__more"), F.sum("__sum").cast("decimal(38)").alias("__sum"))
    asked = facts.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(F.col(key).alias("__key"), F.col(day).alias("__day")).distinct()
    zero = F.lit(0)
    swept = edges.withColumn("__asked", F.lit(False)).unionByName(
        asked.select("__key", "__day", zero.cast("long").alias("__more"), zero.cast("decimal(38)").alias("__sum"), F.lit(True).alias("__asked"))
    )
    # By day, not by row: all that starts or ends on a day counts for it.
    until = Window.partitionBy("__key").orderBy("__day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    valid = swept.select("__key", "__day", "__asked", F.sum("__more").over(until).alias("__valid"), F.sum("__sum").over(until).cast("decimal(38)").alias("__number"))
    valid = valid.where(F.col("__asked") & (F.col("__valid") > 0)).withColumn("__number", F.when(F.col("__valid") == 1, F.col("__number")))
    found = valid.join(numbered.select("__key", "__number", "__values"), ["__key", "__number"], "left")
    found = found.select("__key", "__day", "__valid", "__values")

    joined = facts.join(found, (F.col(key) == F.col("__key")) & (F.col(day) == F.col("__day")), "left")
    return joined.select(*facts.columns, F.coalesce("__valid", zero).cast("long").alias(count_col), *[F.col("__values")[v].alias(v) for v in values])
