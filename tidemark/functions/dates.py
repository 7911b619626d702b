"""Run-date stamps and timestamp rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text layout of a timestamp on delimited output: 24-hour clock, microseconds.


def stamp_run_date(df: DataFrame, run_date: Column, prefix: str = "load_") -> DataFrame:
    """Add ``run_date`` and its zero-padded ``yyyy``, ``MM`` and ``dd`` parts as text.

    The parts become ``<prefix>year``, ``<prefix>month`` and ``<prefix>day``, which are the
    partition columns of dated-append tables.
    """
    out = df.withColumn("run_date", run_date.cast("date"))
    day = F.col("run_date")
    return out.withColumns(
        {
            f"{prefix}year": F.date_format(day, "yyyy"),
            f"{prefix}month": F.date_format(day, "MM"),
            f"{prefix}day": F.date_format(day, "dd"),
        }
    )


def timestamp_text(column: Column) -> Column:
    """Render a timestamp as text on a 24-hour clock, with microseconds.

    A time without a zone is written as it is: formatting it by pattern would pass through the
    session's zone and move times that daylight saving skips.
    """
    text = column.cast("string")
    return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def utc_day(column: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column.cast("timestamp")) / F.lit(86_400_000_000)).cast("int"))
