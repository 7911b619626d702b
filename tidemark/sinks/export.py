"""Text exports of DataFrames.

Lines are rendered with column expressions (:mod:`tidemark.functions.text`) and written
as plain text, one line per row, so the quoting rules are exact. By default a write fails
when the path exists; nothing else is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.text import delimited_line


def render_lines(
    df: DataFrame,
    sep: str = ",",
    null_text: str = "",
    extra_specials: str = "",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One ``line`` per row of ``df``."""
    return df.select(delimited_line(df, columns, sep=sep, null_text=null_text, extra_specials=extra_specials))


def export_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a single-column ``line`` DataFrame as text files below ``path``."""
    lines.write.mode(mode).text(path)
    return lines


def export_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> DataFrame:
    """Delimited export without a header: NULL is an empty field; a value is quoted (inner
    quotes doubled) when it is empty or holds the separator, a quote or a line break."""
    return export_lines(render_lines(df, sep=sep), path, mode)


def export_history(df: DataFrame, path: str, sep: str = "|", mode: str = "errorifexists") -> DataFrame:
    """Export history rows so they read back exactly: NULL is ``\\N``; text holding the
    separator, a quote, a backslash or a line break (or empty text) is quoted."""
    return export_lines(render_lines(df, sep=sep, null_text="\\N", extra_specials="\\"), path, mode)


# Writer options that let Spark's own CSV reader give back every value exactly
# (see tidemark.sources.delimited for the reader side).
ROUND_TRIP_WRITE = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def export_delimited_with_header(df: DataFrame, path: str, sep: str = "|", mode: str = "errorifexists") -> None:
    """Delimited files with a header line, written by Spark's CSV writer."""
    df.write.mode(mode).options(**ROUND_TRIP_WRITE, sep=sep, header="true").csv(path)
