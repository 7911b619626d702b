"""Rendering rows as delimited text lines with exact quoting rules.

Spark's CSV writer cannot be told to quote values that contain a backslash, and its reader
treats a quoted ``"\\N"`` as NULL when ``\\N`` is the NULL marker. Exports therefore build the
line with column expressions (all JVM-side) and are written as plain text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import timestamp_text


def _char_class(chars: Iterable[str]) -> str:
    out = []
    for ch in chars:
        if ch in "\\]^-[":
            out.append("\\" + ch)
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        else:
            out.append(ch)
    return "[" + "".join(out) + "]"


def delimited_field(
    column: Column,
    data_type: T.DataType,
    sep: str,
    null_text: str = "",
    quote: str = '"',
    extra_specials: str = "",
) -> Column:
    """One field of a delimited line.

    NULL becomes ``null_text``. A text value is enclosed in ``quote`` (inner quotes doubled)
    when it is empty or holds the separator, the quote, a line break or one of
    ``extra_specials``; otherwise it is written as is. Other types use Spark's text form,
    timestamps with microseconds on a 24-hour clock.
    """
    if isinstance(data_type, T.StringType):
        specials = _char_class(sep + quote + "\n\r" + extra_specials)
        quoted = F.concat(F.lit(quote), F.replace(column, F.lit(quote), F.lit(quote + quote)), F.lit(quote))
        text = F.when((column == F.lit("")) | column.rlike(specials), quoted).otherwise(column)
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = timestamp_text(column)
    elif isinstance(data_type, T.DateType):
        text = F.date_format(column, "yyyy-MM-dd")
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit(null_text))


def delimited_line(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    sep: str = ",",
    null_text: str = "",
    extra_specials: str = "",
    alias: str = "line",
) -> Column:
    """The whole line for ``columns`` of ``df`` (default: all), fields joined by ``sep``."""
    names = list(df.columns if columns is None else columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [
        delimited_field(F.col(n), types[n], sep, null_text=null_text, extra_specials=extra_specials) for n in names
    ]
    return F.concat_ws(sep, *fields).alias(alias)


def header_line(columns: Sequence[str], sep: str) -> str:
    """Header text for a delimited file."""
    return sep.join(columns)
