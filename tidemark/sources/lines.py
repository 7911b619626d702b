"""Raw landed lines checked against a feed contract before they are typed.

A delimited line is split on separators outside double quotes; a quoted field loses its
quotes and ``""`` inside it becomes one quote; an empty unquoted field is NULL. A line is
rejected with ``field_count`` when it has another number of fields than the contract, or
with ``bad_value`` when a non-empty unquoted field does not parse as its type, so that no
bad value silently becomes NULL in the typed table. Accepted lines are typed with Spark's
own CSV parser (``from_csv``), the same one the file readers use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.delimited import feed_options

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


# Possessive, so that a long field needs no stack.
_QUOTED = '"(?:[^"]++|"")*+"'
_MASK = '"q"'


def split_fields(line: Column, sep: str = "|") -> Column:
    """Field texts of a line for checking: split on ``sep`` outside double quotes.

    Quoted fields are first replaced by a placeholder (one linear pass), since a quoted
    field is never checked; a plain split on the separator then counts the fields.
    """
    return F.split(F.regexp_replace(line, _QUOTED, _MASK), "\\" + sep, -1)


def _is_quoted(token: Column) -> Column:
    return (F.length(token) >= 2) & token.startswith('"') & token.endswith('"')


def field_ok(token: Column, data_type: T.DataType) -> Column:
    """False when an unquoted, non-empty ``token`` does not parse as ``data_type``."""
    if isinstance(data_type, T.StringType):
        return F.lit(True)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        ok = token.rlike(_INTEGER) & token.try_cast(data_type).isNotNull()
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        ok = token.rlike(_DECIMAL)
    elif isinstance(data_type, T.BooleanType):
        ok = F.lower(token).isin("true", "false")
    elif isinstance(data_type, T.DateType):
        ok = token.rlike(_DATE) & F.try_to_timestamp(token, F.lit("yyyy-MM-dd")).isNotNull()
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        ok = token.rlike(_TIME) & F.try_to_timestamp(token, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    else:
        ok = token.try_cast(data_type).isNotNull()
    return (token == F.lit("")) | _is_quoted(token) | ok


def check_lines(lines: DataFrame, schema: T.StructType, sep: str = "|", text_col: str = "line") -> DataFrame:
    """``lines`` with a ``reason`` column: NULL for an accepted line, else the rejection."""
    # The split is its own projection, so it runs once per line, not once per check.
    split = lines.withColumn("_fields__", split_fields(F.col(text_col), sep))
    fields = F.col("_fields__")
    checks = [field_ok(F.get(fields, i), f.dataType) for i, f in enumerate(schema.fields)]
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    reason = (
        F.when(F.size(fields) != F.lit(len(schema.fields)), F.lit("field_count"))
        .when(~all_ok, F.lit("bad_value"))
        .otherwise(F.lit(None).cast("string"))
    )
    return split.withColumn("reason", reason).drop("_fields__")


def typed_lines(lines: DataFrame, schema: T.StructType, sep: str = "|", text_col: str = "line") -> DataFrame:
    """Lines parsed into ``schema`` columns by position with the feed reader's rules."""
    opts = feed_options(sep, header=False)
    parsed = F.from_csv(F.col(text_col), schema.simpleString(), {k: v for k, v in opts.items() if k != "header"})
    keep = [c for c in lines.columns if c != text_col]
    return lines.select(*keep, parsed.alias("row__")).select(*keep, "row__.*")


def data_lines(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Lines other than each file's header line and blank lines."""
    return lines.where((F.col("line_no") != F.lit(header_line)) & (F.trim(F.col("line")) != F.lit("")))
