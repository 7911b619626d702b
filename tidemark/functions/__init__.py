"""Column expressions shared across the library."""

from tidemark.functions.columns import (
    END_COL,
    OPEN_END,
    START_COL,
    SUFFIX,
    all_equal_null_safe,
    as_date,
    is_marker,
    with_suffix,
    without_suffix,
)
from tidemark.functions.dates import stamp_run_date, timestamp_text, utc_day
from tidemark.functions.text import delimited_field, delimited_line

__all__ = [
    "END_COL",
    "OPEN_END",
    "START_COL",
    "SUFFIX",
    "all_equal_null_safe",
    "as_date",
    "delimited_field",
    "delimited_line",
    "is_marker",
    "stamp_run_date",
    "timestamp_text",
    "utc_day",
    "with_suffix",
    "without_suffix",
]
