"""Readers for landed delimited files and catalog tables.

Landed feeds are ``|``-separated text with a header line. A field may be enclosed in double
quotes (inside which ``|`` is literal and ``""`` is one quote); an empty unquoted field is
NULL and ``""`` is empty text; unquoted white space belongs to the value.

Spark's CSV reader turns a field into NULL when its text equals ``nullValue`` *after*
unquoting, so the default ``""`` would also turn a quoted empty string into NULL. The
readers therefore give ``nullValue`` the NUL character, which delimited text does not
carry, and rely on the parser's own NULL for an empty unquoted field.

Columns bind by position to the given schema, or with :func:`read_by_header` by name; a value that does not parse as its type is
NULL (permissive mode), missing trailing fields are NULL and extra fields are ignored.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_TEXT_IS_NULL = "\u0000"

# Reader options shared by every landed-feed reader.
FEED_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": NO_TEXT_IS_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def feed_options(sep: str = "|", header: bool = True, multi_line: bool = False, **extra: str) -> dict[str, str]:
    """CSV options for a landed feed; ``multi_line`` allows quoted line breaks (such files
    cannot be split, so parallelism comes from having many files)."""
    opts = dict(FEED_OPTIONS, sep=sep, header=str(header).lower(), multiLine=str(multi_line).lower())
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_delimited(
    spark: SparkSession,
    location: str | list[str],
    schema: T.StructType | str,
    sep: str = "|",
    header: bool = True,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited files with a given schema, never inferred; fields bind by position."""
    return spark.read.schema(schema).options(**feed_options(sep, header, multi_line, **options)).csv(location)


def read_header_csv(spark: SparkSession, location: str | list[str], sep: str = ",", **options: str) -> DataFrame:
    """Read delimited files taking column names from the header and every column as text."""
    opts = feed_options(sep, header=True, **options)
    opts["inferSchema"] = "false"
    return spark.read.options(**opts).csv(location)


def read_nested(
    spark: SparkSession, root: str, schema: T.StructType | str, sep: str = "|", header: bool = True, **options: str
) -> DataFrame:
    """Read every file below ``root`` at any folder depth as one table (no partition
    discovery from folder names)."""
    return read_delimited(spark, root, schema, sep, header, recursiveFileLookup="true", **options)


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: T.StructType,
    sep: str = "|",
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Expose delimited files in place as catalog table ``name`` (only when absent).

    The files are not copied; the table reads them with the feed options, skipping each
    file's header line.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name, path=location, source="csv", schema=schema, **feed_options(sep, header, **options)
        )
    return spark.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by plain or qualified name."""
    return spark.table(name)


def file_headers(spark: SparkSession, location: str | list[str], **options: str) -> DataFrame:
    """``file`` and ``header``, the first line, of every file with text in it.

    Spark's text reader takes the lines once, without parsing them; one line of each file leaves its task.
    """
    lines = spark.read.options(**options).text(location).where("_metadata.file_block_start = 0")
    # Lines of one block are read in order by one task, so the first has the smallest number.
    numbered = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    return numbered.groupBy("file").agg(F.min_by("value", "at").alias("header"))


def literal_path(path: str) -> str:
    """``path`` for readers that would take brackets, braces, ``*`` or ``?`` in it as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_by_header(
    spark: SparkSession,
    location: str | list[str],
    schema: T.StructType,
    sep: str = "|",
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited files whose fields bind to ``schema`` by the names in each file's own header.

    Files may hold the fields in different orders, lack some or have others. Names match in any
    case. A field that a file lacks is NULL in its rows; one that no file has is left out of the
    result; fields outside ``schema`` are ignored. A header that names a field twice, or none of the
    schema, raises ``ValueError``. Files with the same header are read together, each file once.
    """
    known = {f.name.lower(): f for f in schema.fields}
    found = None
    # One row for each distinct header; file names are on the driver anyway, where scans are planned.
    for row in file_headers(spark, location).groupBy("header").agg(F.collect_list("file").alias("files")).collect():
        names = [n.lower() for n in next(csv.reader([row["header"].removeprefix("﻿")], delimiter=sep))]
        own = [n for n in names if n in known]
        if not own or len(set(own)) < len(own):
            raise ValueError(f"header {row['header']!r} of {row['files'][0]} does not fit the fields {list(known)}")
        fields = [known.get(n) or T.StructField(f"other_{i}", T.StringType()) for i, n in enumerate(names)]
        files = [literal_path(unquote(f)) for f in row["files"]]
        rows = read_delimited(spark, files, T.StructType(fields), sep, True, multi_line, **options)
        rows = rows.select(*[known[n].name for n in own])
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    if found is None:
        return spark.createDataFrame([], schema)
    return found.select([f.name for f in schema.fields if f.name in found.columns])
