"""Catalog tables written by the jobs.

History tables are Parquet data-source tables partitioned by ``end_date__``: the open
versions are one partition, so the daily merge reads only it. A publish replaces only the
run-date and open partitions: the merged rows are staged partitioned by ``end_date__`` in a
folder unique to the batch, and the two partitions are pointed at their staged folders, so
the current slice is written once per day, not twice. (A dynamic partition overwrite would
leave the old open partition in place when every key is deleted; a static one is kept as
:func:`overwrite_history_partitions`.)
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import END_COL, OPEN_END, START_COL, as_date


def ddl(schema: T.StructType) -> str:
    """The columns of ``schema`` as a ``CREATE TABLE`` lists them."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def history_schema(source: T.StructType, flag_col: str | None = None) -> T.StructType:
    """Source columns, lower-cased, minus the flag (matched case-insensitively), plus the
    validity dates."""
    drop = flag_col.lower() if flag_col else None
    fields = [T.StructField(f.name.lower(), f.dataType, True) for f in source.fields if f.name.lower() != drop]
    return T.StructType([*fields, T.StructField(START_COL, T.DateType(), True), T.StructField(END_COL, T.DateType(), True)])


def create_history_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create the empty history table partitioned by ``end_date__`` when it is absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet PARTITIONED BY ({END_COL}) LOCATION '{location}'"
    )


def store_partitioned(spark: SparkSession, table: str, rows: DataFrame, location: str) -> None:
    """Create a history table from existing rows: one partitioned write to ``location``,
    then the partitions found there are registered in the catalog."""
    # Otherwise every task writes a file for every end date. Large dates are still written by several tasks.
    dealt = rows.hint("rebalance", F.col(END_COL))
    dealt.write.mode("errorifexists").partitionBy(END_COL).parquet(location)
    create_history_table(spark, table, rows.schema, location)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` to ``path`` and read it back, so its inputs may be overwritten."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_partitions(df: DataFrame, path: str, column: str = END_COL) -> str:
    """Write ``df`` below ``path`` partitioned by ``end_date__`` or another ``column`` (one write) and
    return ``path``; each partition folder can then be published as it is."""
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    return path


def _partition_folders(spark: SparkSession, path: str, column: str = END_COL) -> set[str]:
    """``end_date__=...`` folder names (or those of another ``column``) holding staged files (a listing,
    no data read).

    With a schema given, a folder without rows lists as empty; a missing or unreadable one raises.
    """
    files = spark.read.schema("id string").parquet(path).inputFiles()
    return {seg for f in files for seg in f.split("/") if seg.startswith(column + "=")}


def staged_dates(spark: SparkSession, path: str, column: str = END_COL) -> set[dt.date]:
    """The dates of ``column`` that the partitions staged below ``path`` have."""
    return {as_date(folder.split("=", 1)[1]) for folder in _partition_folders(spark, path, column)}


def publish_history_partitions(spark: SparkSession, table: str, staged_path: str, run_date: str | dt.date) -> None:
    """Make partitions ``end_date__ = run_date`` and ``9999-12-31`` of ``table`` hold exactly the
    staged rows of each; see :func:`publish_partitions`."""
    publish_partitions(spark, table, staged_path, (as_date(run_date), OPEN_END))


def publish_partitions(
    spark: SparkSession, table: str, staged_path: str, ends: Iterable[dt.date], column: str = END_COL
) -> None:
    """Make the partitions of ``table`` that end on ``ends`` (or have those dates in another partition
    ``column``) hold exactly the staged rows of each, one after the other, by pointing them at the staged folders (catalog operations, no data
    rewritten); a partition with no staged rows is removed from the table, its files left in
    place. Every other partition is untouched. Publishing the same staged folder again gives
    the same table, so an interrupted publish is simply retried.
    """
    present = _partition_folders(spark, staged_path, column)
    for end in ends:
        folder = f"{column}={end.isoformat()}"
        spec = f"{column} = DATE '{end.isoformat()}'"
        if folder in present:
            where = f"{staged_path.rstrip('/')}/{folder}"
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{where}'")
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{where}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.refreshTable(table)


def partition_ends(spark: SparkSession, table: str) -> list[dt.date]:
    """The end dates that ``table`` has partitions for, from the catalog."""
    return sorted(as_date(r["partition"].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def switch_view(spark: SparkSession, view: str, table: str, staged_path: str | None = None, ends: Iterable[dt.date] = ()) -> None:
    """Make ``view`` show ``table`` with its partitions that end on ``ends`` replaced by the staged rows.

    This is one change in the catalog, so a reader of the view sees all of a publish or nothing of it,
    while :func:`publish_partitions` then changes the table one partition after the other. Partitions
    that end after all present ones belong to the next publish and stay out of the view until then.
    """
    ends = set(ends)
    schema = spark.table(table).schema
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    dates = lambda days: ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    others = set(partition_ends(spark, table)) - ends
    closed = others - {OPEN_END}
    shown = [f"{END_COL} <= {dates([max(closed)])}"] if closed else []
    shown += [f"{END_COL} = {dates([OPEN_END])}"] if OPEN_END not in ends else []
    where = f"({' OR '.join(shown) or 'false'})" + (f" AND {END_COL} NOT IN ({dates(ends)})" if ends else "")
    query = f"SELECT {columns} FROM {table} WHERE {where}"
    if staged_path and staged_dates(spark, staged_path) & ends:
        query += f" UNION ALL SELECT {columns} FROM parquet.`{staged_path}` WHERE {END_COL} IN ({dates(ends)})"
    # Replacing a view would drop it for a moment; altering it does not.
    spark.sql(f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}")


def overwrite_history_partitions(spark: SparkSession, table: str, staged: DataFrame, run_date: str | dt.date) -> None:
    """The same publish by rewriting: ``INSERT OVERWRITE`` each of the two partitions with a
    static partition spec (for catalogs that cannot re-point a partition)."""
    day = as_date(run_date)
    cols = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != END_COL)
    view = f"staged_{uuid.uuid4().hex}"
    staged.createOrReplaceTempView(view)
    try:
        for end in (day, OPEN_END):
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION ({END_COL} = DATE '{end.isoformat()}') "
                f"SELECT {cols} FROM {view} WHERE {END_COL} = DATE '{end.isoformat()}'"
            )
    finally:
        spark.catalog.dropTempView(view)


def append_report(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Append a report to ``table``, creating it with every column as text when absent.

    A rerun appends the rows again. Columns match by position, as ``insertInto`` does.
    """
    spark = df.sparkSession
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    if not spark.catalog.tableExists(table):
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {table} ({ddl(text.schema)}) USING parquet{where}")
    text.write.insertInto(table, overwrite=False)
    return spark.table(table)


def overwrite_report(df: DataFrame, table: str) -> DataFrame:
    """Replace all contents of the existing ``table`` with ``df``, columns by position."""
    df.write.insertInto(table, overwrite=True)
    return df.sparkSession.table(table)


def create_table(spark: SparkSession, table: str, schema: T.StructType, location: str | None = None) -> None:
    """Create an empty Parquet table when absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING parquet{where}")


def new_database(spark: SparkSession, folder: str) -> str:
    """Create a database with a fresh name whose tables live below ``folder``."""
    name = f"tm_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/{name}.db'")
    return name


def append_rows(df: DataFrame, table: str, location: str | None = None) -> None:
    """Append ``df`` to ``table`` (created from ``df``'s schema when absent)."""
    create_table(df.sparkSession, table, df.schema, location)
    df.write.insertInto(table, overwrite=False)
