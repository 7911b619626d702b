"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.workspace import new_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the cluster's shared folder and read back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only its running tasks, and values drawn in row order stay as they were first drawn.
    """
    path = new_folder(rows.sparkSession, "llm", name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
