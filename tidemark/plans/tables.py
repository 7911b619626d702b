"""Access to the feed tables kept as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Feed tables the named queries read.
FEED_TABLES = (
    "person_history",
    "person_batch",
    "readings",
    "feed_lines",
    "feed_contracts",
    "census_areas",
    "passengers",
    "word_list",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
