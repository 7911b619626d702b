"""Named report queries over census areas, passengers, the word list and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import stamp_run_date, timestamp_text
from tidemark.operators import reports
from tidemark.plans.tables import table
from tidemark.sources.contracts import contract_fields as flatten_contracts

# Configured report: table, group column and counted column.
CENSUS_REPORT = ("census_areas", "area_code", "licence_holders")
# Survivor reports: filter column and value, then one report per dimension.
SURVIVED = ("survived", 1)
SURVIVAL_DIMENSIONS = ("sex", "pclass")


def count_by_group(spark: SparkSession, root: str) -> DataFrame:
    name, group_col, counted = CENSUS_REPORT
    return reports.count_by_group(table(spark, root, name), group_col, counted)


def readings_count_by_station(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_by_group(table(spark, root, "readings"), "station", "label")


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    column, value = SURVIVED
    return reports.filter_equals(table(spark, root, "passengers"), column, value)


def filtered_count_reports(spark: SparkSession, root: str) -> DataFrame:
    column, value = SURVIVED
    return reports.filtered_count_reports(
        table(spark, root, "passengers"), F.col(column) == F.lit(value), SURVIVAL_DIMENSIONS
    )


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_rows(table(spark, root, "word_list"))


def sort_global(spark: SparkSession, root: str) -> DataFrame:
    return reports.sort_global(table(spark, root, "word_list"), "id")


def stamp_run_date_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each reading stamped with the calendar day it landed and that day's parts."""
    readings = table(spark, root, "readings").select("reading_id", "file_name", "landed_at")
    return stamp_run_date(readings, F.to_date("landed_at")).drop("landed_at")


def format_timestamps(spark: SparkSession, root: str) -> DataFrame:
    readings = table(spark, root, "readings")
    return readings.select("reading_id", "file_name", timestamp_text(F.col("seen")).alias("seen_text"))


def contract_fields(spark: SparkSession, root: str) -> DataFrame:
    return flatten_contracts(table(spark, root, "feed_contracts")).drop("avro_type")
