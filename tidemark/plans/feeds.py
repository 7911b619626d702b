"""Named queries over raw landed lines, the reading feed, exports and report tables.

Queries that write (exports, report tables, quarantine) put their files in a fresh folder
below the session's shared checkpoint folder and their tables in a fresh database, so
repeated runs never collide and nothing existing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import END_COL, OPEN_END
from tidemark.operators import reports, resends, scd2
from tidemark.plans import person
from tidemark.plans.reports import CENSUS_REPORT, SURVIVED
from tidemark.plans.tables import table
from tidemark.sinks import export, tables
from tidemark.sources import delimited, lines
from tidemark.sources.contracts import contract_schema
from tidemark.workspace import new_folder

# The ten feed columns of the reading feed, as exported and read back.
READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ratio", T.FloatType()),
        T.StructField("born", T.DateType()),
        T.StructField("seen", T.TimestampNTZType()),
        T.StructField("start_date", T.DateType()),
    ]
)


# ----------------------------------------------------------------------------- raw lines


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Check raw reading lines against the latest reading contract; accepted lines are
    written typed to the target, rejected ones with their reason to a quarantine table.
    Returns the quarantine table."""
    schema = contract_schema(table(spark, root, "feed_contracts"), "reading")
    checked = lines.check_lines(lines.data_lines(table(spark, root, "feed_lines")), schema)
    folder = new_folder(spark, "quarantine")
    db = tables.new_database(spark, folder)
    checked = tables.stage_parquet(checked, f"{folder}/checked")
    accepted = lines.typed_lines(checked.where(F.col("reason").isNull()).drop("reason"), schema)
    accepted.write.format("parquet").option("path", f"{folder}/readings").saveAsTable(f"{db}.readings")
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    rejected.write.format("parquet").option("path", f"{folder}/rejected").saveAsTable(f"{db}.rejected_lines")
    return spark.table(f"{db}.rejected_lines")


def raw_rejects_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw reading lines per landed file and reason, to spot broken deliveries."""
    schema = contract_schema(table(spark, root, "feed_contracts"), "reading")
    checked = lines.check_lines(lines.data_lines(table(spark, root, "feed_lines")), schema)
    rejected = checked.where(F.col("reason").isNotNull())
    return rejected.groupBy("file_name", "reason").agg(F.count("*").alias("rejected"))


# ----------------------------------------------------------------------------- exports


def export_reimport_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the ten reading feed columns as ``|``-delimited files with a header and read
    them back with the same schema; every value comes back exactly."""
    rows = table(spark, root, "readings").select(*READING_SCHEMA.fieldNames())
    path = new_folder(spark, "exports", "readings")
    export.export_delimited_with_header(rows, path, sep="|")
    return delimited.read_delimited(
        spark, path, READING_SCHEMA, sep="|", multi_line=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """The word list as comma-separated lines without a header; returns the lines written."""
    words = table(spark, root, "word_list")
    return export.export_csv(words, new_folder(spark, "exports", "words"))


def distinct_sorted_export(spark: SparkSession, root: str) -> DataFrame:
    """Distinct word-list rows sorted by the text id, written as comma-separated lines."""
    words = reports.sort_global(reports.distinct_rows(table(spark, root, "word_list")), "id")
    return export.export_csv(words, new_folder(spark, "exports", "words_sorted"))


def history_current_export(spark: SparkSession, root: str) -> DataFrame:
    """Open person versions as ``|``-delimited lines that read back exactly."""
    current = scd2.current_rows(table(spark, root, "person_history"))
    return export.export_history(current.select(*person.HISTORY_COLUMNS), new_folder(spark, "exports", "history"))


# ----------------------------------------------------------------------------- staging


def stage_parquet(spark: SparkSession, root: str, run_date=person.FIRST_RUN_DATE) -> DataFrame:
    """The whole history after merging the first day's batch, staged below a folder unique
    to this run and read back from there."""
    hist = person.history(spark, root)
    merged = scd2.merge_cdc(
        scd2.current_rows(hist), person.valid_day(spark, root, run_date), person.KEY, run_date, person.VALUES
    )
    whole = hist.where(F.col(END_COL) != F.lit(OPEN_END)).unionByName(merged)
    return tables.stage_parquet(whole, new_folder(spark, "staging", "person_history"))


# ----------------------------------------------------------------------------- report tables


def _census_report(spark: SparkSession, root: str) -> DataFrame:
    name, group_col, counted = CENSUS_REPORT
    return reports.count_by_group(table(spark, root, name), group_col, counted)


def configured_count_report(spark: SparkSession, root: str) -> DataFrame:
    """The configured report appended once to ``<table>_agg`` (created with text columns)."""
    folder = new_folder(spark, "reports")
    db = tables.new_database(spark, folder)
    return tables.append_report(_census_report(spark, root), f"{db}.{CENSUS_REPORT[0]}_agg")


def write_report_append(spark: SparkSession, root: str) -> DataFrame:
    """The configured report appended twice: every row appears twice."""
    folder = new_folder(spark, "reports")
    db = tables.new_database(spark, folder)
    target = f"{db}.{CENSUS_REPORT[0]}_agg"
    tables.append_report(_census_report(spark, root), target)
    return tables.append_report(_census_report(spark, root), target)


def survivor_report(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    column, value = SURVIVED
    return reports.count_report(table(spark, root, "passengers"), F.col(column) == F.lit(value), dimension)


def survival_reports(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Survivors by sex and by class, each written over its report table; run twice."""
    folder = new_folder(spark, "reports")
    db = tables.new_database(spark, folder)
    targets = {"sex": f"{db}.survival_by_gender", "pclass": f"{db}.survival_by_pclass"}
    for _ in range(runs):
        for dimension, target in targets.items():
            report = survivor_report(spark, root, dimension)
            tables.create_table(spark, target, report.schema)
            tables.overwrite_report(report, target)
    return spark.table(targets["sex"])


def overwrite_survival_by_class(spark: SparkSession, target: str, root: str, runs: int = 2) -> DataFrame:
    """Write the survivor report by class into the existing ``target`` by position,
    replacing its contents, ``runs`` times."""
    for _ in range(runs):
        tables.overwrite_report(survivor_report(spark, root, "pclass"), target)
    return spark.table(target)


# ----------------------------------------------------------------------------- resent files


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed reading files that repeat an earlier file under a new name."""
    return resends.resent_files(table(spark, root, "readings"), READING_SCHEMA.fieldNames())


def daily_station_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings per station and day of measurement, written to a report table.

    The whole report is written anew, so days reported before are restated when late readings land.
    """
    report = reports.daily_report(table(spark, root, "readings"), READING_SCHEMA.fieldNames(), "reading_id", "station", "seen", "qty", "landed_at")
    report = report.select("day", "station", F.col("rows").alias("readings"), "qty_sum", "late")
    folder = new_folder(spark, "reports", "daily_station_report")
    target = f"{tables.new_database(spark, folder)}.daily_station_report"
    tables.create_table(spark, target, report.schema)
    return tables.overwrite_report(report, target)
