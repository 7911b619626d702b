"""Named queries over the person feed: stored history ``person_history`` and delivered
batches ``person_batch`` (one batch per ``run_date``, key ``id``, flag ``flag``).

Each function takes ``(spark, root)`` where ``root`` holds the tables as Parquet, and
returns a DataFrame. Day-specific queries take the run date as a keyword argument; the
default is the first delivered day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import as_date, with_suffix
from tidemark.operators import history as hist
from tidemark.operators import scd2
from tidemark.operators.point_in_time import with_version_on_day
from tidemark.plans import loads
from tidemark.plans.tables import table
from tidemark.sinks import tables
from tidemark.workspace import new_folder

KEY = "id"
VALUES = ("name", "age", "address")
FLAG = "flag"
FIRST_RUN_DATE = "2024-03-01"
AS_OF_DAY = "2023-06-30"
HISTORY_COLUMNS = ("id", "name", "age", "address", "start_date__", "end_date__")
BATCH_COLUMNS = ("id", "name", "age", "address", "flag")
#: Web users are numbered by blocks of so many person ids, from a first id on.
FIRST_USER_ID, IDS_PER_USER = 100_000, 7


def history(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "person_history")


def batch(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "person_batch")


def day_batch(spark: SparkSession, root: str, run_date: str | dt.date) -> DataFrame:
    """Rows delivered for one run date."""
    return batch(spark, root).where(F.col("run_date") == F.lit(as_date(run_date)))


def valid_day(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE, flagged: bool = True) -> DataFrame:
    """The mergeable batch of one day; the unflagged form ignores and drops the flag."""
    return scd2.valid_batch(day_batch(spark, root, run_date), KEY, VALUES, FLAG if flagged else None)


def current(spark: SparkSession, root: str) -> DataFrame:
    return scd2.current_rows(history(spark, root))


# ----------------------------------------------------------------------------- merge


def scd2_current_rows(spark: SparkSession, root: str) -> DataFrame:
    return current(spark, root)


def scd2_merge_cdc(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.merge_cdc(current(spark, root), valid_day(spark, root, run_date), KEY, run_date, VALUES, FLAG)


def scd2_merge_upsert(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.merge_upsert(current(spark, root), valid_day(spark, root, run_date, flagged=False), KEY, run_date, VALUES)


# ----------------------------------------------------------------------------- steps


def columns_suffix(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return with_suffix(valid_day(spark, root, run_date).select(*BATCH_COLUMNS))


def join_align_full_outer(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.join_align_full_outer(current(spark, root), valid_day(spark, root, run_date).select(*BATCH_COLUMNS), KEY)


def rows_changed(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.rows_changed(current(spark, root), valid_day(spark, root, run_date).select(*BATCH_COLUMNS), KEY, VALUES)


def rows_unchanged(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.rows_unchanged(
        current(spark, root), valid_day(spark, root, run_date).select(*BATCH_COLUMNS), KEY, VALUES, FLAG
    )


def delete_keys(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.delete_keys(valid_day(spark, root, run_date), KEY, FLAG)


def scd2_carry_forward(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.carry_forward(current(spark, root), valid_day(spark, root, run_date), KEY)


def scd2_new_keys(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.new_keys(current(spark, root), valid_day(spark, root, run_date), KEY, run_date, FLAG)


def scd2_open_changed(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.open_changed(current(spark, root), valid_day(spark, root, run_date), KEY, run_date, VALUES, FLAG)


def scd2_close_changed(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.close_changed(current(spark, root), valid_day(spark, root, run_date), KEY, run_date, VALUES, FLAG)


def scd2_close_deleted(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.close_deleted(current(spark, root), valid_day(spark, root, run_date), KEY, run_date, FLAG)


def union_all(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.merge_by_steps(current(spark, root), valid_day(spark, root, run_date), KEY, run_date, VALUES, FLAG)


# ----------------------------------------------------------------------------- batch checks


def rejected_batch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows that cannot be merged, over all run dates."""
    rejected = scd2.rejected_rows(batch(spark, root), KEY, VALUES, FLAG, by=("run_date",))
    return rejected.select("file_name", "line_no", "run_date", *BATCH_COLUMNS, "reason")


def scd2_batch_validate(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows that cannot be merged, written to a new quarantine table (in a fresh
    database below the session's shared folder), which is returned."""
    folder = new_folder(spark, "quarantine", "person_batch")
    target = f"{tables.new_database(spark, folder)}.person_batch_rejects"
    tables.append_rows(rejected_batch_rows(spark, root), target, f"{folder}/person_batch_rejects")
    return spark.table(target)


def scd2_batch_collapse_copies(spark: SparkSession, root: str) -> DataFrame:
    """The mergeable batch of every run date."""
    return scd2.valid_batch(batch(spark, root), KEY, VALUES, FLAG, by=("run_date",))


def scd2_change_audit(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    return scd2.change_audit(current(spark, root), valid_day(spark, root, run_date), KEY, VALUES, FLAG)


def scd2_merge_summary(spark: SparkSession, root: str, run_date=FIRST_RUN_DATE) -> DataFrame:
    audit = scd2_change_audit(spark, root, run_date)
    rejected = scd2.rejected_rows(day_batch(spark, root, run_date), KEY, VALUES, FLAG)
    return scd2.merge_summary(audit, rejected)


# ----------------------------------------------------------------------------- history views


def history_as_of(spark: SparkSession, root: str, day=AS_OF_DAY) -> DataFrame:
    return hist.as_of(history(spark, root), day)


def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return hist.integrity_check(history(spark, root), KEY)


def history_changes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return hist.changes_per_day(history(spark, root))


def history_versions_per_key(spark: SparkSession, root: str) -> DataFrame:
    return hist.versions_per_key(history(spark, root), KEY)



def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose history has a period with no valid version (deleted, then back)."""
    return hist.gaps(history(spark, root), KEY)


def batch_rejects_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rejected delivered rows per run date and reason, for run monitoring."""
    return rejected_batch_rows(spark, root).groupBy("run_date", "reason").agg(F.count(F.lit(1)).alias("n"))


def history_changes_between_days(spark: SparkSession, root: str, first=AS_OF_DAY, second="2023-12-31") -> DataFrame:
    """Keys whose valid person versions differ between two days."""
    return hist.changes_between(history(spark, root), first, second, KEY)


def history_value_changes(spark: SparkSession, root: str) -> DataFrame:
    """Field-level audit: which value of which person changed on which day, from what to what."""
    return hist.value_changes(history(spark, root), VALUES, KEY)


def persons_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Head count over time: persons with a valid version, for each day on which versions start or end."""
    return hist.keys_per_day(history(spark, root), KEY, "persons")


# ----------------------------------------------------------------------------- mending and using the history


def history_remove_false_changes(spark: SparkSession, root: str) -> DataFrame:
    """The person history without changes that never happened, as a new table partitioned by end date."""
    folder = new_folder(spark, "cleaned", "person_history")
    cleaned = f"{tables.new_database(spark, folder)}.person_history"
    tables.store_partitioned(spark, cleaned, hist.without_false_changes(history(spark, root), KEY), f"{folder}/person_history")
    return spark.table(cleaned).select(*HISTORY_COLUMNS)


def _own_table(spark: SparkSession, purpose: str) -> loads.HistoryTable:
    """A history table that does not exist yet, in a fresh database below the session's shared folder."""
    folder = new_folder(spark, purpose, "person_history")
    database = tables.new_database(spark, folder)
    return loads.HistoryTable(
        name=f"{database}.person_history",
        location=f"{folder}/person_history",
        staging=f"{folder}/staging",
        quarantine=f"{database}.person_history_rejects",
        quarantine_location=f"{folder}/person_history_rejects",
    )


def history_repair(spark: SparkSession, root: str) -> DataFrame:
    """The mended person history, as a new table; rows that cannot be placed go to a quarantine
    table beside it."""
    repaired = _own_table(spark, "repair")
    loads.repair_history(spark, history(spark, root), repaired)
    return spark.table(repaired.name).select(*HISTORY_COLUMNS)


def history_rollback(spark: SparkSession, root: str, day=AS_OF_DAY) -> DataFrame:
    """The person history as it stood at the end of ``day``: a copy of the table, rolled back."""
    copy = _own_table(spark, "rollback")
    loads.store_history(spark, copy, history(spark, root))
    loads.roll_back_history(spark, copy, day, request="copy")
    return spark.table(copy.name).select(*HISTORY_COLUMNS)


def events_with_person_version(spark: SparkSession, root: str) -> DataFrame:
    """Every web event with the person's values as they were on the day of the event."""
    # Rounded down, for ids below the first one too.
    user = F.expr(f"({KEY} - {FIRST_USER_ID} - pmod({KEY} - {FIRST_USER_ID}, {IDS_PER_USER})) div {IDS_PER_USER}")
    versions = history(spark, root).withColumn("user_id", user)
    events = table(spark, root, "events").select("event_id", "ts", "user_id", "event_type", "value")
    dated = events.withColumn("day", F.to_date("ts"))
    return with_version_on_day(dated, versions, "user_id", "day", ("id", "name", "age", "address", "start_date__")).drop("day")
