"""Daily load jobs over a landing folder: full refresh, dated append and SCD2.

Every job reads the landing folder as a file stream with a checkpoint (see
:mod:`tidemark.streaming.files`), so each landed file is taken once and archived outside
the landing folder. One argument picks the load mode, as in a scheduler's job spec:

* ``"f"`` full refresh: the table becomes exactly the newly landed files;
* ``"i"`` dated append: the new files are added under the run date's year, month, day;
* ``"d"`` SCD2: the new files are the day's batch, merged into a history table.

Any other mode is refused before anything is read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import END_COL, OPEN_END, START_COL, as_date
from tidemark.functions.dates import stamp_run_date
from tidemark.operators import scd2
from tidemark.operators.history import repair, rolled_back, set_aside
from tidemark.operators.replay import replay
from tidemark.sinks import tables
from tidemark.sources.delimited import literal_path, read_by_header
from tidemark.streaming.files import append_files, file_stream, landing_day, name_stream, run_available

LOAD_MODES = ("d", "f", "i")
#: Table property that names the checkpoint of the stream that appends to a table.
FED_BY = "tidemark.fed_by"


@dataclass(frozen=True)
class Landing:
    """A landing folder and the state that makes its files consumed once.

    ``checkpoint`` keeps the stream's progress; ``archive`` receives consumed files and
    must lie outside ``folder``. ``schema`` types the files, whose fields bind by position.
    """

    folder: str
    schema: T.StructType
    checkpoint: str
    archive: str | None = None
    sep: str = "|"
    header: bool = True
    multi_line: bool = False
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return file_stream(
            spark, self.folder, self.schema, self.archive, self.sep, self.header, self.multi_line, **self.options
        )


@dataclass(frozen=True)
class Taken:
    """How many rows a load took from its landing folder, and how many of them it put aside."""

    delivered: int | None
    rejected: int | None = 0


def _refresh(spark: SparkSession, table: str) -> None:
    """Batches of a stream write through the stream's own session; drop this session's
    cached file listing of ``table`` so it sees the new files."""
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)


def check_mode(mode: str) -> str:
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    return mode


# ----------------------------------------------------------------------------- full refresh


def load_full_refresh(spark: SparkSession, landing: Landing, table: str, location: str) -> Taken:
    """Replace ``table`` with exactly the rows of the files landed since the last run, in
    one write. A run that finds no new file leaves the table as it was."""

    replaced = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        if spark.catalog.tableExists(table):
            batch.write.insertInto(table, overwrite=True)
        else:
            batch.write.format("parquet").option("path", location).saveAsTable(table)
        replaced.append(batch_id)

    run_available(landing.stream(spark), landing.checkpoint, replace)
    _refresh(spark, table)
    return Taken(spark.table(table).count() if replaced else 0)


# ----------------------------------------------------------------------------- dated append


def load_dated_append(spark: SparkSession, landing: Landing, table: str, location: str, run_date) -> Taken:
    """Append the rows of the newly landed files under ``run_date``'s ``load_year``,
    ``load_month`` and ``load_day`` partitions; earlier partitions are never rewritten.
    Nothing is deduplicated.

    The stream's file sink writes the rows and logs each batch with them, so a load stopped at
    any point and run again adds every file's rows once. That log belongs to one stream: a table
    fed by another checkpoint, or by other writers, is refused."""
    day = as_date(run_date)
    schema = T.StructType(
        [*landing.schema.fields]
        + [T.StructField(c, T.StringType(), True) for c in ("load_year", "load_month", "load_day")]
    )
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (load_year, load_month, load_day) "
            f"LOCATION '{location}' TBLPROPERTIES ('{FED_BY}' = '{landing.checkpoint}')"
        )
    fed_by = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(FED_BY)
    if fed_by != landing.checkpoint:
        raise ValueError(f"{table} is fed by {fed_by or 'other writers'}, not by the stream of {landing.checkpoint}")

    stamped = stamp_run_date(landing.stream(spark), F.lit(day)).drop("run_date")
    before = spark.table(table).count()
    append_files(stamped, location, landing.checkpoint, ["load_year", "load_month", "load_day"])
    _refresh(spark, table)
    return Taken(spark.table(table).count() - before)


def load_changing_feed(spark: SparkSession, landing: Landing, table: str, location: str, run_date) -> None:
    """Append the newly landed files under ``run_date`` when files of several contract versions land.

    Fields bind by each file's own header to ``landing.schema``, the newest version. A field that
    appears for the first time becomes a new column of the table, NULL in earlier rows, which are not
    rewritten.

    Every batch is a partition (``load_day``, ``batch``) that is pointed at a folder written for it, so
    a load that stops midway and runs again adds its files once.
    """
    day = as_date(run_date).isoformat()

    def add(files: DataFrame, batch_id: int) -> None:
        paths = [literal_path(r["path"]) for r in files.select("path").collect()]
        rows = read_by_header(spark, paths, landing.schema, landing.sep, landing.multi_line, **landing.options)
        folder = f"{location}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({tables.ddl(rows.schema)}, load_day string, batch string) "
            f"USING parquet PARTITIONED BY (load_day, batch) LOCATION '{location}/table'"
        )
        stored = {c.lower() for c in spark.table(table).columns}
        new = T.StructType([f for f in rows.schema.fields if f.name.lower() not in stored])
        if new.fields:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({tables.ddl(new)})")
        batch = _batch_name(landing, batch_id)
        # A batch that is delivered again keeps the day that it was first added under.
        earlier = [r["partition"] for r in spark.sql(f"SHOW PARTITIONS {table}").collect() if r["partition"].endswith(f"/batch={batch}")]
        first = earlier[0].split("/")[0].removeprefix("load_day=") if earlier else day
        spec = f"PARTITION (load_day = '{first}', batch = '{batch}')"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{folder}'")

    run_available(name_stream(spark, landing.folder, landing.archive), landing.checkpoint, add)
    _refresh(spark, table)


# ----------------------------------------------------------------------------- SCD2


@dataclass(frozen=True)
class HistoryTable:
    """A partitioned SCD2 history table and its side tables.

    ``staging`` is a folder below which each merge stages its rows in a subfolder of its
    own; ``quarantine`` is the table that receives rejected batch rows. ``view``, if given, is a view
    of the table for readers who must not see a load half published.
    """

    name: str
    location: str
    staging: str
    quarantine: str
    quarantine_location: str
    key: tuple[str, ...] = ("id",)
    flag_col: str | None = "flag"
    delete_value: str = scd2.DELETE_MARKER
    view: str | None = None


def _show(spark: SparkSession, history: HistoryTable, staged: str | None = None, ends: Iterable[dt.date] = ()) -> None:
    """Switch the view of ``history``, if it has one, to rows that are about to be published."""
    if history.view and (staged or not spark.catalog.tableExists(history.view)):
        tables.switch_view(spark, history.view, history.name, staged, ends)


def bootstrap_history(spark: SparkSession, history: HistoryTable, schema: T.StructType) -> None:
    """Create the empty history table (partitioned by ``end_date__``) when absent."""
    tables.create_history_table(spark, history.name, tables.history_schema(schema, history.flag_col), history.location)
    _show(spark, history)


def store_history(spark: SparkSession, history: HistoryTable, rows: DataFrame) -> None:
    """Create the history table from existing history rows (one write, all partitions)."""
    tables.store_partitioned(spark, history.name, rows, history.location)
    _show(spark, history)


def _note(spark: SparkSession, path: str, text: str) -> None:
    """Keep one line of text at ``path``."""
    spark.range(1).select(F.lit(text).alias("note")).coalesce(1).write.mode("append").parquet(path)


def _noted(spark: SparkSession, path: str) -> str | None:
    """The text kept at ``path``, or None if nothing was."""
    try:
        row = spark.read.schema("note string").parquet(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row["note"] if row else None


def _batch_name(landing: Landing, batch_id: int) -> str:
    """A batch's name, the same each time its stream delivers it."""
    return f"{hashlib.sha256(landing.checkpoint.encode()).hexdigest()[:16]}-{batch_id}"


def merge_day(
    spark: SparkSession,
    history: HistoryTable,
    delivered: DataFrame,
    run_date,
    flagged: bool = True,
    batch_id: str | None = None,
) -> DataFrame:
    """Validate one day's delivery, merge it, stage the result and publish it.

    1. Rejected rows (NULL key, conflicting repeats) go to the quarantine table first.
    2. The valid batch is merged into the open partition; rows already closed on the run
       date (an earlier run that day) are carried into the staged run-date partition.
    3. The merged rows are staged, partitioned by ``end_date__``, below a folder unique to
       this call; partitions ``run_date`` and ``9999-12-31`` are then pointed at the staged
       folders (no second write of the current slice).

    ``batch_id`` names a batch that may be delivered again after a failure. It keeps the run date
    that it was first merged under, whatever the date of the retry: the changes happened then, and
    partitions published before the failure carry that date. If its merge was staged before, the
    same folder is published again and nothing is merged; its rejected rows are quarantined once.
    Without it every call is a batch of its own.

    A run date earlier than a stored open start fails the staging job, before any publish.
    Returns the staged rows.
    """
    hist = spark.table(history.name)
    values = [c for c in hist.columns if c not in (*history.key, START_COL, END_COL)]
    flag = history.flag_col if flagged else None
    batch_folder = f"{history.staging}/{batch_id or uuid.uuid4().hex}"
    begun = _noted(spark, f"{batch_folder}/begun")
    retried = begun is not None
    if not retried:
        begun = f"{as_date(run_date).isoformat()} {dt.datetime.now(dt.timezone.utc):%Y-%m-%d %H:%M:%S.%f+00:00}"
        _note(spark, f"{batch_folder}/begun", begun)
    first_date, stamp = begun.split(" ", 1)
    day = as_date(first_date)
    done = _noted(spark, f"{batch_folder}/done")
    if done:
        _show(spark, history, done, (day, OPEN_END))
        tables.publish_history_partitions(spark, history.name, done, day)
        return spark.read.parquet(done)
    # Each attempt stages below a folder of its own, so nothing half-written is read or replaced.
    folder = f"{batch_folder}/{uuid.uuid4().hex}"
    # The delivery is parsed once; the checks and the merge read the staged copy.
    delivered = tables.stage_parquet(delivered, f"{folder}/delivered")

    rejected = scd2.rejected_rows(delivered, history.key, values, flag)
    quarantined = rejected.select(
        *delivered.columns, "reason", F.lit(day).alias("run_date__"), F.lit(stamp).cast("timestamp").alias("quarantined_at")
    )
    _refresh(spark, history.quarantine)
    before = retried and spark.catalog.tableExists(history.quarantine) and not (
        spark.table(history.quarantine).where(F.col("quarantined_at") == F.lit(stamp).cast("timestamp")).isEmpty()
    )
    if not before:
        tables.append_rows(quarantined, history.quarantine, history.quarantine_location)

    # The validated batch is staged once, as the merge reads it several times; its size is
    # measured while it is written and decides whether the merge broadcasts it.
    valid = scd2.valid_batch(delivered, history.key, values, flag)
    measured = Observation(f"batch_{uuid.uuid4().hex}")
    valid = tables.stage_parquet(valid.observe(measured, *scd2.size_metrics(valid)), f"{folder}/batch")
    shape = "broadcast" if scd2.size_from_metrics(measured.get, len(valid.columns)) <= scd2.BROADCAST_BYTES else "shuffle"
    current = scd2.current_rows(hist)
    current = current.withColumn(
        START_COL,
        F.when(
            F.col(START_COL) > F.lit(day),
            F.raise_error(F.lit(f"run date {day} precedes a stored start in {history.name}")),
        ).otherwise(F.col(START_COL)),
    )
    merged = scd2.merge(current, valid, history.key, day, values, flag, history.delete_value, strategy=shape)
    closed_today = hist.where(F.col(END_COL) == F.lit(day))
    staged = tables.stage_partitions(merged.unionByName(closed_today), f"{folder}/merged")
    _note(spark, f"{batch_folder}/done", staged)
    _show(spark, history, staged, (day, OPEN_END))
    tables.publish_history_partitions(spark, history.name, staged, day)
    return spark.read.parquet(staged)


def _taken(spark: SparkSession, history: HistoryTable, batches: list[str]) -> Taken:
    """What the named batches delivered, from the rows that their merges staged and quarantined."""
    delivered = rejected = 0
    for batch in batches:
        folder = _noted(spark, f"{history.staging}/{batch}/done").removesuffix("/merged")
        stamp = _noted(spark, f"{history.staging}/{batch}/begun").split(" ", 1)[1]
        delivered += spark.read.parquet(f"{folder}/delivered").count()
        rejected += spark.table(history.quarantine).where(F.col("quarantined_at") == F.lit(stamp).cast("timestamp")).count()
    return Taken(delivered, rejected)


def load_scd2(
    spark: SparkSession,
    landing: Landing,
    history: HistoryTable,
    run_date,
    flagged: bool = True,
) -> Taken:
    """Daily SCD2 load: the files landed since the last run are the batch of ``run_date``.

    The history table is created when absent, so the first batch loads as all inserts. A load
    that stopped midway is finished first, under its own run date, when the next one starts; the
    files that landed since are a batch of their own.
    """
    bootstrap_history(spark, history, landing.schema)
    merged = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_day(spark, history, batch, run_date, flagged, batch_id=_batch_name(landing, batch_id))
        merged.append(_batch_name(landing, batch_id))

    run_available(landing.stream(spark), landing.checkpoint, apply)
    for table in (history.name, history.quarantine):
        _refresh(spark, table)
    return _taken(spark, history, merged)


def run_load(
    spark: SparkSession,
    mode: str,
    landing: Landing,
    table: str,
    location: str,
    run_date=None,
    history: HistoryTable | None = None,
    flagged: bool = True,
) -> Taken:
    """Dispatch on the load mode; an unknown mode raises before anything is read."""
    check_mode(mode)
    if mode == "f":
        return load_full_refresh(spark, landing, table, location)
    if mode == "i":
        return load_dated_append(spark, landing, table, location, run_date)
    if history is None:
        raise ValueError("mode 'd' needs a history table")
    return load_scd2(spark, landing, history, run_date, flagged)


def stream_scd2(spark: SparkSession, landing: Landing, history: HistoryTable, flagged: bool = True) -> None:
    """SCD2 merge driven by the file stream: each batch of newly landed files is merged
    one landing day at a time, oldest first, the landing day being the run date.

    Progress lives in the landing checkpoint, so a stopped job restarts where it left off;
    a batch delivered again after a failure changes nothing, because the merge of a day
    already applied is a no-op.
    """
    bootstrap_history(spark, history, landing.schema)
    stream = landing.stream(spark).withColumn("landing_day__", landing_day())

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("landing_day__").distinct().orderBy("landing_day__").collect()]
        for day in days:
            rows = batch.where(F.col("landing_day__") == F.lit(day)).drop("landing_day__")
            merge_day(spark, history, rows, day, flagged, batch_id=f"{_batch_name(landing, batch_id)}-{day}")

    run_available(stream, landing.checkpoint, apply)
    for table in (history.name, history.quarantine):
        _refresh(spark, table)


def stream_late_scd2(
    spark: SparkSession, landing: Landing, history: HistoryTable, before: DataFrame, deliveries: str, day_col: str = "run_date"
) -> None:
    """SCD2 merge driven by the file stream when files land days late: each row counts from the run date
    in its ``day_col``, and versions published without it are corrected. A row without one counts from
    the day its file landed.

    ``before`` is the history as it stood before the first of these files; ``history`` starts as a copy of
    it. All landed rows are kept in the table ``deliveries``. A batch replays only the keys that it names
    and rewrites only the partitions that end on its earliest run date or later, so without late files
    that is the run date and the open partition, as in a daily load.

    The rejected rows of a run date are found again whenever rows of that date land, as a key may turn
    out to have been sent with two different rows. What a batch publishes does not depend on what an
    interrupted attempt at it had published, so a stopped load is simply started again.
    """
    (key,) = history.key
    values = [c for c in before.columns if c not in (key, START_COL, END_COL)]
    stream = landing.stream(spark).withColumn(day_col, F.coalesce(F.col(day_col), landing_day()))

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"{history.staging}/{uuid.uuid4().hex}"
        landed = tables.stage_parquet(batch, f"{folder}/landed")
        days = sorted(r[0] for r in landed.select(day_col).distinct().collect())
        if not days:
            return
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {deliveries} ({tables.ddl(landed.schema)}, batch string) "
            f"USING parquet PARTITIONED BY (batch) LOCATION '{history.staging}/deliveries'"
        )
        spec = f"PARTITION (batch = '{_batch_name(landing, batch_id)}')"
        spark.sql(f"ALTER TABLE {deliveries} ADD IF NOT EXISTS {spec} LOCATION '{folder}/landed'")
        spark.sql(f"ALTER TABLE {deliveries} {spec} SET LOCATION '{folder}/landed'")
        _refresh(spark, deliveries)

        named = landed.select(key).where(F.col(key).isNotNull()).distinct()
        reach = F.col(END_COL) >= F.lit(days[0])
        is_open = F.col(END_COL) == F.lit(OPEN_END)
        all_sent = spark.table(deliveries).drop("batch")
        sent = scd2.valid_batch(all_sent.join(named, key, "left_semi"), key, values, history.flag_col, by=(day_col,))
        earlier = before.where(reach).join(named, key, "left_semi")
        replayed = replay(earlier.where(is_open), sent, key, values, day_col, history.flag_col, history.delete_value)
        others = spark.table(history.name).where(reach).join(named, key, "left_anti")
        merged = others.unionByName(replayed.where(reach)).unionByName(earlier.where(~is_open))
        staged = tables.stage_partitions(merged, f"{folder}/merged")

        again = all_sent.where(F.col(day_col).isin(days))
        rejected = scd2.rejected_rows(again, key, values, history.flag_col, by=(day_col,))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {history.quarantine} ({tables.ddl(rejected.schema)}) "
            f"USING parquet PARTITIONED BY ({day_col}) LOCATION '{history.quarantine_location}'"
        )
        rejects = tables.stage_partitions(rejected, f"{folder}/rejected", day_col)

        ends = {e for e in tables.partition_ends(spark, history.name) if e >= days[0]} | tables.staged_dates(spark, staged)
        _show(spark, history, staged, ends)
        tables.publish_partitions(spark, history.name, staged, sorted(ends))
        tables.publish_partitions(spark, history.quarantine, rejects, days, day_col)

    run_available(stream, landing.checkpoint, apply)
    for table in (history.name, history.quarantine, deliveries):
        _refresh(spark, table)


# ----------------------------------------------------------------------------- mending a history


def roll_back_history(spark: SparkSession, history: HistoryTable, day, request: str) -> None:
    """Undo every load after ``day``: the table then holds what it held at the end of that day.

    The versions that were open then are staged first; the open partition is pointed at them, and
    partitions that end later are dropped from the table. Partitions up to ``day`` are not written,
    save those that hold a version which starts after it (one that ends before it starts).

    ``request`` names this rollback. If it stops midway, the same request finishes it from the
    staged rows; a rollback after further loads is a new request.
    """
    day = as_date(day)
    folder = f"{history.staging}/rollback-{request}"
    done = _noted(spark, f"{folder}/done")
    if done is None:
        stored = spark.table(history.name)
        start, end = F.col(START_COL), F.col(END_COL)
        inverted = stored.where((end <= F.lit(day)) & (start > F.lit(day))).select(END_COL).distinct()
        faulty = [r[0] for r in inverted.collect()]
        changed = stored.where((end > F.lit(day)) | end.isin(faulty)) if faulty else stored.where(end > F.lit(day))
        # Each attempt stages below a folder of its own, so nothing half-written is published.
        staged = tables.stage_partitions(rolled_back(changed, day), f"{folder}/{uuid.uuid4().hex}")
        done = json.dumps({"staged": staged, "rewritten": [d.isoformat() for d in faulty]})
        _note(spark, f"{folder}/done", done)
    plan = json.loads(done)
    later = [e for e in tables.partition_ends(spark, history.name) if day < e < OPEN_END]
    ends = [OPEN_END, *map(as_date, plan["rewritten"]), *later]
    _show(spark, history, plan["staged"], ends)
    tables.publish_partitions(spark, history.name, plan["staged"], ends)


def repair_history(spark: SparkSession, damaged: DataFrame, repaired: HistoryTable) -> None:
    """Write the mended rows of ``damaged`` as the new table ``repaired``, partitioned by ``end_date__``,
    and the rows that cannot be placed to its quarantine table.

    The damaged table stays as it is, so a repair that stops is started again with a new target, and
    readers move over once the result has been checked.
    """
    (key,) = repaired.key
    tables.append_rows(set_aside(damaged, key), repaired.quarantine, repaired.quarantine_location)
    store_history(spark, repaired, repair(damaged, key))
