"""Daily loads end to end over a landing folder the test fills (people made up for the test)."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tidemark.functions.columns import OPEN_END
from tidemark.plans import loads
from tidemark.sinks import tables

PERSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("flag", T.StringType()),
    ]
)
HEADER = "id|name|age|address|flag\n"


def setup(spark, tmp_path):
    base = str(tmp_path / uuid.uuid4().hex)
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{base}/db'")
    landing = loads.Landing(f"{base}/landing", PERSON, f"{base}/checkpoint", f"{base}/archive", multi_line=True)
    history = loads.HistoryTable(
        name=f"{db}.person", location=f"{base}/history", staging=f"{base}/staging",
        quarantine=f"{db}.person_quarantine", quarantine_location=f"{base}/quarantine",
    )
    os.makedirs(f"{base}/landing", exist_ok=True)
    return base, landing, history, db


def deliver(base, name, body):
    with open(os.path.join(base, "landing", name), "w", encoding="utf-8") as f:
        f.write(HEADER + body)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_multi_day_same_day_and_delete_everything(spark, tmp_path):
    base, landing, history, _ = setup(spark, tmp_path)
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 4)
    deliver(base, "p1.psv", '1|Ann|30|"North|1"|i\n2|Bob|40||i\n3|Cy|50|West|d\n|Nobody|1|X|i\n')
    loads.load_scd2(spark, landing, history, d1)
    assert_same_rows(rows(spark.table(history.name)), [(1, "Ann", 30, "North|1", d1, OPEN_END), (2, "Bob", 40, None, d1, OPEN_END)])
    assert spark.table(history.quarantine).count() == 1

    loads.load_scd2(spark, landing, history, d2)  # nothing new: no change
    assert spark.table(history.name).count() == 2

    deliver(base, "p2.psv", "1|Ann|31|North|u\n")
    loads.load_scd2(spark, landing, history, d2)
    deliver(base, "p3.psv", "2|Bob|41||u\n")
    loads.load_scd2(spark, landing, history, d2)  # second run on the same day keeps the first run's closed rows
    assert_same_rows(
        rows(spark.table(history.name)),
        [
            (1, "Ann", 30, "North|1", d1, d2), (1, "Ann", 31, "North", d2, OPEN_END),
            (2, "Bob", 40, None, d1, d2), (2, "Bob", 41, None, d2, OPEN_END),
        ],
    )
    deliver(base, "p4.psv", "1||||d\n2||||d\n")
    loads.load_scd2(spark, landing, history, d3)
    out = rows(spark.table(history.name))
    assert not [r for r in out if r[5] == OPEN_END]
    assert len(out) == 4
    # partitions other than the run date and the open one keep their rows
    assert spark.table(history.name).where(F.col("end_date__") == F.lit(d2)).count() == 2


def test_run_date_before_a_stored_start_is_refused(spark, tmp_path):
    base, landing, history, _ = setup(spark, tmp_path)
    deliver(base, "p1.psv", "1|Ann|30|North|i\n")
    loads.load_scd2(spark, landing, history, dt.date(2024, 3, 5))
    deliver(base, "p2.psv", "1|Ann|31|North|u\n")
    with pytest.raises(Exception):
        loads.load_scd2(spark, landing, history, dt.date(2024, 3, 1))
    assert rows(spark.table(history.name)) == [(1, "Ann", 30, "North", dt.date(2024, 3, 5), OPEN_END)]


def test_full_refresh_takes_only_new_files(spark, tmp_path):
    base, landing, _, db = setup(spark, tmp_path)
    target = f"{db}.snapshot"
    deliver(base, "a.psv", "1|Ann|30|North|i\n1|Ann|30|North|i\n")
    loads.run_load(spark, "f", landing, target, f"{base}/snapshot")
    assert spark.table(target).count() == 2
    loads.run_load(spark, "f", landing, target, f"{base}/snapshot")  # no new file: unchanged
    assert spark.table(target).count() == 2
    deliver(base, "b.psv", "2|Bob|40|South|u\n")
    loads.run_load(spark, "f", landing, target, f"{base}/snapshot")
    assert rows(spark.table(target)) == [(2, "Bob", 40, "South", "u")]


def test_dated_append_keeps_earlier_days(spark, tmp_path):
    base, landing, _, db = setup(spark, tmp_path)
    target = f"{db}.daily"
    deliver(base, "a.psv", "1|Ann|30|North|i\n")
    loads.run_load(spark, "i", landing, target, f"{base}/daily", run_date="2024-03-01")
    deliver(base, "b.psv", "1|Ann|30|North|i\n")
    loads.run_load(spark, "i", landing, target, f"{base}/daily", run_date="2024-03-09")
    got = sorted(rows(spark.table(target).select("id", "load_year", "load_month", "load_day")))
    assert got == [(1, "2024", "03", "01"), (1, "2024", "03", "09")]


def test_dated_append_stopped_before_its_commit_adds_rows_once(spark, tmp_path):
    base, landing, _, db = setup(spark, tmp_path)
    target = f"{db}.daily"
    deliver(base, "a.psv", "1|Ann|30|North|i\n")
    loads.run_load(spark, "i", landing, target, f"{base}/daily", run_date="2024-03-01")
    commits = Path(landing.checkpoint) / "commits"
    for name in ("0", ".0.crc"):
        (commits / name).unlink(missing_ok=True)
    deliver(base, "b.psv", "2|Bob|40|South|i\n")
    loads.run_load(spark, "i", landing, target, f"{base}/daily", run_date="2024-03-02")
    got = sorted(rows(spark.table(target).select("id", "load_day")))
    assert got == [(1, "01"), (2, "02")]
    other = dataclasses.replace(landing, checkpoint=f"{landing.checkpoint}-other")
    with pytest.raises(ValueError, match="fed by"):
        loads.run_load(spark, "i", other, target, f"{base}/daily", run_date="2024-03-03")


def test_unknown_mode_is_refused(spark, tmp_path):
    base, landing, _, db = setup(spark, tmp_path)
    with pytest.raises(ValueError):
        loads.run_load(spark, "x", landing, f"{db}.t", f"{base}/t")


def test_file_stream_takes_each_file_once_across_restarts(spark, tmp_path):
    from tidemark.streaming import files as streams

    base, landing, _, _ = setup(spark, tmp_path)
    out = f"{base}/ingested"
    deliver(base, "a.psv", "1|Ann|30|North|i\n1|Ann|30|North|i\n")
    streams.ingest_files(spark, f"{base}/landing", f"{base}/landing", PERSON, out, f"{base}/ck", f"{base}/arch")
    streams.ingest_files(spark, f"{base}/landing", f"{base}/landing", PERSON, out, f"{base}/ck", f"{base}/arch")
    deliver(base, "b.psv", "2|Bob|40|South|u\n")
    streams.ingest_files(spark, f"{base}/landing", f"{base}/landing", PERSON, out, f"{base}/ck", f"{base}/arch")
    got = sorted((r.file_name, r.id) for r in spark.read.parquet(out).collect())
    assert got == [("a.psv", 1), ("a.psv", 1), ("b.psv", 2)]


def test_rewrite_publish_matches_repointed_publish(spark, tmp_path):
    from tidemark.sinks import tables

    base = str(tmp_path / "publish")
    schema = "id bigint, v string, start_date__ date, end_date__ date"
    day = dt.date(2024, 3, 1)
    stored = [(1, "a", dt.date(2024, 1, 1), OPEN_END), (2, "b", dt.date(2024, 1, 1), dt.date(2024, 2, 1))]
    staged_rows = [(1, "a", dt.date(2024, 1, 1), day), (1, "a2", day, OPEN_END)]
    results = []
    for i, publish in enumerate(("repoint", "rewrite")):
        name = f"pub_{uuid.uuid4().hex[:8]}"
        tables.store_partitioned(spark, name, spark.createDataFrame(stored, schema), f"{base}/{i}/table")
        staged = spark.createDataFrame(staged_rows, schema)
        if publish == "repoint":
            path = tables.stage_partitions(staged, f"{base}/{i}/staged")
            tables.publish_history_partitions(spark, name, path, day)
            tables.publish_history_partitions(spark, name, path, day)  # a retry changes nothing
        else:
            tables.overwrite_history_partitions(spark, name, tables.stage_parquet(staged, f"{base}/{i}/staged"), day)
        results.append(rows(spark.table(name)))
    assert_same_rows(results[0], results[1])
    assert_same_rows(results[0], staged_rows + [stored[1]])


def _small_feed(spark, tmp_path):
    """A landing folder with one file, and an empty history, all made up for the test."""
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.psv").write_text("id|name|flag\n1|Ada|i\n2|Bo|i\n|Nobody|i\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("flag", T.StringType())])
    db = tables.new_database(spark, f"{tmp_path}/db")
    history = loads.HistoryTable(f"{db}.h", f"{tmp_path}/h", f"{tmp_path}/staging", f"{db}.q", f"{tmp_path}/q")
    return loads.Landing(str(folder), schema, f"{tmp_path}/checkpoint"), history, folder


def test_old_files_are_taken(spark, tmp_path):
    landing, _, folder = _small_feed(spark, tmp_path)
    (folder / "b.psv").write_text("id|name|flag\n3|Cy|i\n")
    os.utime(folder / "b.psv", (1_500_000_000, 1_500_000_000))
    db = tables.new_database(spark, f"{tmp_path}/full")
    loads.load_full_refresh(spark, landing, f"{db}.t", f"{tmp_path}/t")
    assert spark.table(f"{db}.t").count() == 4


def _stop_after(real):
    def stop(*args, **kwargs):
        real(*args, **kwargs)
        raise RuntimeError("stopped")

    return stop


def _stop_after_first_partition(real):
    def stop(spark, table, staged, ends):
        real(spark, table, staged, list(ends)[:1])
        raise RuntimeError("stopped")

    return stop


STOPS = [("append_rows", _stop_after), ("stage_partitions", _stop_after), ("publish_partitions", _stop_after_first_partition), ("publish_partitions", _stop_after)]


@pytest.mark.parametrize("step, stopped", STOPS)
def test_load_stopped_and_retried_the_next_day_keeps_both_dates(spark, tmp_path, monkeypatch, step, stopped):
    landing, history, folder = _small_feed(spark, tmp_path)
    loads.load_scd2(spark, landing, history, "2024-03-01")
    (folder / "b.psv").write_text("id|name|flag\n1|Ada B.|u\n2||d\n|Nobody|i\n")
    with monkeypatch.context() as broken:
        broken.setattr(tables, step, stopped(getattr(tables, step)))
        with pytest.raises(Exception, match="stopped"):
            loads.load_scd2(spark, landing, history, "2024-03-02")
    (folder / "c.psv").write_text("id|name|flag\n1|Ada C.|u\n|Nobody|i\n")
    loads.load_scd2(spark, landing, history, "2024-03-03")
    found = sorted((r.id, r.name, str(r.start_date__), str(r.end_date__)) for r in spark.table(history.name).collect())
    assert found == [
        (1, "Ada", "2024-03-01", "2024-03-02"),
        (1, "Ada B.", "2024-03-02", "2024-03-03"),
        (1, "Ada C.", "2024-03-03", "9999-12-31"),
        (2, "Bo", "2024-03-01", "2024-03-02"),
    ]
    assert sorted(str(r[0]) for r in spark.table(history.quarantine).select("run_date__").collect()) == ["2024-03-01", "2024-03-02", "2024-03-03"]


@pytest.mark.parametrize("step", ["append_rows", "stage_partitions", "publish_history_partitions"])
def test_interrupted_merge_ends_as_if_it_never_stopped(spark, tmp_path, monkeypatch, step):
    landing, history, folder = _small_feed(spark, tmp_path)
    loads.load_scd2(spark, landing, history, "2024-03-01")
    (folder / "b.psv").write_text("id|name|flag\n1|Ada B.|u\n2||d\n|Nobody|i\n")
    real = getattr(tables, step)

    def stop_after(*args, **kwargs):
        real(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(tables, step, stop_after)
        with pytest.raises(Exception, match="stopped"):
            loads.load_scd2(spark, landing, history, "2024-03-02")
    loads.load_scd2(spark, landing, history, "2024-03-02")
    found = sorted((r.id, r.name, str(r.start_date__), str(r.end_date__)) for r in spark.table(history.name).collect())
    assert found == [
        (1, "Ada", "2024-03-01", "2024-03-02"),
        (1, "Ada B.", "2024-03-02", "9999-12-31"),
        (2, "Bo", "2024-03-01", "2024-03-02"),
    ]
    assert spark.table(history.quarantine).count() == 2


def test_unreadable_staging_leaves_the_table(spark, tmp_path):
    landing, history, _ = _small_feed(spark, tmp_path)
    loads.load_scd2(spark, landing, history, "2024-03-01")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.publish_history_partitions(spark, history.name, f"{tmp_path}/nothing", "2024-03-01")
    assert spark.table(history.name).count() == 2


def test_changing_feed_gains_a_column_and_adds_files_once(spark, tmp_path, monkeypatch):
    db = tables.new_database(spark, str(tmp_path))
    schema = T.StructType.fromDDL("id long, name string, city string")
    landing = loads.Landing(f"{tmp_path}/landing", schema, f"{tmp_path}/progress")
    load = lambda day: loads.load_changing_feed(spark, landing, f"{db}.people", f"{tmp_path}/people", day)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1.csv").write_text("id|name\n1|Ada\n1|Ada\n")
    load("2024-03-01")
    assert spark.table(f"{db}.people").columns == ["id", "name", "load_day", "batch"]
    (tmp_path / "landing" / "2.csv").write_text("city|name|id\nRome|Bo|2\n")
    (tmp_path / "landing" / "3.csv").write_text("name|id\nCy|3\n")
    # The load stops after its rows are in the table, before the stream notes the batch as done.
    real = spark.__class__.sql

    def stop(self, text, *args, **kwargs):
        done = real(self, text, *args, **kwargs)
        if "SET LOCATION" in text:
            raise RuntimeError("stopped")
        return done

    monkeypatch.setattr(spark.__class__, "sql", stop)
    with pytest.raises(Exception, match="stopped"):
        load("2024-03-02")
    monkeypatch.undo()
    load("2024-03-03")
    load("2024-03-04")
    found = spark.table(f"{db}.people").select("id", "name", "city", "load_day").collect()
    want = [(1, "Ada", None, "2024-03-01")] * 2 + [(2, "Bo", "Rome", "2024-03-02"), (3, "Cy", None, "2024-03-02")]
    assert sorted(map(tuple, found)) == want


def test_changing_feed_takes_file_names_as_they_are(spark, tmp_path):
    db = tables.new_database(spark, str(tmp_path))
    landing = loads.Landing(f"{tmp_path}/landing", T.StructType.fromDDL("id long, name string"), f"{tmp_path}/progress")
    (tmp_path / "landing").mkdir()
    names = ["a[1].csv", "a{1}.csv", "a*.csv", "a%20b.csv", "a b.csv", "ab.csv"]
    for i, name in enumerate(names):
        (tmp_path / "landing" / name).write_text(f"id|name\n{i}|Ada\n")
    loads.load_changing_feed(spark, landing, f"{db}.people", f"{tmp_path}/people", "2024-03-01")
    assert sorted(r["id"] for r in spark.table(f"{db}.people").collect()) == list(range(len(names)))
