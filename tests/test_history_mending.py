"""Histories with faults, made up at random: repair, rollback, changes, counts and the version of a day."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark.functions.columns import OPEN_END
from tidemark.operators.point_in_time import with_version_on_day
from tidemark.operators.resends import resent_files
from tidemark.plans import loads
from tidemark.sinks import tables

SCHEMA = "id int, name string, age int, start_date__ date, end_date__ date"
FIRST = dt.date(2024, 1, 1)


def day(n):
    return FIRST + dt.timedelta(days=n)


def faulty(seed, keys=12, rows=140):
    rng = random.Random(seed)
    out = []
    for _ in range(rows):
        start = rng.randrange(12)
        end = OPEN_END if rng.random() < 0.2 else day(start + rng.randint(-1, 6))
        out.append((rng.choice([None, *range(keys)]), rng.choice(["a", "A", "", None]), rng.choice([None, 1]), day(start), end))
    return out + out[:9]


def valid(rows, on):
    return [r for r in rows if r[3] <= on < r[4]]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_version_of_the_day_comes_once_per_fact(spark):
    rng = random.Random(3)
    rows = faulty(3, keys=9) + [(5, "hot", n, day(n), day(n + 1)) for n in range(12)]
    facts = [(i, rng.choice([None, 5, 5, 5, *range(11)]), rng.choice([None, *map(day, range(-1, 20))]), "x") for i in range(400)]
    facts += facts[:20]
    asked = spark.createDataFrame(facts, "fact int, id int, on_day date, age_ string")
    found = with_version_on_day(asked, spark.createDataFrame(rows, SCHEMA), "id", "on_day", ["name", "age", "start_date__"])
    want = []
    for fact in facts:
        now = [r for r in set(rows) if None not in fact[1:3] and r[0] == fact[1] and r[3] <= fact[2] < r[4]]
        want.append((*fact, len(now), *(now[0][1:4] if len(now) == 1 else (None,) * 3)))
    assert_same_rows(rows_of(found), want)
    assert {0, 1, 2} <= {w[4] for w in want}
    with pytest.raises(ValueError, match="name"):
        with_version_on_day(asked.withColumnRenamed("age_", "name"), spark.createDataFrame(rows, SCHEMA), "id", "on_day", ["name"])


def test_rollback_touches_later_partitions_only(spark, tmp_path, monkeypatch):
    rows = [r for r in faulty(5) if r[3] <= r[4]] + [(1, "odd", 1, day(9), day(3))]
    table = f"rolled_{uuid.uuid4().hex[:8]}"
    history = loads.HistoryTable(table, f"{tmp_path}/h", f"{tmp_path}/staging", f"{table}_q", f"{tmp_path}/q")
    loads.store_history(spark, history, spark.createDataFrame(rows, SCHEMA))
    where = lambda: {r.end_date__: r.path for r in spark.table(table).groupBy("end_date__").agg(F.min("_metadata.file_path").alias("path")).collect()}
    before, until = where(), day(6)

    publish = tables.publish_partitions

    def stop(spark, name, staged, ends):
        publish(spark, name, staged, list(ends)[:1])
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(tables, "publish_partitions", stop)
        with pytest.raises(RuntimeError):
            loads.roll_back_history(spark, history, until, "a")
    loads.roll_back_history(spark, history, until, "a")
    want = [(*r[:4], OPEN_END if r[4] > until else r[4]) for r in rows if r[3] <= until]
    assert_same_rows(rows_of(spark.table(table)), want)
    after = where()
    assert max(e for e in after if e != OPEN_END) <= until
    assert all(after[e] == before[e] for e in after if e not in (OPEN_END, day(3)))
    loads.roll_back_history(spark, history, until, "b")
    assert_same_rows(rows_of(spark.table(table)), want)


def test_resent_files_are_told_by_their_rows(spark):
    t = lambda n: dt.datetime(2024, 3, 1, n)
    a, b, c = (1, "x", None), (2, None, "x"), (2, "x", None)
    files = {"b": (t(2), [a, b, b]), "a_resend": (t(1), [b, a]), "c": (t(3), [a, c]), "part": (t(4), [a]), "d": (t(1), [a, b]), "e": (t(5), [c, a, a])}
    rows = [(name, landed, *row) for name, (landed, own) in files.items() for row in own]
    feed = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, k int, u string, v string")
    got = rows_of(resent_files(feed, ["k", "u", "v"]))
    assert_same_rows(got, [("b", "a_resend", 3), ("d", "a_resend", 2), ("e", "c", 3)])
