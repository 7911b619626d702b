"""Replaying the batches of many days at once against merging them day by day (people made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tests.test_invariants import model_day
from tests.test_loads import PERSON, deliver, rows, setup
from tidemark.functions.columns import OPEN_END
from tidemark.operators import scd2
from tidemark.operators.replay import replay
from tidemark.plans import loads

HISTORY = "id long, name string, age int, address string, start_date__ date, end_date__ date"
SENT = "run_date date, id long, name string, age int, address string, flag string"
VALUES = ("name", "age", "address")


@pytest.mark.parametrize("seed", range(3))
def test_equals_merging_day_by_day(spark, seed):
    rng = random.Random(seed)
    day = lambda n: dt.date(2024, 5, 1) + dt.timedelta(days=n)
    person = lambda: (rng.choice(["Ida", "Ole", None]), rng.choice([7, None]), "Quay")
    # Keys with no, one or several open versions, repeated rows, rows without a key, a start after the batches.
    stored = [(rng.choice([None, *range(12)]), *person(), day(rng.randint(-9, 6)), OPEN_END) for _ in range(20)]
    stored += stored[:2]
    sent = [(day(rng.randrange(6)), rng.choice([None, *range(20)]), *person(), rng.choice(["d", "u", "D", None])) for _ in range(150)]
    want = stored
    for n in range(6):
        want = model_day(want, [r[1:] for r in sent if r[0] == day(n)], day(n), True)
    valid = scd2.valid_batch(spark.createDataFrame(sent, SENT), "id", VALUES, "flag", by=("run_date",))
    got = replay(spark.createDataFrame(stored, HISTORY), valid, "id", VALUES)
    assert_same_rows(rows(got), want, f"seed {seed}")


def test_a_late_file_corrects_published_versions(spark, tmp_path):
    base, landing, history, db = setup(spark, tmp_path)
    d1, d2, d3 = (dt.date(2024, 5, n) for n in (1, 2, 3))
    before = spark.createDataFrame([(1, "Ida", 7, "Quay", dt.date(2020, 1, 1), OPEN_END)], HISTORY)
    loads.store_history(spark, history, before)
    schema = T.StructType([*PERSON.fields, T.StructField("run_date", T.DateType())])
    landing = loads.Landing(landing.folder, schema, landing.checkpoint, landing.archive, multi_line=True)
    load = lambda: loads.stream_late_scd2(spark, landing, history, before, f"{db}.deliveries")

    def land(name, body):
        deliver(base, name, body)
        path = f"{base}/landing/{name}"
        text = open(path, encoding="utf-8").read().replace("flag\n", "flag|run_date\n", 1)
        open(path, "w", encoding="utf-8").write(text)

    land("a.psv", f"1|Ida|9|Quay|u|{d3}\n2|Ole|5|Pier|i|{d3}\n")
    load()
    # A day before: the first person had another age in between, the second was there already.
    land("b.psv", f"1|Ida|8|Quay|u|{d2}\n2|Ole|5|Pier|i|{d1}\n")
    load()
    corrected = [
        (1, "Ida", 7, "Quay", dt.date(2020, 1, 1), d2), (1, "Ida", 8, "Quay", d2, d3), (1, "Ida", 9, "Quay", d3, OPEN_END),
        (2, "Ole", 5, "Pier", d1, OPEN_END),
    ]
    assert_same_rows(rows(spark.table(history.name)), corrected)
    # A second, different row for a day takes that day's change back and puts both rows aside.
    land("c.psv", f"1|Ida|80|Quay|u|{d2}\n")
    load()
    load()
    assert_same_rows(
        rows(spark.table(history.name)),
        [(1, "Ida", 7, "Quay", dt.date(2020, 1, 1), d3), (1, "Ida", 9, "Quay", d3, OPEN_END), corrected[3]],
    )
    assert sorted(r["age"] for r in spark.table(history.quarantine).collect()) == [8, 80]
