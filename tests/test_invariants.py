"""Seeded random batch sequences merged day by day, checked against a plain-Python model
and against the laws of a Type 2 history."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_same_rows
from tidemark.functions.columns import OPEN_END
from tidemark.operators import scd2

SCHEMA = "id int, name string, age int, address string, start_date__ date, end_date__ date"
BATCH = "id int, name string, age int, address string, flag string"
VALUES = ["name", "age", "address"]


def model_day(history, batch, day, flagged=True):
    """The merge rule for one day, row by row."""
    groups = {}
    for r in batch:
        if r[0] is None:
            continue
        key = r if flagged else r[:4]
        groups.setdefault(r[0], set()).add(key)
    valid = {k: next(iter(v)) for k, v in groups.items() if len(v) == 1}
    out, matched = [], set()
    for h in history:
        if h[5] != OPEN_END or h[0] is None or h[0] not in valid:
            out.append(h)
            continue
        b = valid[h[0]]
        delete = flagged and b[4] == "d"
        if not delete and tuple(h[1:4]) == tuple(b[1:4]):
            out.append(h)
            matched.add(h[0])
        else:
            out.append((*h[:5], day))
    for k, b in valid.items():
        if (flagged and b[4] == "d") or k in matched:
            continue
        out.append((k, b[1], b[2], b[3], day, OPEN_END))
    return out


def random_batch(rng, keys):
    # Names, ages and addresses are made up for the test.
    names = ["Ann", "Bob", None, "", " Ann"]
    flags = ["i", "u", "d", "D", None, " d"]
    rows = []
    for k in rng.sample(keys, k=min(len(keys), rng.randint(0, 6))):
        row = (k, rng.choice(names), rng.choice([1, 2, None]), rng.choice(["N", None]), rng.choice(flags))
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
        if rng.random() < 0.1:
            rows.append((k, "other", 9, "Z", "u"))
    if rng.random() < 0.3:
        rows.append((None, "Nobody", 1, "X", "i"))
    return rows


def spark_day(spark, history, batch, day, flagged, strategy="auto"):
    hist = spark.createDataFrame(history, SCHEMA)
    raw = spark.createDataFrame(batch, BATCH)
    valid = scd2.valid_batch(raw, "id", VALUES, "flag" if flagged else None)
    current = scd2.current_rows(hist)
    # "hot" is the keyed-shuffle shape with every key that has an open row split off as hot.
    shape, hot = ("shuffle", 0) if strategy == "hot" else (strategy, scd2.HOT_KEY_ROWS)
    merged = scd2.merge(current, valid, "id", day, VALUES, "flag" if flagged else None, strategy=shape, hot_key_rows=hot)
    closed = [h for h in history if h[5] != OPEN_END]
    return closed + [tuple(r) for r in merged.collect()]


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "hot"])
@pytest.mark.parametrize("seed,flagged", [(1, True), (2, False), (3, True)])
def test_random_days_match_the_model(spark, seed, flagged, strategy):
    rng = random.Random(seed)
    keys = list(range(1, 9))
    start = dt.date(2024, 1, 1)
    history = [(1, "Ann", 1, "N", start, OPEN_END), (2, "Bob", 2, None, start, OPEN_END), (None, "Ghost", 1, "X", start, OPEN_END)]
    expected = list(history)
    for i in range(5):
        day = start + dt.timedelta(days=i + 1)
        batch = random_batch(rng, keys)
        expected = model_day(expected, batch, day, flagged)
        history = spark_day(spark, history, batch, day, flagged, strategy)
        assert_same_rows(history, expected, f"day {day}")
        keyed = [h for h in history if h[0] is not None]
        open_keys = [h[0] for h in keyed if h[5] == OPEN_END]
        assert len(open_keys) == len(set(open_keys)), "two open rows for a key"
        for k in set(h[0] for h in keyed):
            spans = sorted((h[4], h[5]) for h in keyed if h[0] == k and h[4] < h[5])
            assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:])), f"overlap for {k}"
        replay = spark_day(spark, history, batch, day, flagged, strategy)
        assert_same_rows(replay, history, "replaying a day changes nothing")
