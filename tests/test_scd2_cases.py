"""The merge rule case by case, on a small stock list whose keys have one, several or no open versions
(all articles are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tidemark.operators import scd2

OPEN = dt.date(9999, 12, 31)
R = dt.date(2025, 2, 20)
SPRING, AUTUMN, WINTER = dt.date(2024, 4, 2), dt.date(2024, 9, 30), dt.date(2025, 1, 7)
HISTORY = "sku string, shelf string, stock int, start_date__ date, end_date__ date"
BATCH = "sku string, shelf string, stock int, flag string"
VALUES = ["shelf", "stock"]

CLOSED = [("bolt-8", "A1", 40, SPRING, AUTUMN), ("lamp", "C3", 2, SPRING, WINTER), ("rope", None, 9, SPRING, AUTUMN)]
CURRENT = [
    ("bolt-8", "A2", 40, AUTUMN, OPEN),
    ("rope", None, 7, WINTER, OPEN),  # came back after a gap
    ("tape", "B1", None, SPRING, OPEN),
    ("tape", "B9", None, WINTER, OPEN),  # a second open version, left by an earlier fault
    (None, "Z0", 1, SPRING, OPEN),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def parts(spark, sent, flagged=True, stored=CURRENT + CLOSED):
    current = scd2.current_rows(spark.createDataFrame(stored, HISTORY))
    return current, scd2.valid_batch(spark.createDataFrame(sent, BATCH), "sku", VALUES, "flag" if flagged else None)


def closed(row):
    return (*row[:4], R)


BOLT, ROPE, TAPE, TAPE_2, NO_KEY = CURRENT
CASES = {
    "nothing sent": ([], CURRENT),
    "equal values": ([("bolt-8", "A2", 40, "u")], CURRENT),
    "equal values, NULL among them, under any marker": ([("rope", None, 7, None), ("bolt-8", "A2", 40, " d")], CURRENT),
    "changed value": ([("bolt-8", "A2", 39, "i")], [closed(BOLT), ("bolt-8", "A2", 39, R, OPEN), ROPE, TAPE, TAPE_2, NO_KEY]),
    "changed to NULL": ([("bolt-8", None, 40, "u")], [closed(BOLT), ("bolt-8", None, 40, R, OPEN), ROPE, TAPE, TAPE_2, NO_KEY]),
    "one of two open versions sent again": ([("tape", "B9", None, "u")], [BOLT, ROPE, closed(TAPE), TAPE_2, NO_KEY]),
    "deleted by key alone": ([("tape", None, None, "d")], [BOLT, ROPE, closed(TAPE), closed(TAPE_2), NO_KEY]),
    "key closed before comes back": ([("lamp", "C3", 2, "u")], [*CURRENT, ("lamp", "C3", 2, R, OPEN)]),
    "delete of a key without open version": ([("lamp", "C3", 2, "d"), ("saw", "D4", 1, "d")], CURRENT),
    "copies count once": ([("saw", "D4", 1, "i"), ("saw", "D4", 1, "i")], [*CURRENT, ("saw", "D4", 1, R, OPEN)]),
    "conflicting rows and NULL keys are left out": ([("rope", "A1", 1, "u"), ("rope", "A1", 2, "u"), (None, "Z0", 5, "u")], CURRENT),
}


@pytest.mark.parametrize("case", CASES)
def test_flagged_merge(spark, case):
    sent, want = CASES[case]
    current, valid = parts(spark, sent)
    for merged in (
        scd2.merge_cdc(current, valid, "sku", R, VALUES),
        scd2.merge(current, valid, "sku", R, VALUES, strategy="shuffle", hot_key_rows=None),
        scd2.merge(current, valid, "sku", R, VALUES, strategy="shuffle", hot_key_rows=1),
        scd2.merge_by_steps(current, valid, "sku", R, VALUES),
    ):
        assert_same_rows(rows(merged), want)


def test_unflagged_merge_deletes_nothing(spark):
    current, valid = parts(spark, [("rope", None, 7, "d"), ("bolt-8", "A2", 1, "d")], flagged=False)
    want = [closed(BOLT), ("bolt-8", "A2", 1, R, OPEN), ROPE, TAPE, TAPE_2, NO_KEY]
    assert_same_rows(rows(scd2.merge_upsert(current, valid, "sku", R, VALUES)), want)


def test_rejects_audit_and_summary(spark):
    sent = [("bolt-8", "A2", 40, "u"), ("rope", None, 8, "u"), ("tape", None, None, "d"), ("saw", "D4", 1, "i"), ("lamp", None, None, "d"),
            (None, "Z0", 1, "u"), ("nail", "E1", 1, "i"), ("nail", "E1", 2, "i")]
    current, valid = parts(spark, sent)
    rejected = scd2.rejected_rows(spark.createDataFrame(sent, BATCH), "sku", VALUES)
    assert_same_rows(rows(rejected.select("sku", "reason")), [(None, "null_key"), ("nail", "conflicting_repeat"), ("nail", "conflicting_repeat")])
    audit = scd2.change_audit(current, valid, "sku", VALUES)
    assert dict(rows(audit)) == {"bolt-8": "unchanged", "rope": "changed", "tape": "deleted", "saw": "new", "lamp": "ignored_delete"}
    want = {"carried": 0, "unchanged": 1, "changed": 1, "deleted": 1, "new": 1, "ignored_delete": 1, "rejected_rows": 3}
    assert dict(rows(scd2.merge_summary(audit, rejected))) == want


def test_shape_follows_the_measured_batch_and_runs_no_python(spark):
    current, valid = parts(spark, [("rope", None, 8, "u")])
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    small, large = scd2.merge_cdc(current, valid, "sku", R, VALUES), scd2.merge(current, valid, "sku", R, VALUES, broadcast_bytes=0)
    assert "BroadcastHashJoin" in plan(small) and "Window" in plan(large)
    assert "Python" not in plan(small) + plan(large) and "ArrowEval" not in plan(small) + plan(large)
    assert [r.sku for r in scd2.hot_keys(current, ["sku"], 1).collect()] == ["tape"]


def test_shapes_agree_on_the_feed_and_shuffle_the_open_slice_once(spark, root_small):
    from tidemark.plans import person

    current, valid = person.current(spark, root_small), person.valid_day(spark, root_small)
    by = lambda **how: scd2.merge(current, valid, "id", person.FIRST_RUN_DATE, person.VALUES, **how)
    shuffled = by(strategy="shuffle", hot_key_rows=None)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("person_history.parquet") == 2  # keyed and NULL-key rows, one scan each
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert_same_rows(rows(shuffled), rows(by(strategy="broadcast")))


def test_every_row_of_the_merge_names_its_branch(spark):
    sent = [("bolt-8", "A2", 1, "u"), ("rope", None, 7, "u"), ("tape", None, None, "d"), ("saw", "D4", 1, "i"), ("lamp", None, None, "d")]
    current, valid = parts(spark, sent)
    found = rows(scd2.merge_branches(current, valid, "sku", R, VALUES).select("sku", "branch", "end_date__"))
    want = [("bolt-8", "changed", R), ("bolt-8", "reopened", OPEN), ("rope", "unchanged", OPEN), ("tape", "deleted", R), ("tape", "deleted", R),
            ("saw", "new", OPEN), (None, "carried", OPEN)]
    assert_same_rows(found, want)
