"""What readers of a history's view see while a load is being published (people made up for the test)."""

from __future__ import annotations

import dataclasses
import datetime as dt

from tests.compare import assert_same_rows
from tests.test_loads import deliver, rows, setup
from tidemark.functions.columns import OPEN_END
from tidemark.plans import loads
from tidemark.sinks import tables

D1, D2, D3 = (dt.date(2024, 5, n) for n in (1, 2, 3))


def test_readers_see_all_of_a_load_or_nothing(spark, tmp_path, monkeypatch):
    base, landing, history, db = setup(spark, tmp_path)
    history = dataclasses.replace(history, view=f"{db}.person_now")
    publish, seen = tables.publish_partitions, []

    def watched(session, name, staged, ends):
        for end in ends:
            publish(session, name, staged, [end])
            # A reader who asks again, and one whose query was made before this load.
            seen.append((rows(session.table(history.view)), rows(session.sql(before)) if before else None))

    monkeypatch.setattr(tables, "publish_partitions", watched)
    before = None
    text = lambda: spark.sql(f"DESCRIBE EXTENDED {history.view}").where("col_name = 'View Text'").first()["data_type"]
    first = [(1, "Ida", 7, "Quay", D1, OPEN_END), (2, "Ole", 5, "Pier", D1, OPEN_END)]
    second = [(1, "Ida", 7, "Quay", D1, D2), (1, "Ida", 8, "Quay", D2, OPEN_END), first[1]]
    third = [second[0], (1, "Ida", 8, "Quay", D2, D3), (2, "Ole", 5, "Pier", D1, D3)]
    sent = ["1|Ida|7|Quay|i\n2|Ole|5|Pier|i\n", "1|Ida|8|Quay|u\n", "1||||d\n2||||d\n"]
    for day, body, want in zip((D1, D2, D3), sent, (first, second, third)):
        seen.clear()
        deliver(base, f"{day}.psv", body)
        loads.load_scd2(spark, landing, history, day)
        assert len(seen) == 2
        for now, _ in seen:
            assert_same_rows(now, want, str(day))
        if before:
            # The first switch adds the day's closed rows, which an earlier query must not count as well.
            assert_same_rows(seen[0][1], earlier, str(day))
        assert_same_rows(rows(spark.table(history.view)), rows(spark.table(history.name)))
        before, earlier = text(), want
    loads.roll_back_history(spark, history, D1, "undo")
    assert_same_rows(rows(spark.table(history.view)), first)


def test_stored_history_has_one_file_for_a_small_end_date(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "DATE '2024-01-01' AS start_date__", "date_add(DATE '2024-02-01', int(id % 20)) AS end_date__")
    name = f"{tables.new_database(spark, str(tmp_path))}.history"
    tables.store_partitioned(spark, name, rows, f"{tmp_path}/history")
    assert len(spark.table(name).inputFiles()) == 20
    assert sorted(spark.table(name).collect()) == sorted(rows.collect())
