"""A night's loads of several feeds, one of which fails (people made up for the test)."""

from __future__ import annotations

import dataclasses
import os

import pytest

from tests.test_loads import deliver, rows, setup
from tidemark.plans import nightly


def feeds(spark, tmp_path):
    base, landing, history, db = setup(spark, tmp_path)
    other = lambda name: dataclasses.replace(landing, folder=f"{base}/{name}", checkpoint=f"{base}/{name}_state", archive=None)
    for name in ("whole", "added"):
        os.makedirs(f"{base}/{name}")
    return base, [
        nightly.Feed("whole", "f", other("whole"), f"{db}.whole", f"{base}/whole_table"),
        nightly.Feed("person", "d", landing, history=history),
        nightly.Feed("added", "i", other("added"), f"{db}.added", f"{base}/added_table"),
    ]


def test_each_feed_counts_and_a_failure_stays_alone(spark, tmp_path):
    base, night = feeds(spark, tmp_path)
    deliver(base, "p1.psv", "1|Ida|7|Quay|i\n1|Ida|7|Quay|i\n2|Ole|5|Pier|i\n2|Ole|6|Pier|i\n|Eva|1|Quay|i\n")
    deliver(base, "../added/a.psv", "1|Ida|7|Quay|i\n1|Ida|7|Quay|i\n")
    report = rows(nightly.load_feeds(spark, night, "2024-05-01"))
    assert report == [("whole", "f", 0, 0, 0, None), ("person", "d", 5, 3, 1, None), ("added", "i", 2, 0, 2, None)]

    # The next night starts before the stored versions do, so the history refuses it.
    deliver(base, "p2.psv", "1|Ida|8|Quay|u\n")
    deliver(base, "../whole/w.psv", "9|Eva|1|Quay|i\n")
    deliver(base, "../added/b.psv", "3|Eva|1|Quay|i\n")
    report = rows(nightly.load_feeds(spark, night, "2024-04-01"))
    assert report[0] == ("whole", "f", 1, 0, 1, None) and report[2] == ("added", "i", 1, 0, 3, None)
    assert report[1][2:5] == (None, None, 1) and "precedes a stored start" in report[1][5]


def test_an_unknown_mode_is_refused_before_any_load(spark, tmp_path):
    base, night = feeds(spark, tmp_path)
    deliver(base, "../whole/w.psv", "9|Eva|1|Quay|i\n")
    with pytest.raises(ValueError):
        nightly.load_feeds(spark, [*night, dataclasses.replace(night[0], mode="x")], "2024-05-01")
    assert not spark.catalog.tableExists(night[0].table)
