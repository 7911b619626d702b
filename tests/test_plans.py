"""Physical plan checks: pruning, pushdown, map-side combining and no Python in plans."""

from __future__ import annotations

import datetime as dt
import uuid

from tidemark.functions.columns import OPEN_END
from tidemark.operators import scd2
from tidemark.plans import feeds, person, reports
from tidemark.sinks import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_slice_reads_only_the_open_partition(spark, tmp_path):
    name = f"plan_{uuid.uuid4().hex[:8]}"
    rows = [(1, "a", dt.date(2024, 1, 1), OPEN_END), (2, "b", dt.date(2024, 1, 1), dt.date(2024, 2, 1))]
    df = spark.createDataFrame(rows, "id bigint, v string, start_date__ date, end_date__ date")
    tables.store_partitioned(spark, name, df, str(tmp_path / name))
    current = scd2.current_rows(spark.table(name))
    text = plan(current)
    assert "PartitionFilters: [isnotnull(end_date__" in text and "9999-12-31" in text
    assert current.count() == 1


def test_count_reports_prune_columns_and_combine_map_side(spark, root_small):
    text = plan(reports.readings_count_by_station(spark, root_small))
    assert "ReadSchema: struct<station:string,label:string>" in text
    assert "partial_count" in text


def test_filters_reach_the_scan(spark, root_small):
    text = plan(person.scd2_merge_cdc(spark, root_small))
    assert "PushedFilters: [IsNotNull(end_date__), EqualTo(end_date__,9999-12-31)" in text
    assert "EqualTo(run_date,2024-03-01)" in text


def test_no_python_in_query_plans(spark, root_small):
    for df in (
        person.scd2_merge_cdc(spark, root_small),
        person.history_integrity_check(spark, root_small),
        reports.filtered_count_reports(spark, root_small),
        feeds.history_current_export(spark, root_small),
    ):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def _ancestors(lines, i):
    """Lines of the plan nodes above line ``i`` (by tree indentation)."""
    def depth(line):
        return len(line) - len(line.lstrip(" :|+-"))

    out, d = [], depth(lines[i])
    for line in reversed(lines[:i]):
        if depth(line) < d:
            out.append(line.strip(" :|+-"))
            d = depth(line)
    return out


def test_daily_merge_does_not_shuffle_the_open_slice(spark, root_small):
    df = person.scd2_merge_cdc(spark, root_small)
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "person_history" in line]
    assert scans
    for i in scans:
        above = _ancestors(lines, i)
        first_join = next(k for k, a in enumerate(above) if "Join" in a)
        assert not any(a.startswith(("Exchange", "ShuffleQueryStage")) for a in above[:first_join])
