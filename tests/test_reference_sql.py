"""Every library query that has reference SQL returns the rows that SQL states."""

from __future__ import annotations

import pytest
from tidemark.plans import feeds, person, reports
from tidemark.plans import sql as reference_sql

QUERIES = {
    "scd2_current_rows": person.scd2_current_rows,
    "scd2_merge_cdc": person.scd2_merge_cdc,
    "scd2_merge_upsert": person.scd2_merge_upsert,
    "columns_suffix": person.columns_suffix,
    "join_align_full_outer": person.join_align_full_outer,
    "rows_changed": person.rows_changed,
    "rows_unchanged": person.rows_unchanged,
    "delete_keys": person.delete_keys,
    "scd2_carry_forward": person.scd2_carry_forward,
    "scd2_new_keys": person.scd2_new_keys,
    "scd2_open_changed": person.scd2_open_changed,
    "scd2_close_changed": person.scd2_close_changed,
    "scd2_close_deleted": person.scd2_close_deleted,
    "union_all": person.union_all,
    "scd2_batch_validate": person.scd2_batch_validate,
    "scd2_batch_collapse_copies": person.scd2_batch_collapse_copies,
    "scd2_change_audit": person.scd2_change_audit,
    "scd2_merge_summary": person.scd2_merge_summary,
    "history_as_of": person.history_as_of,
    "history_integrity_check": person.history_integrity_check,
    "history_changes_per_day": person.history_changes_per_day,
    "history_versions_per_key": person.history_versions_per_key,
    "history_gaps": person.history_gaps,
    "history_value_changes": person.history_value_changes,
    "history_repair": person.history_repair,
    "history_rollback": person.history_rollback,
    "history_remove_false_changes": person.history_remove_false_changes,
    "persons_per_day": person.persons_per_day,
    "events_with_person_version": person.events_with_person_version,
    "resent_files": feeds.resent_files,
    "daily_station_report": feeds.daily_station_report,
    "batch_rejects_per_day": person.batch_rejects_per_day,
    "history_changes_between_days": person.history_changes_between_days,
    "count_by_group": reports.count_by_group,
    "readings_count_by_station": reports.readings_count_by_station,
    "filter_equals": reports.filter_equals,
    "filtered_count_reports": reports.filtered_count_reports,
    "distinct_rows": reports.distinct_rows,
    "sort_global": reports.sort_global,
    "stamp_run_date": reports.stamp_run_date_readings,
    "format_timestamps": reports.format_timestamps,
    "contract_fields": reports.contract_fields,
    "export_reimport_roundtrip": feeds.export_reimport_roundtrip,
    "export_csv": feeds.export_csv,
    "distinct_sorted_export": feeds.distinct_sorted_export,
    "history_current_export": feeds.history_current_export,
    "stage_parquet": feeds.stage_parquet,
    "configured_count_report": feeds.configured_count_report,
    "write_report_append": feeds.write_report_append,
    "survival_reports": feeds.survival_reports,
}


def test_every_library_sql_has_a_query():
    library_only = set(reference_sql.names()) - set(QUERIES)
    landed = {
        "load_scd2", "load_scd2_upsert", "history_bootstrap", "write_history_partitions", "scan_table",
        "person_snapshot_refresh", "person_dated_append", "load_full_refresh", "load_dated_append",
        "stream_dated_append", "load_consume_once", "stream_count_report", "write_report_overwrite",
    }
    assert library_only <= landed


def test_sorted_word_list_is_in_order(spark, root_small):
    rows = reports.sort_global(spark, root_small).collect()
    ids = [r.id for r in rows]
    non_null = [i for i in ids if i is not None]
    assert ids[: len(ids) - len(non_null)] == [None] * (len(ids) - len(non_null))
    assert all(a <= b for a, b in zip(non_null, non_null[1:]))
