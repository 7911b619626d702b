"""Contracts, delimited readers and the raw-line check, on small files the tests write."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from tidemark.sources import contracts, delimited, lines

# A contract covering every accepted type, a column named like a type, and a nullable
# logical type (made up for the test).
READING_CONTRACT = {
    "type": "record",
    "name": "reading",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "label", "type": ["null", "string"]},
        {"name": "qty", "type": ["int", "null"]},
        {"name": "active", "type": "boolean"},
        {"name": "longitude", "type": "double"},
        {"name": "ratio", "type": "float"},
        {"name": "born", "type": {"type": "int", "logicalType": "date"}},
        {"name": "seen", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "start_date", "type": ["null", {"type": "int", "logicalType": "date"}]},
    ],
}


def registry(spark, *entries):
    rows = [(s, v, json.dumps(j), dt.datetime(2024, 1, v)) for s, v, j in entries]
    return spark.createDataFrame(rows, "subject string, version int, schema_json string, registered_at timestamp")


def test_contract_schema_maps_every_type(spark):
    old = {"type": "record", "name": "reading", "fields": [{"name": "id", "type": "long"}]}
    reg = registry(spark, ("reading", 1, old), ("reading", 2, READING_CONTRACT))
    schema = contracts.contract_schema(reg, "reading")
    assert [(f.name, f.dataType.simpleString(), f.nullable) for f in schema.fields] == [
        ("id", "bigint", True), ("label", "string", True), ("qty", "int", True), ("active", "boolean", True),
        ("longitude", "double", True), ("ratio", "float", True), ("born", "date", True),
        ("seen", "timestamp", True), ("start_date", "date", True),
    ]


def test_unsupported_contract_type_is_refused(spark):
    bad = {"type": "record", "name": "x", "fields": [{"name": "amount", "type": {"type": "bytes", "logicalType": "decimal"}}]}
    with pytest.raises(contracts.UnsupportedContractType):
        contracts.contract_schema(registry(spark, ("x", 1, bad)), "x")


def write_feed(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


FEED = (
    "id|label|qty|active|longitude|ratio|born|seen|start_date\n"
    "1|plain|5|true|1.5|0.25|2000-01-31|2024-03-01 15:04:05|2023-01-01\n"
    '2|""||FALSE|-2|1|1988-02-30|2024-03-01 03:04:05|\n'
    '3|"a|b ""q"""|12x|yes|east|0..3|12/03/1988|yesterday|\n'
    "\n"
    "4| padded |7|True\n"
    "5|x|1|false|0|0|2001-01-01|2024-03-02 00:00:00|2024-01-01|extra\n"
)


def test_typed_scan_binds_by_position(spark, tmp_path):
    write_feed(str(tmp_path / "a"), "f1.psv", FEED)
    schema = contracts.contract_schema(registry(spark, ("reading", 1, READING_CONTRACT)), "reading")
    got = {r.id: r for r in delimited.read_delimited(spark, str(tmp_path / "a"), schema).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].seen == dt.datetime(2024, 3, 1, 15, 4, 5) and got[1].ratio == 0.25
    assert got[2].label == "" and got[2].qty is None and got[2].active is False and got[2].born is None
    assert got[3].label == 'a|b "q"' and got[3].qty is None and got[3].active is None and got[3].longitude is None
    assert got[4].label == " padded " and got[4].active is True and got[4].longitude is None
    assert got[5].start_date == dt.date(2024, 1, 1)


def test_header_scan_keeps_text(spark, tmp_path):
    write_feed(str(tmp_path / "h"), "f1.psv", FEED)
    df = delimited.read_header_csv(spark, str(tmp_path / "h"), sep="|")
    assert df.columns == ["id", "label", "qty", "active", "longitude", "ratio", "born", "seen", "start_date"]
    assert {r.id: r.qty for r in df.collect()}["3"] == "12x"


def test_nested_scan_reads_every_depth(spark, tmp_path):
    write_feed(str(tmp_path / "n" / "2024" / "03" / "01"), "f1.psv", FEED)
    write_feed(str(tmp_path / "n" / "2024"), "f2.psv", FEED)
    schema = "id bigint, label string"
    assert delimited.read_nested(spark, str(tmp_path / "n"), schema).count() == 10


def test_external_table_registers_once(spark, tmp_path):
    write_feed(str(tmp_path / "e"), "f1.psv", FEED)
    schema = T.StructType.fromDDL("id bigint, label string, qty int")
    first = delimited.register_external_table(spark, "ext_feed_test", str(tmp_path / "e"), schema)
    again = delimited.register_external_table(spark, "ext_feed_test", str(tmp_path / "e"), schema)
    assert first.count() == again.count() == 5


def brute_force_reason(line: str) -> str | None:
    """The raw-line rules written out in plain Python."""
    fields, cur, quoted, i = [], "", False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            quoted = not quoted
        if ch == "|" and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    fields.append(cur)
    if len(fields) != 9:
        return "field_count"
    import re

    def ok(tok, kind):
        if tok == "" or (len(tok) >= 2 and tok[0] == '"' and tok[-1] == '"'):
            return True
        if kind == "long":
            return re.fullmatch(r"[+-]?[0-9]+", tok) is not None and abs(int(tok)) < 2**63
        if kind == "int":
            return re.fullmatch(r"[+-]?[0-9]+", tok) is not None and -(2**31) <= int(tok) < 2**31
        if kind == "bool":
            return tok.lower() in ("true", "false")
        if kind == "num":
            return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", tok) is not None
        try:
            fmt = "%Y-%m-%d" if kind == "date" else "%Y-%m-%d %H:%M:%S"
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}" + ("" if kind == "date" else r" \d{2}:\d{2}:\d{2}"), tok):
                return False
            dt.datetime.strptime(tok, fmt)
            return True
        except ValueError:
            return False

    kinds = ["long", "str", "int", "bool", "num", "num", "date", "ts", "date"]
    return None if all(k == "str" or ok(t, k) for t, k in zip(fields, kinds)) else "bad_value"


def test_line_check_matches_brute_force(spark, root_small):
    from tidemark.plans.tables import table

    raw = lines.data_lines(table(spark, root_small, "feed_lines"))
    schema = contracts.contract_schema(table(spark, root_small, "feed_contracts"), "reading")
    checked = lines.check_lines(raw, schema).select("line", "reason").collect()
    assert checked, "no lines"
    for r in checked:
        assert r.reason == brute_force_reason(r.line), r.line
    assert sum(1 for r in checked if r.reason) > 0


def test_accepted_lines_type_like_the_file_reader(spark):
    schema = contracts.contract_schema(registry(spark, ("reading", 1, READING_CONTRACT)), "reading")
    df = spark.createDataFrame([("f", 2, '7|"x|y"|3|TRUE|1.25|0.5|2001-02-03|2024-03-01 23:59:59|')], "file_name string, line_no int, line string")
    (row,) = lines.typed_lines(df, schema).collect()
    assert (row.id, row.label, row.qty, row.active, row.born, row.start_date) == (7, "x|y", 3, True, dt.date(2001, 2, 3), None)


def test_fields_bind_by_each_files_own_header(spark, tmp_path):
    write_feed(tmp_path, "a.csv", 'id|qty|label\n1|5|"x|y"\n2||""\n')
    write_feed(tmp_path, "b [2].csv", "Label|extra|ID\nid|9|3\n")
    write_feed(tmp_path, "c.csv", 'id|qty|label\n4|7|"two\nlines"\n')
    write_feed(tmp_path, "empty.csv", "")
    schema = T.StructType.fromDDL("id long, label string, qty int, born date")
    found = delimited.read_by_header(spark, str(tmp_path), schema, multi_line=True)
    assert found.columns == ["id", "label", "qty"]
    assert sorted(map(tuple, found.collect())) == [(1, "x|y", 5), (2, "", None), (3, "id", None), (4, "two\nlines", 7)]
    write_feed(tmp_path, "d.csv", "id|id\n1|2\n")
    with pytest.raises(ValueError, match="does not fit"):
        delimited.read_by_header(spark, str(tmp_path), schema)
