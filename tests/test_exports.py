"""Exports: exact line rules, file order, and never touching an existing path."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import types as T

from tidemark.operators import reports
from tidemark.sinks import export, tables

# Word-list rows made up for the test, including a repeated row and awkward values.
WORDS = [("2", "b"), ("10", "j"), ("2", "b"), ("1", "a"), (None, "x,y"), ("007", ' q"t '), ("3", ""), ("4", None)]


def part_lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_distinct_sorted_export_writes_lines_in_order(spark, tmp_path):
    df = spark.createDataFrame(WORDS, "id string, word string").repartition(4)
    path = str(tmp_path / "sorted")
    export.export_csv(reports.sort_global(reports.distinct_rows(df), "id"), path)
    assert part_lines(path) == [',"x,y"', '007," q""t "', "1,a", "10,j", "2,b", '3,""', "4,"]


def test_export_refuses_an_existing_path_and_deletes_nothing(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.createDataFrame(WORDS, "id string, word string")
    export.export_csv(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        export.export_csv(df, path)
    assert sorted(os.listdir(path)) == before


def test_history_export_quotes_what_would_not_read_back(spark, tmp_path):
    rows = [(1, None, "back\\slash"), (2, "", "a|b"), (3, "plain", 'q"')]
    df = spark.createDataFrame(rows, "id bigint, name string, address string").coalesce(1)
    path = str(tmp_path / "hist")
    export.export_history(df, path)
    assert sorted(part_lines(path)) == ['1|\\N|"back\\slash"', '2|""|"a|b"', '3|plain|"q"""']


def test_history_schema_drops_the_flag_whatever_its_case():
    source = T.StructType(
        [T.StructField("ID", T.LongType()), T.StructField("Start_Date", T.DateType()), T.StructField("FLAG", T.StringType())]
    )
    schema = tables.history_schema(source, "flag")
    assert schema.fieldNames() == ["id", "start_date", "start_date__", "end_date__"]
