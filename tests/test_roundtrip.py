"""Exact round trips: rows rendered as delimited lines and read back unchanged."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tidemark.functions.text import delimited_line
from tidemark.sources import delimited

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("r", T.FloatType()),
        T.StructField("born", T.DateType()),
        T.StructField("seen", T.TimestampNTZType()),
    ]
)
PIECES = ["a", "Z", " ", "|", '"', '""', "\n", "\r\n", ",", "é", "東", "\\", "\\N", "x" * 50, "\t"]


def random_rows(seed: int, n: int = 300):
    rng = random.Random(seed)

    def text():
        roll = rng.random()
        if roll < 0.1:
            return None
        if roll < 0.2:
            return ""
        return "".join(rng.choice(PIECES) for _ in range(rng.randint(1, 6)))

    def maybe(v):
        return None if rng.random() < 0.1 else v

    rows = []
    for i in range(n):
        rows.append(
            (
                i,
                text(),
                maybe(rng.randint(-(2**31), 2**31 - 1)),
                maybe(rng.random() < 0.5),
                maybe(rng.uniform(-1e6, 1e6)),
                maybe(float(rng.random())),
                maybe(dt.date(1900, 1, 1) + dt.timedelta(days=rng.randint(0, 60000))),
                maybe(dt.datetime(2024, 3, 1, rng.randint(0, 23), rng.randint(0, 59), rng.randint(0, 59), rng.randint(0, 999999))),
            )
        )
    return rows


def test_feed_lines_read_back_exactly(spark, tmp_path):
    rows = random_rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    lines = df.select(delimited_line(df, sep="|", null_text="")).collect()
    folder = tmp_path / "feed"
    os.makedirs(folder)
    with open(folder / "f.psv", "w", encoding="utf-8", newline="") as f:
        f.write("|".join(SCHEMA.fieldNames()) + "\n")
        f.write("".join(r.line + "\n" for r in lines))
    back = delimited.read_delimited(
        spark, str(folder), SCHEMA, multi_line=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    # The float column holds 32-bit values, so the expected rows come from the DataFrame.
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()], "feed round trip")
