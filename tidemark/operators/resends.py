"""Landed files that bring the content of an earlier file again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import row_hashes


def resent_files(rows: DataFrame, content: Sequence[str], file_col: str = "file_name", landed_col: str = "landed_at") -> DataFrame:
    """Files whose set of distinct rows is that of a file which landed earlier.

    Output: the file's name, ``first_file_name`` (the file of that content that landed first, the
    smallest name in a tie) and ``row_count`` (the file's rows, repeats included). Names prove nothing,
    nor do order and repeats of rows; a part of a file is not the file.

    A file's fingerprint is made of the number of its distinct rows and two sums of their hashes that
    do not depend on order; only hashes are shuffled for it. Files that share a fingerprint are then
    compared with the first of them row by row, which touches no other file.
    """
    x, y = row_hashes(content)
    narrow = rows.select(F.col(file_col).alias("file"), F.col(landed_col).alias("landed"), x.alias("x"), y.alias("y"))
    distinct = narrow.groupBy("file", "x", "y").agg(F.count("*").alias("copies"), F.min("landed").alias("landed"))
    files = distinct.groupBy("file").agg(
        F.struct(F.count("*").alias("rows"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).alias("print"),
        F.sum("copies").alias("row_count"),
        F.min("landed").alias("landed"),
    )
    alike = Window.partitionBy("print")
    files = files.withColumn("first", F.min(F.struct("landed", "file")).over(alike)["file"]).withColumn("sharing", F.count("*").over(alike))
    suspects = files.where("sharing > 1").select("file", "first", F.col("print.rows").alias("rows"), "row_count")

    values = F.struct(*[F.col(c) for c in content])
    of_suspects = rows.select(F.col(file_col).alias("file"), values.alias("row")).join(suspects, "file")
    of_suspects = of_suspects.groupBy("first", "file", "rows", "row_count", "row").agg(F.lit(True).alias("__seen"))
    # Each row of a group of suspects, with the number of its files that is also in the first one.
    per_row = Window.partitionBy("first", "row")
    checked = of_suspects.withColumn("in_first", F.max(F.col("file") == F.col("first")).over(per_row))
    proven = checked.groupBy("first", "file", "rows", "row_count").agg(F.count_if("in_first").alias("same"), F.count("*").alias("own"))
    proven = proven.where("file <> first AND same = own AND own = rows")
    return proven.select(F.col("file").alias(file_col), F.col("first").alias(f"first_{file_col}"), "row_count")
