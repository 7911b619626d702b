"""Landing folders read as Structured Streaming file sources.

The stream's checkpoint records which files were taken, so a restarted job continues where
it stopped and never takes a file twice; consumed files are moved to an archive folder
outside the landing folder (Spark moves them after the batch that read them commits, so
the last batch's files may stay in place until the next run; the checkpoint, not an empty
folder, is what guarantees consume-once).

``availableNow`` runs take every file present when they start, in one batch when no
``maxFilesPerTrigger`` is set, and then stop: that is a daily load. Batches handed to
``foreachBatch`` are delivered at least once, so the handlers are idempotent (a replayed
full refresh writes the same table; a replayed SCD2 merge changes nothing).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import stamp_run_date, utc_day
from tidemark.sources.delimited import feed_options

FILE_PATH = "_metadata.file_path"
FILE_TIME = "_metadata.file_modification_time"


def file_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    archive_dir: str | None = None,
    sep: str = "|",
    header: bool = True,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Streaming DataFrame over the delimited files landing in ``landing`` (may be a glob).

    Files are taken whatever their date; by default Spark skips those a week older than the newest.
    """
    reader = spark.readStream.schema(schema).options(**feed_options(sep, header, multi_line, **options))
    reader = reader.option("maxFileAge", "36500d")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.csv(landing)


def name_stream(spark: SparkSession, landing: str, archive_dir: str | None = None) -> DataFrame:
    """Streaming DataFrame of the files themselves (``path``, ``modificationTime``, ``length``), for
    loads that read each batch's files in their own way. Contents are not read."""
    reader = spark.readStream.format("binaryFile").option("maxFileAge", "36500d")
    reader = reader.schema("path string, modificationTime timestamp, length long, content binary")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(landing).drop("content")


def relative_name(root: str) -> Column:
    """Path of the landed file relative to ``root`` (the landing root without scheme)."""
    bare = root.split(":", 1)[1] if root.startswith("file:") else root
    bare = bare.rstrip("/") + "/"
    return F.expr(f"substr({FILE_PATH}, instr({FILE_PATH}, '{bare}') + {len(bare)})").alias("file_name")


def landing_day() -> Column:
    """Calendar day (UTC) on which the file landed, from its modification time."""
    return utc_day(F.col(FILE_TIME))


def run_available(stream: DataFrame, checkpoint: str, handle_batch: Callable[[DataFrame, int], None]) -> None:
    """Process every file available now with ``handle_batch``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_files(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str]) -> None:
    """Append the stream to Parquet files below ``path`` through the file sink, whose commit
    log makes the output exactly-once; readers of ``path`` see committed files only."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def dated_append_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    path: str,
    checkpoint: str,
    archive_dir: str | None = None,
    **read_options,
) -> None:
    """Append every newly landed file once, stamped with the day it landed, into a table
    partitioned by ``load_year``, ``load_month`` and ``load_day``."""
    stream = file_stream(spark, landing, schema, archive_dir, **read_options)
    stamped = stamp_run_date(stream, landing_day()).drop("run_date")
    append_files(stamped, path, checkpoint, ["load_year", "load_month", "load_day"])


def count_report_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    group_col: str,
    counted_col: str,
    path: str,
    checkpoint: str,
    archive_dir: str | None = None,
    **read_options,
) -> None:
    """Running count of non-NULL ``counted_col`` per ``group_col`` over all landed files.

    The counts live in the stream's state store (checkpointed), so a restart continues them;
    each batch rewrites the whole report, whose size is the number of groups.
    """
    stream = file_stream(spark, landing, schema, archive_dir, **read_options)
    counts = stream.groupBy(group_col).agg(F.count(F.col(counted_col)).alias(f"count_{counted_col}"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_files(
    spark: SparkSession,
    landing: str,
    root: str,
    schema: T.StructType,
    path: str,
    checkpoint: str,
    archive_dir: str | None = None,
    **read_options,
) -> None:
    """Take every newly landed file once into Parquet below ``path``, each row tagged with
    its file's name relative to ``root``. Restarting resumes from the checkpoint."""
    stream = file_stream(spark, landing, schema, archive_dir, **read_options)
    tagged = stream.select(relative_name(root), *schema.fieldNames())
    append_files(tagged, path, checkpoint, [])


def read_dated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dated-append output keeping ``load_year``, ``load_month`` and ``load_day`` as
    zero-padded text (partition discovery would otherwise infer them as numbers)."""
    parts = [T.StructField(c, T.StringType(), True) for c in ("load_year", "load_month", "load_day")]
    return spark.read.schema(T.StructType([*schema.fields, *parts])).parquet(path)
