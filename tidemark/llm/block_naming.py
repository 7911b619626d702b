"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. Distinct blocks are sorted and
numbered, so a block becomes one integer; adjacent integers are then paired and the distinct
pairs numbered in turn, until one integer is left for each document. Two documents of the same
number of blocks end with the same integer exactly if their texts are identical.

Blocks and pairs that occur once get no number: a document holding one has no copy and leaves
the naming at once. Block contents cross the network once, combined per fingerprint first; from
then on only integers move. Grouping combines copies before each shuffle and joins carry narrow
rows, so a text that fills a third of the corpus is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored

BLOCK_BYTES = 8192


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with identical text the one with the largest id stays. A NULL text counts as
    empty; a NULL id is smaller than any other. Where the same id and text are repeated, one
    of those rows stays. An empty table gives an empty result; other columns are ignored.
    """
    body = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body"))
    last = F.greatest(F.ceil(F.length("body") / block_bytes), F.lit(1)) - 1
    cut = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.col("body").substr((i * block_bytes + 1).cast("int"), F.lit(block_bytes)))
    blocks = texts.withColumn("blocks", cut)
    rows = stored(
        blocks.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            F.sha2("body", 256).alias("text_sha256"),
            F.transform("blocks", _fingerprint).alias("prints"),
        ),
        "block_prints",
    )
    _check_fingerprints(blocks)
    parts = rows.select("row", F.size("prints").alias("n"), F.posexplode("prints").alias("i", "key"))
    named = []
    level = 0
    while True:
        parts = stored(_numbered(stored(parts, "block_parts")), "block_names")
        named.append(parts.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        parts = _paired(parts.where("n > 1"))
        if parts.isEmpty():
            break
        level += 1
    whole = named[0]
    for more in named[1:]:
        whole = whole.unionByName(more)
    members = whole.join(rows.select("row", "id"), "row")
    groups = members.groupBy("level", "name").agg(F.max(F.struct("id", "row")).alias("stays"), F.count("*").alias("group_size"))
    found = members.join(groups.where("group_size > 1"), ["level", "name"]).select("row", "stays", "group_size")
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("stays").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("stays").isNull() | (F.col("stays.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def _fingerprint(block):
    return F.struct(F.xxhash64(block).alias("a"), F.xxhash64(F.lit(1), block).alias("b"))


def _check_fingerprints(blocks: DataFrame) -> None:
    """Compare the contents behind each fingerprint, so that equal fingerprints do mean equal blocks."""
    contents = blocks.select(F.explode("blocks").alias("block")).groupBy(_fingerprint(F.col("block")).alias("key"))
    clash = contents.agg(F.min("block").alias("least"), F.max("block").alias("most")).where("least <> most")
    if not clash.isEmpty():
        raise ValueError("two different blocks share a 128-bit fingerprint; use another block size")


def _numbered(parts: DataFrame) -> DataFrame:
    """Number the sorted distinct keys that occur more than once; other parts are dropped."""
    repeated = parts.groupBy("key").count().where("count > 1").select("key")
    names = stored(repeated.sort("key").select("key", F.monotonically_increasing_id().alias("name")), "block_keys")
    return parts.join(names, "key").select("row", "n", "i", "name")


def _paired(parts: DataFrame) -> DataFrame:
    """Adjacent names as the next level's keys; a pair that lost a member is dropped."""
    pair = parts.groupBy("row", "n", F.shiftright("i", 1).alias("j")).agg(
        F.max(F.when(F.col("i") % 2 == 0, F.col("name"))).alias("a"),
        F.coalesce(F.max(F.when(F.col("i") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"),
        F.count("*").alias("found"),
    )
    whole = pair.where(F.col("found") == F.when(2 * F.col("j") + 1 < F.col("n"), 2).otherwise(1))
    return whole.select("row", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.col("j").alias("i"), F.struct("a", "b").alias("key"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return exact_copies(read(spark, root, "documents"))
