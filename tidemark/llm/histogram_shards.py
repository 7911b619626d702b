"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their text, so equal texts are neighbours. The boundaries between
shards are found without sorting: bytes are counted exactly between evenly spaced candidate
boundaries, then only the cells that a wanted boundary falls into are probed again, 4,096 times
finer, until each lies within the tolerance. Rows then move once, straight to their shard.

A group of equal texts stays in one shard unless it outweighs a whole shard; such a group is
spread over all shards by id, as no boundary could balance it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored

ROW_BYTES = 16
PROBE_BITS = 12
#: Rows of a shard are numbered in so many lanes at once.
LANES = 16


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``shard_bytes``, ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    A row weighs the UTF-8 bytes of its text plus 16; a NULL text has no bytes and is grouped
    with empty ones. Shards differ by about their largest member: a document, or a group of
    equal texts. Rows repeated with the same id and text are neighbours too. An empty table gives
    an empty result. Columns of ``docs`` named like the new ones are replaced.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    # Plain columns may clash with those of the caller, so all working columns sit in one struct.
    work = F.struct(
        (F.octet_length(body) + ROW_BYTES).cast("long").alias("bytes"),
        F.xxhash64(body).alias("group"),
        F.xxhash64(body, F.col(id_col)).alias("own"),
    )
    rows = stored(docs.select(work.alias("w")).select("w.*"), "shard_keys")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    # At most as many groups as shards can outweigh a shard.
    heavy = rows.groupBy("group").agg(F.sum("bytes").alias("b")).where(F.col("b") * shards > total)
    spread = [r["group"] for r in heavy.select("group").collect()]
    key = lambda w: F.when(F.col(f"{w}group").isin(spread), F.col(f"{w}own")).otherwise(F.col(f"{w}group"))
    splitters = _splitters(rows.select(key("").alias("key"), "bytes"), total, shards, tolerance)

    placed = docs.withColumn("__w", work).withColumn("shard_bytes", F.col("__w.bytes"))
    placed = placed.withColumn("shard", _count_reached(key("__w."), splitters))
    placed = placed.withColumn("__lane", F.pmod(F.col("__w.own"), F.lit(LANES)))
    counts = (
        rows.select(_count_reached(key(""), splitters).alias("shard"), F.pmod("own", F.lit(LANES)).alias("__lane"))
        .groupBy("shard", "__lane")
        .count()
    )
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1))
    first = counts.select("shard", "__lane", F.coalesce(before, F.lit(0)).alias("__first"))
    in_lane = F.row_number().over(Window.partitionBy("shard", "__lane").orderBy("__w.group", "__w.own"))
    numbered = placed.withColumn("__slot", in_lane)
    # One row for each shard and lane.
    numbered = numbered.join(F.broadcast(first), ["shard", "__lane"]).withColumn("slot", F.col("__first") + F.col("__slot") - 1)
    added = ("shard_bytes", "shard", "slot")
    return numbered.select(*[c for c in docs.columns if c not in added], *added)


def _count_reached(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below ``key``: its shard."""
    reached = F.lit(0)
    for s in splitters:
        reached = reached + (key >= F.lit(s)).cast("int")
    return reached


def _splitters(rows: DataFrame, total: int, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin, from exact byte counts between probes."""
    wanted = {j: total * j / shards for j in range(1, shards)}
    found: dict[int, int] = {}
    # Cell of the key range -> bytes below it. Shift 64 is the whole range.
    cells, shift = {0: 0}, 64
    while wanted and total:
        inside = rows if shift == 64 else rows.where(F.shiftright("key", shift).isin(list(cells)))
        finer = max(shift - PROBE_BITS, 0)
        counted = inside.groupBy(F.shiftright("key", finer).alias("cell")).agg(F.sum("bytes").alias("b")).collect()
        below, edges, parent = 0, [], None
        for cell, b in sorted((r["cell"], r["b"]) for r in counted):
            at = cell >> (shift - finer) if shift < 64 else 0
            below, parent = (below if at == parent else cells[at]), at
            edges.append((cell, below, b))
            below += b
        again = {}
        for j, want in list(wanted.items()):
            cell, low, b = max((e for e in edges if e[1] <= want), key=lambda e: e[1])
            if b <= tolerance * total / shards or finer == 0:
                found[j] = (cell if want - low <= low + b - want else cell + 1) << finer
                del wanted[j]
            else:
                again[cell] = low
        cells, shift = again, finer
    return [min(found[j], 2**63 - 1) for j in sorted(found)]


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document in one of 40 shards of near-equal bytes."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    placed = balanced_shards(docs.withColumn("text_crc32", crc), shards)
    return placed.select(
        "doc_id",
        F.col("shard_bytes").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
