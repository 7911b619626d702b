"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents of similarity t or more share a shingle among the rarest (1 - t) of each one's set.
These prefixes are the only thing that is joined:

* Rarity comes from a count sketch of fixed size over all documents. Any order shared by all
  gives the same links; a good one keeps passages that many documents hold out of the prefixes.
* Documents with the same prefix and set size form a group, which sends its prefix once. Only
  shingles in the prefixes of two groups, or more, lead back to their members.
* Near documents meet under the rarest shingle that they share, so under any shingle only what comes
  after it in the order of rarity can be in common. That leaves each member of a list room for
  partners up to a certain size; a passage that many documents hold, with little else in common,
  leaves none.
* Shingles with the same members are one list. Members of short lists are compared pair by pair.
  In a long list (hundreds of versions of one text) all are compared with a few of the smallest and
  the most typical, which links nearly all; then those still apart that have room for a partner are compared with
  everyone, so no link between components is lost, yet no pairs inside a linked component are made.

Similarities are computed on whole sets of 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components, filter_bits, passes
from tidemark.llm.tables import read, stored

WORDS = 5
#: Two documents are near if 100 * intersection >= PERCENT * union.
PERCENT = 80
SKETCH = 2**22
SKETCH_BLOCK = 2**16
SHORT_LIST = 12
PROFILE = 256
#: Each of so many parts of a long list gives its smallest and its most typical member to compare with.
LANES = 3
#: Whether each of two members of a list has room for the other.
FITS = "m <= room and n <= other_room"
#: Words that a task keeps the hashes of.
CACHED_WORDS = 200_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class _Hashes(dict):
    """Word -> 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found


def shingles(text: str | None, hashes: _Hashes | None = None) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle of all its words.

    ``hashes`` keeps those of the words met, for the next text.
    """
    hashes = _Hashes() if hashes is None else hashes
    words = (text or "").encode().translate(LOWER).split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)][: len(words)], dtype=np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    last = len(words) - WORDS + 1
    mixed = sum(h[j : last + j] * MIX[j] for j in range(WORDS))
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def prefix_length(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1 if n else 0


def _sketch(texts: DataFrame) -> np.ndarray:
    """How many documents hold the shingles of each of ``SKETCH`` hash cells (8 MB for any data).

    Counts stop at 255 for each task and at 65,535 in all, where order no longer matters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, hashes = np.zeros(SKETCH, dtype=np.int32), _Hashes()
        for batch in batches:
            for value in batch.column(0):
                np.add.at(total, (shingles(value.as_py(), hashes) % np.uint64(SKETCH)).astype(np.int64), 1)
        blocks = total.reshape(-1, SKETCH_BLOCK)
        lane = TaskContext.get().partitionId() // 256
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([lane] * len(blocks), pa.int32()), pa.array([b.tobytes() for b in np.minimum(blocks, 255).astype(np.uint16)], pa.binary())], names=["block", "lane", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SKETCH_BLOCK, dtype=np.uint64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, dtype=np.uint16)
        total = np.minimum(total, 65_535).astype(np.uint16)
        return pd.DataFrame({"block": rows["block"][:1], "lane": rows["lane"][:1], "counts": [total.tobytes()]})

    kind = "block int, lane int, counts binary"
    parts = texts.mapInArrow(count, kind).groupBy("block", "lane").applyInPandas(add, kind).groupBy("block").applyInPandas(add, kind)
    full = np.zeros((SKETCH // SKETCH_BLOCK, SKETCH_BLOCK), dtype=np.uint16)
    for row in parts.toLocalIterator():
        full[row["block"]] = np.frombuffer(row["counts"], dtype=np.uint16)
    return full.reshape(-1)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to.

    Words are runs of bytes other than white space, with A-Z in lower case. A text of fewer than
    five words is one shingle; one without words, or NULL, has none and links with nothing. Equal
    sets link, repeated rows included. NULL ids link too but name a component only if it has no
    other id. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    common = spark.sparkContext.broadcast(_sketch(texts.select("text")))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, hashes = common.value, _Hashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sizes, sets, groups, keys, profiles = [], [], [], [], []
                for value in part.column(2):
                    own = shingles(value.as_py(), hashes)
                    rare = np.lexsort((own, counts[(own % np.uint64(SKETCH)).astype(np.int64)]))[: prefix_length(len(own))]
                    prefix = own[rare].view(np.int64)
                    sizes.append(len(own))
                    sets.append(xxhash.xxh3_128_digest(own.tobytes()))
                    groups.append(xxhash.xxh3_128_digest(len(own).to_bytes(8) + prefix.tobytes()))
                    keys.append(prefix)
                    profiles.append(np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=PROFILE).astype(np.uint32).tobytes())
                columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(groups, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(profiles, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], names=["id", "print", "n", "set", "group", "keys", "profile"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(prefixes, f"id {kind}, print long, n long, set binary, group binary, keys array<long>, profile binary"), "prefixes")

    sets = rows.where("n > 0").groupBy("set").agg(F.min("group").alias("group"), F.min("n").alias("n"), F.min("print").alias("print"), F.min("profile").alias("profile"))
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "shingle_sets")
    lists = _lists(rows, sets)
    links = components(_links(spark, texts, sets, lists))

    named = sets.join(links, "node", "left").select("set", F.coalesce("component", "node").alias("component"))
    named = rows.select("id", "n", "set").where("n > 0").join(named, "set")
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = named.join(least, "component").select("id", "n", "component_id")
    alone = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def _lists(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """``list``, ``node``, ``n`` and ``room``: sets that share a shingle of their prefixes, each membership
    once. ``room`` is the size of the largest set that this one can be near to, if that shingle is the
    rarest they share."""
    keys = rows.select(F.explode("keys").alias("key"))
    shared = stored(keys.groupBy("key").count().where("count > 1").select("key"), "shared_shingles")
    bits = rows.sparkSession.sparkContext.broadcast(filter_bits(shared))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, n = batch.column(1), batch.column(2).to_numpy()
            keys, of = lists.flatten(), pc.list_parent_indices(lists)
            length = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            before = np.arange(len(keys)) - np.repeat(np.cumsum(length) - length, length)
            left = pa.array(n[of.to_numpy(zero_copy_only=False)] - before)
            kept = pa.array(passes(bits.value, keys.to_numpy(zero_copy_only=False)))
            columns = [batch.column(0).take(of.filter(kept)), keys.filter(kept), left.filter(kept)]
            yield pa.RecordBatch.from_arrays(columns, names=["group", "key", "left"])

    # Copies of a prefix are combined before they cross the network.
    sent = rows.select("group", "keys", "n").mapInArrow(send, "group binary, key long, left long").distinct()
    members = sets.select("group", "node", "n")
    lists = sent.join(shared, "key").join(members, "group").select(F.struct("key", F.lit(None).cast("binary").alias("group")).alias("list"), "node", "n", _room("left"))
    # Members of one group share all of their prefix.
    crowds = sets.groupBy("group").count().where("count > 1").select("group")
    within = members.join(crowds, "group").select(F.struct(F.lit(0).cast("long").alias("key"), "group").alias("list"), "node", "n", _room("n"))
    lists = stored(lists.union(within), "shingle_lists")
    mark = F.struct(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
    # Of shingles with the same members the rarest leaves most room.
    chosen = lists.groupBy("list").agg(mark.alias("mark"), F.sum("room").alias("room")).groupBy("mark").agg(F.max(F.struct("room", "list")).alias("first"))
    return stored(lists.join(chosen.where("mark.size > 1").select("first.list", "mark.size"), "list"), "distinct_lists")


def _room(left: str) -> Column:
    """The largest set that a set of ``n`` can be near to when they share at most ``left`` shingles."""
    return F.expr(f"{100 + PERCENT} * {left} div {PERCENT} - n").alias("room")


def _links(spark: SparkSession, texts: DataFrame, sets: DataFrame, lists: DataFrame) -> DataFrame:
    """Verified links, enough to connect all that any link connects."""
    ranked = lists.withColumn("rank", F.xxhash64("node"))
    short, long = ranked.where(F.col("size") <= SHORT_LIST), ranked.where(F.col("size") > SHORT_LIST)
    # Members of many large lists have few shingles of their own: they are typical, like the original of
    # many versions, and nearly all are near to them. Small members have room where typical ones have none.
    typical = long.groupBy("node").agg(F.sum("size").alias("weight"))
    lanes = long.join(typical, "node").groupBy("list", F.pmod("rank", F.lit(LANES)))
    least, most = F.min(F.struct("n", "rank", "node", "room")), F.max(F.struct("weight", "rank", "node", "n", "room"))
    hub = lambda chosen: F.struct(*(chosen[c].alias(c) for c in ("node", "n", "room")))
    hubs = lanes.agg(least.alias("least"), most.alias("most")).select("list", F.explode(F.array_distinct(F.array(hub(F.col("least")), hub(F.col("most"))))).alias("h")).select("list", "h.*")
    side = lambda rows, *more: rows.select("list", F.col("node").alias("b"), F.col("n").alias("m"), F.col("room").alias("other_room"), *more)
    first = short.withColumnRenamed("node", "a").join(side(short), "list").where(f"a < b and {FITS}").select("a", "b")
    first = first.union(long.withColumnRenamed("node", "a").join(side(hubs), "list").where(f"a <> b and {FITS}").select("a", "b"))
    first = stored(_plausible(_candidates(first), sets), "first_pairs")

    wanted = first.select("a").union(first.select("b")).union(long.select("node")).toDF("node").distinct()
    wanted = stored(sets.join(wanted, "node").select("node", "set", "print"), "compared_sets")
    bits = spark.sparkContext.broadcast(filter_bits(wanted.select("print")))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            part = batch.filter(pa.array(passes(bits.value, batch.column(0).to_numpy())))
            for start in range(0, part.num_rows, 512):
                own = [shingles(v.as_py(), hashes).tobytes() for v in part.column(1).slice(start, 512)]
                yield pa.RecordBatch.from_arrays([part.column(0).slice(start, 512), pa.array(own, pa.binary())], names=["print", "shingles"])

    # Equal sets of different texts are held under one text's print.
    found = texts.select("print", "text").mapInArrow(whole, "print long, shingles binary")
    found = found.join(wanted.select("print", "node"), "print").groupBy("node").agg(F.min("shingles").alias("shingles"))
    found = stored(found, "whole_sets")

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array) -> pa.Array:
        def test(x: pa.Scalar, y: pa.Scalar) -> bool:
            x, y = np.frombuffer(x.as_buffer(), dtype=np.uint64), np.frombuffer(y.as_buffer(), dtype=np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= PERCENT * (len(x) + len(y) - both)

        return pa.array([test(x, y) for x, y in zip(a, b)], type=pa.bool_())

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
        return pairs.where(near("x", "y")).select("a", "b")

    links = stored(verified(first), "first_links")
    if long.isEmpty():
        return links

    placed = long.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = placed.groupBy("list", "component").count()
    main = counts.groupBy("list").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    placed = stored(placed.join(main, "list"), "placed_lists")
    bounds = placed.groupBy("list").agg(F.min("n").alias("least"), F.max("room").alias("most"))
    apart = placed.join(bounds, "list").where("component <> main and least <= room and n <= most")
    apart = apart.select("list", F.col("node").alias("a"), "n", "room", F.col("component").alias("own"))
    second = apart.join(side(placed, "component"), "list").where(f"own <> component and {FITS}").select("a", "b")
    return links.union(verified(_plausible(_candidates(second), sets)))


def _candidates(pairs: DataFrame) -> DataFrame:
    """Each pair once."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop pairs that cannot be near: sets have no more in common than the smaller count in each
    of ``PROFILE`` hash ranges. Whole sets are then fetched for few documents."""

    def test(a: pa.Array, b: pa.Array) -> np.ndarray:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), dtype=np.uint32).reshape(-1, PROFILE) for c in (a, b))
        both, n, m = (v.sum(axis=1, dtype=np.int64) for v in (np.minimum(x, y), x, y))
        return 100 * both >= PERCENT * (n + m - both)

    @F.arrow_udf("boolean")
    def may(a: pa.Array, b: pa.Array) -> pa.Array:
        tested = [test(a.slice(i, 1024), b.slice(i, 1024)) for i in range(0, len(a), 1024)]
        return pa.array(np.concatenate([np.zeros(0, dtype=bool), *tested]))

    profiles = sets.select("node", "profile")
    pairs = pairs.join(profiles.toDF("a", "x"), "a").join(profiles.toDF("b", "y"), "b")
    return pairs.where(may("x", "y")).select("a", "b")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    return near_duplicates(read(spark, root, "documents").select("doc_id", "text"))
