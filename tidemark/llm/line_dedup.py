"""Removing repeated lines, near-equal ones included, by a segment-partition edit join.

A line that an earlier document has, or one within two edits of it (a changed digit, a typo), is
repeated: it stays in the first document and goes from the others.

Two lines within k edits, one cut into k + 1 segments, share at least one segment unchanged, at
nearly the same place. So the segments of every distinct line are indexed by line length, position
and content; each line also probes the few places where a segment can have moved to. Only lines
that meet under a key are fetched and compared, by a banded bit-parallel edit distance, the
earliest first and until one is near.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import filter_bits, passes
from tidemark.llm.tables import read, stored

EDITS = 2
#: Shorter lines (in bytes) must be equal.
NEAR_FROM = 30
#: A line is repeated from so many documents on; those under ``NEAR_FROM``, such as headings, recur by chance.
COMMON_IN = 2
SHORT_COMMON_IN = 10
#: Keys that a task looks up at a time, however long the texts are.
KEYS_AT_ONCE = 2**16
ROWS_AT_ONCE = 2**12
#: Lines of so many documents are boilerplate, even in copies.
BOILERPLATE_IN = 10
#: A text that shares so much of its own lines, and of the other text, with one document is a copy of it.
COPY = 0.8


def within(a: bytes, b: bytes, k: int) -> bool:
    """Whether ``a`` turns into ``b`` by at most ``k`` inserted, deleted or replaced bytes.

    Bit ``i`` of ``reached[j]`` says that ``a`` up to the band's place ``i`` matches ``b`` so far
    with ``j`` edits; the band moves along the diagonal, 2k + 1 places wide.
    """
    if abs(len(a) - len(b)) > k:
        return False
    places: dict[int, int] = {}
    for i, byte in enumerate(a):
        places[byte] = places.get(byte, 0) | 1 << (i + k)
    band = (1 << (2 * k + 1)) - 1
    reached = [band & (((1 << (j + 1)) - 1) << k) for j in range(k + 1)]
    for t, byte in enumerate(b):
        same = places.get(byte, 0) >> t & band
        new = [reached[0] & same]
        for j in range(1, k + 1):
            new.append(band & (reached[j] & same | reached[j - 1] | reached[j - 1] >> 1 | new[j - 1] << 1))
        reached = new
        if not reached[k]:
            return False
    return bool(reached[k] >> (len(a) - len(b) + k) & 1)


def _segments(size: int) -> list[tuple[int, int]]:
    """Start and end of the segments that a line of ``size`` bytes is cut into."""
    if size < NEAR_FROM:
        return [(0, size)]
    cuts = [size * i // (EDITS + 1) for i in range(EDITS + 2)]
    return list(zip(cuts, cuts[1:]))


def _key(size: int, segment: int, content: bytes) -> int:
    return (min(size, 2**27) << 34) + (segment << 32) + zlib.crc32(content)


def index_keys(line: bytes) -> list[int]:
    return [_key(len(line), i, line[a:b]) for i, (a, b) in enumerate(_segments(len(line)))]


def probe_places(size: int) -> list[tuple[int, int, int, int]]:
    """Length, segment, start and end of all that a line of ``size`` bytes has to look up."""
    out = []
    for other in range(size - EDITS, size + EDITS + 1):
        if other < NEAR_FROM or size < NEAR_FROM:
            if other == size:
                out.append((size, 0, 0, size))
            continue
        moved = size - other
        for i, (a, b) in enumerate(_segments(other)):
            # Edits before the segment move it; those after it must make up the difference in length.
            for by in range(max(-i, moved - (EDITS - i)), min(i, moved + EDITS - i) + 1):
                if a + by >= 0 and b + by <= size:
                    out.append((other, i, a + by, b + by))
    return out


def _near(a: bytes, b: bytes) -> bool:
    """``within`` for ``EDITS``, after the bytes that both begin and end with are left out."""
    if abs(len(a) - len(b)) > EDITS:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[len(a) - middle : len(a) - low] == b[len(b) - middle : len(b) - low] else (low, middle - 1)
    return within(a[: len(a) - low], b[: len(b) - low], EDITS)


def _print(line: bytes) -> int:
    """What Spark's ``xxhash64`` gives for the line."""
    found = xxhash.xxh64_intdigest(line, seed=42)
    return found - 2**64 if found >= 2**63 else found


def _long_lines(text: str | None) -> set[bytes]:
    return {line for line in (text or "").encode().split(b"\n") if len(line) >= NEAR_FROM}


def dedup_lines(docs: DataFrame, common_in: int = COMMON_IN, short_common_in: int = SHORT_COMMON_IN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from the text, and ``n_lines`` and ``n_removed`` added.

    A line of ``NEAR_FROM`` bytes or more is repeated when ``common_in`` documents hold it or lines
    within two edits of it, a shorter one when ``short_common_in`` documents hold it. It stays in the document
    with the smallest id, once. Equal texts are one document, whatever their ids, and keep or lose
    the same lines; different texts under one id are different documents; a NULL id comes last.
    Empty lines stay. Repeated lines go whatever their share of the text, with two exceptions for
    document dedup to settle: a near copy of one document loses only boilerplate, and a text of
    nothing but repeated lines stays whole. NULL and empty texts are kept as they are, with no lines removed. Columns
    named like the new ones are replaced.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("x"), F.col(text_col).alias("text"))
    at = F.struct(F.col("id").isNull().alias("missing"), "id", "x", F.octet_length("text").alias("size"))
    lines = texts.select("x", at.alias("at"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).where("line <> ''")
    lines = lines.select("x", "at", F.xxhash64("line").alias("print"), (F.octet_length("line") >= NEAR_FROM).alias("long"))
    # Counted after equal texts are taken together.
    each = lines.groupBy("print", "x").agg(F.min("at").alias("at"), F.first("long").alias("long"))
    firsts = stored(each.groupBy("print").agg(F.count("*").alias("n"), F.min("at").alias("first"), F.first("long").alias("long")), "line_firsts")
    near = _near_lines(spark, texts.select("text"), each.select("print", "x"), firsts, common_in)

    enough = F.coalesce("enough", F.col("n") >= F.when(F.col("long"), common_in).otherwise(short_common_in))
    repeated = firsts.join(near, "print", "left").where(enough)
    # An earlier line within two edits takes the place of the first equal one.
    source = F.coalesce("earlier", "first")
    repeated = repeated.select("print", "n", source["x"].alias("of"), source["size"].alias("size"))
    marks = lines.select("x", "print").distinct().join(repeated, "print")
    marks = marks.groupBy("x").agg(F.collect_list(F.struct("print", "n", "of", "size")).alias("__marks"))

    @F.arrow_udf("text string, n_removed int")
    def cut(column: pa.Array, own: pa.Array, marked: pa.Array) -> pa.Array:
        texts, removed = zip(*(_cut(t.as_py(), x.as_py(), m.as_py()) for t, x, m in zip(column, own, marked))) if len(column) else ((), ())
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(removed, pa.int32())], names=["text", "n_removed"])

    whole = docs.withColumn("__x", F.xxhash64(text_col)).join(marks.withColumnRenamed("x", "__of"), F.col("__x") == F.col("__of"), "left")
    # Only texts with marked lines go to Python, and only those that lose some come back.
    whole = whole.select(*docs.columns, cut(F.when(F.col("__marks").isNotNull(), F.col(text_col)), "__x", "__marks").alias("__cut"))
    keep = [F.coalesce("__cut.text", text_col).alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    n_lines = F.when(F.col(text_col).isNull(), 0).otherwise(F.size(F.split(text_col, "\n")))
    return whole.select(*keep, n_lines.alias("n_lines"), "__cut.n_removed")


def _near_lines(spark: SparkSession, texts: DataFrame, places: DataFrame, firsts: DataFrame, common_in: int) -> DataFrame:
    """For each line that has others within two edits: its ``print``; ``earlier``, the first place of
    one that an earlier document has, or NULL; and whether ``enough`` documents hold it or them."""

    def keyed(places_of: Callable[[int], list[tuple[int, int, int, int]]], bits: Broadcast | None) -> Callable:
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            places: dict[int, list] = {}

            def full(prints: list[int], sizes: list[int], keys: list[int]) -> pa.RecordBatch:
                every, of = np.array(keys, dtype=np.int64), np.repeat(np.array(prints, dtype=np.int64), sizes)
                if bits is not None:
                    passed = passes(bits.value, every)
                    every, of = every[passed], of[passed]
                return pa.RecordBatch.from_arrays([pa.array(of), pa.array(every)], names=["print", "key"])

            for batch in batches:
                prints, sizes, keys = [], [], []
                for value in batch.column(0):
                    for line in _long_lines(value.as_py()):
                        size = len(line)
                        if size not in places:
                            places[size] = places_of(size)
                        prints.append(_print(line))
                        sizes.append(len(places[size]))
                        keys += [_key(other, segment, line[a:b]) for other, segment, a, b in places[size]]
                        if len(keys) >= KEYS_AT_ONCE:
                            yield full(prints, sizes, keys)
                            prints, sizes, keys = [], [], []
                yield full(prints, sizes, keys)

        return send

    own = lambda size: [(size, i, a, b) for i, (a, b) in enumerate(_segments(size))]
    moved = lambda size: [place for place in probe_places(size) if place not in own(size)]
    index = stored(texts.mapInArrow(keyed(own, None), "print long, key long").distinct(), "line_segments")
    bits = spark.sparkContext.broadcast(filter_bits(index.select("key")))
    probes = texts.mapInArrow(keyed(moved, bits), "print long, key long").distinct()
    every = stored(index.withColumn("held", F.lit(True)).union(probes.withColumn("held", F.lit(False))), "line_keys")
    met = every.groupBy("key").agg(F.max("held").alias("any"), F.min("print").alias("a"), F.max("print").alias("b")).where("any and a <> b").select("key")
    hits = stored(every.join(met, "key"), "line_hits")
    wanted = spark.sparkContext.broadcast(filter_bits(hits.select("print")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                lines = list(set().union(*(_long_lines(v.as_py()) for v in batch.column(0).slice(start, 512))))
                prints = np.array([_print(line) for line in lines], dtype=np.int64)
                passed = pa.array(passes(wanted.value, prints))
                yield pa.RecordBatch.from_arrays([pa.array(prints).filter(passed), pa.array(lines, pa.binary()).filter(passed)], names=["print", "line"])

    found = texts.mapInArrow(fetch, "print long, line binary").dropDuplicates(["print"])
    found = stored(found.join(firsts.select("print", "first", "n"), "print"), "met_lines")
    # The documents of a line that is in enough of them need not be known.
    few = places.join(found.where(F.col("n") < common_in).select("print"), "print").groupBy("print").agg(F.collect_list("x").alias("docs"))
    found = found.join(few, "print", "left")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, met = [], []

        def meet() -> None:
            for i, (_, name, held, line, docs, x, _) in enumerate(met):
                all_docs, enough, earlier, near = set(docs or ()), docs is None, None, False
                for j, (_, _, other_held, other, other_docs, other_x, first) in enumerate(met):
                    if enough and (earlier or j > i):
                        break
                    new = x != other_x if enough or j < i and not earlier else False
                    new = new or not enough and (other_docs is None or not all_docs.issuperset(other_docs))
                    if i != j and new and (held or other_held) and _near(line, other):
                        near = True
                        all_docs.update(other_docs or ())
                        enough = enough or other_docs is None or len(all_docs) >= common_in
                        if j < i and x != other_x and not earlier:
                            earlier = first.as_py()
                if near:
                    rows.append((name, earlier, enough, list(all_docs)[:common_in]))

        def full(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [(), (), (), ()]
            types = [pa.int64(), kind, pa.bool_(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["print", "earlier", "enough", "docs"])

        for batch in batches:
            firsts = batch.column(5)
            for row in zip(*(batch.column(c).to_pylist() for c in range(5)), firsts.field("x").to_pylist(), firsts):
                if met and met[0][0] != row[0]:
                    meet()
                    met = []
                met.append(row)
            if len(rows) >= ROWS_AT_ONCE:
                yield full(firsts.type)
                rows = []
        if met:
            meet()
            yield full(firsts.type)

    kind = firsts.schema["first"].dataType.simpleString()
    ordered = hits.join(found, "print").select("key", "print", "held", "line", "docs", "first").repartition("key").sortWithinPartitions("key", "first", "print")
    pairs = ordered.mapInArrow(compare, f"print long, earlier {kind}, enough boolean, docs array<long>")
    # Lines may meet different ones under each of their keys.
    documents = F.size(F.array_distinct(F.flatten(F.collect_list("docs"))))
    return stored(pairs.groupBy("print").agg(F.min("earlier").alias("earlier"), (F.max("enough") | (documents >= common_in)).alias("enough")), "near_lines")


class _Lines(dict):
    """Lines by the keys of their segments."""

    def add(self, line: bytes) -> None:
        for key in index_keys(line):
            self.setdefault(key, []).append(line)

    def near(self, line: bytes) -> bool:
        places = [_key(other, i, line[a:b]) for other, i, a, b in probe_places(len(line))] if self else []
        return any(line == other or (len(line) >= NEAR_FROM and _near(line, other)) for key in places for other in self.get(key, ()))


def _is_copy(lines: list[bytes], marked: list[dict | None], shared: set[int], boilerplate: set[int]) -> bool:
    """Whether nearly all but the boilerplate is one other document, and nearly all of that."""
    common = sum(len(lines[n]) for n in boilerplate)
    by: dict[tuple[int, int], int] = {}
    for mark, line in ((marked[n], lines[n]) for n in shared):
        if mark:
            by[mark["of"], mark["size"]] = by.get((mark["of"], mark["size"]), 0) + len(line)
    rest = sum(map(len, lines)) - common
    return any(size >= COPY * rest and size + common >= COPY * other for (_, other), size in by.items())


def _cut(text: str | None, own: int, marks: list[dict] | None) -> tuple[str | None, int]:
    """The text without its repeated lines, or None if it stays as it is, and their number."""
    if text is None or marks is None:
        return None, 0
    lines = text.encode().split(b"\n")
    of = {mark["print"]: mark for mark in marks}
    marked = [of.get(_print(line)) if line else None for line in lines]
    gone = {n for n, mark in enumerate(marked) if mark and mark["of"] != own}
    # Of the repeated lines that have their first place here, and those near them, one stays.
    here, stay = _Lines(), _Lines()
    for n, mark in enumerate(marked):
        if mark and n not in gone:
            here.add(lines[n])
    for n, line in enumerate(lines):
        if line and n not in gone and here.near(line):
            if stay.near(line):
                gone.add(n)
            else:
                stay.add(line)
    boilerplate = {n for n in gone if marked[n] and marked[n]["n"] >= BOILERPLATE_IN}
    if _is_copy(lines, marked, gone - boilerplate, boilerplate):
        gone = boilerplate
    if all(n in gone for n, line in enumerate(lines) if line):
        gone = set()
    return b"\n".join(line for n, line in enumerate(lines) if n not in gone).decode() if gone else None, len(gone)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document after line dedup: its number of lines, those removed, and a digest of the rest."""
    cut = dedup_lines(read(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("text_sha256"))
