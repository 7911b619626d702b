"""Removing long passages that occur more than once anywhere in the corpus, byte by byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts elsewhere. Listing the
suffix of every byte would multiply the corpus, so only places that can matter are compared, by
prefix polynomial hashes, which give the hash of any substring from two sums:

1. Every window of ``LENGTH`` bytes has an anchor, the place in it where a short string has the
   smallest hash. Equal windows have equal anchors, so windows whose anchor string occurs once
   in the corpus are done with.
2. The windows of an anchor are taken in cells of a few dozen neighbours. All share a core; if
   no other cell has it, none of them repeats. If the whole cell occurs again, all do.
3. Only cells with a shared core but different surroundings, at the ends of a repeated passage,
   are compared window by window, one cell for each distinct content.

Counts combine before each shuffle and joins carry narrow rows, so a passage held by a third of
all documents is no bottleneck. Substrings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import filter_bits, passes
from tidemark.llm.tables import read, stored

LENGTH = 400
ANCHOR = 100
CELL = 38
#: Long texts are searched in parts of so many bytes.
PART = 2**20
BASE = 0x9E3779B97F4A7C15
U64 = np.uint64
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    factors = np.full(PART + LENGTH, base, dtype=U64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSE = _powers(BASE), _powers(pow(BASE, -1, 2**64))


class Hashes:
    """Hashes of the substrings of ``data``, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, dtype=U64), np.cumsum(_VALUES[data] * _POWERS[: len(data)])))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * _INVERSE[start] + (end - start).astype(U64)
        h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
        return h ^ (h >> U64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by running minima from both ends of blocks."""
    n = len(values)
    blocks = np.pad(values, (0, -n % width), constant_values=2**64 - 1).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def parts(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """The text's bytes in parts that overlap by one window less a byte, each with its offset."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    for start in range(0, max(len(data) - LENGTH + 1, 0), PART):
        yield start, data[start : start + PART + LENGTH - 1]


def anchors(hashes: Hashes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a part its anchor's place; and the hash of the string at each place."""
    at = np.arange(size - ANCHOR + 1)
    own = hashes.of(at, at + ANCHOR)
    # Ties go to the first place.
    ranked = own >> U64(22) << U64(22) | at.astype(U64)
    return (_sliding_min(ranked, LENGTH - ANCHOR + 1) & U64(2**22 - 1)).astype(np.int64), own


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def repeated_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Matches never cross texts, overlapping ones count, and all are judged on the input. NULL and
    short texts have nothing removed. Rows repeated with the same text, empty ids and extra columns
    need no care, as results belong to texts. Columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    print_of = F.struct(F.xxhash64(text_col).alias("x"), F.xxhash64(F.lit(1), text_col).alias("y"))
    texts = docs.select(print_of.alias("print"), F.col(text_col).alias("text")).select("print.x", "print.y", "text")

    def anchor_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                for _, data in parts(value.as_py()):
                    place, own = anchors(Hashes(data), len(data))
                    yield pa.RecordBatch.from_arrays([pa.array(own[np.unique(place)].view(np.int64))], names=["h"])

    shared = texts.select("text").mapInArrow(anchor_strings, "h long").groupBy("h").count().where("count > 1").select("h")
    bits = spark.sparkContext.broadcast(filter_bits(shared))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, value in enumerate(batch.column(2)):
                for offset, data in parts(value.as_py()):
                    hashes, n = Hashes(data), len(data)
                    place, own = anchors(hashes, n)
                    window = np.flatnonzero(passes(bits.value, own)[place])
                    cell = (place[window] - window) // CELL
                    first = _starts(place[window], cell)
                    if not len(first):
                        continue
                    begin, end = window[first], window[np.append(first[1:], len(window)) - 1]
                    last = place[begin] - cell[first] * CELL
                    low, high = last - CELL + 1, last + LENGTH
                    # Two anchors may have cells at one place, so a cell only equals those as far from their anchor.
                    away = cell[first].astype(U64) << U64(12)
                    core = hashes.of(last, low + LENGTH) ^ away
                    # At the ends of a text a cell is cut short, and only equals one cut in the same way.
                    a, b = np.maximum(low, 0), np.minimum(high, n)
                    around = hashes.of(a, b) ^ away ^ ((a - low) * 64 + (high - b)).astype(U64)
                    ids = [pa.array(np.full(len(first), batch.column(c)[i].as_py())) for c in (0, 1)]
                    numbers = [pa.array(v + offset) for v in (begin, end)]
                    hashed = [pa.array(h.view(np.int64)) for h in (core, around)]
                    yield pa.RecordBatch.from_arrays([*ids, *numbers, *hashed], names=["x", "y", "begin", "end", "core", "around"])

    kind = "x long, y long, begin long, end long, core long, around long"
    found = stored(texts.mapInArrow(cells, kind), "repeat_cells")
    classes = found.groupBy("core", "around").agg(F.count("*").alias("n"), F.min(F.struct("x", "y", "begin", "end")).alias("one"))
    classes = stored(classes, "cell_contents")
    whole = found.join(classes.where("n > 1").select("core", "around"), ["core", "around"]).select("x", "y", "begin", "end")
    unsure = classes.groupBy("core").count().where("count > 1").select("core")
    tested = classes.join(unsure, "core").select("one.*", (F.col("n") == 1).alias("open"))
    tested = tested.groupBy("x", "y").agg(F.collect_list(F.struct("begin", "end", "open")).alias("cells"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y, text, own in zip(*(batch.column(c) for c in range(4))):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                at, hashed, opened = [], [], []
                for cell in own.as_py():
                    # Cells of equal content hold the same windows, as each belongs to one anchor.
                    start = np.arange(cell["end"] - cell["begin"] + 1)
                    hashed.append(Hashes(data[cell["begin"] : cell["end"] + LENGTH]).of(start, start + LENGTH))
                    at.append(start + cell["begin"])
                    opened.append(np.full(len(start), cell["open"]))
                at = np.concatenate(at)
                ids = [pa.array(np.full(len(at), v.as_py())) for v in (x, y)]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(at), pa.array(np.concatenate(hashed).view(np.int64)), pa.array(np.concatenate(opened))], names=["x", "y", "at", "h", "open"])

    near_ends = stored(texts.join(tested, ["x", "y"]).mapInArrow(windows, "x long, y long, at long, h long, open boolean"), "end_windows")
    again = near_ends.groupBy("h").count().where("count > 1").select("h")
    single = near_ends.where("open").join(again, "h").select("x", "y", F.col("at").alias("begin"), F.col("at").alias("end"))
    spans = whole.union(single).distinct().groupBy(F.struct("x", "y").alias("__print")).agg(F.collect_list(F.struct("begin", "end")).alias("__spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(column: pd.Series, marked: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, m) for t, m in zip(column, marked)], columns=["kept", "n_bytes", "n_removed", "n_spans"])

    added = ("kept", "n_bytes", "n_removed", "n_spans")
    keep = [c for c in docs.columns if c not in added]
    keyed = docs.select(*keep, print_of.alias("__print"))
    return keyed.join(spans, "__print", "left").select(*keep, cut(text_col, "__spans").alias("__cut")).select(*keep, "__cut.*")


def _cut(text: str | None, spans) -> tuple[bytes, int, int, int]:
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    for span in spans if spans is not None else []:
        change[span["begin"]] += 1
        change[span["end"] + LENGTH] -= 1
    gone = np.cumsum(change)[:-1] > 0
    runs = int(np.count_nonzero(np.diff(np.concatenate(([False], gone)).astype(np.int8)) == 1))
    return data[~gone].tobytes(), len(data), int(gone.sum()), runs


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document after repeated passages are removed, as counts and a digest of what stays."""
    cut = repeated_spans(read(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
