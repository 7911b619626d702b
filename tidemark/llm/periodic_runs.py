"""Stretches of words that repeat themselves over and over, as stuck generators and bad scrapes leave them.

A run is a stretch whose words recur every ``period`` words, at least four times over, and that no
neighbouring word extends. Runs are found by internal pattern matching:

1. Suffixes of the words are sorted by doubling. On the way every block of 2, 4, 8, ... words gets
   the range of the suffix array in which its occurrences lie.
2. A run of period p holds a whole block of the dyadic grid whose length m is the power of two with
   p < m <= 2p, and the block's nearest occurrence, before it or after it, is p words away. A wavelet
   tree over the suffix array answers that range successor query for all blocks at once.
3. Equal distances in a row are one progression. It is extended word by word to its full length.

Texts are independent of each other, so nothing is shuffled. Work per word is logarithmic at most,
and memory follows the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Texts are taken together up to so many bytes; a longer one goes alone.
TOGETHER = 2**22
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Order statistics of any range of ``values``, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for shift in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            one = (values >> shift & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~one)))
            self.levels.append((shift, zeros))
            values = np.concatenate((values[~one], values[one]))

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each range are less than its ``bound``."""
        count = np.zeros(len(low), dtype=np.int64)
        for shift, zeros in self.levels:
            a, b, one = zeros[low], zeros[high], (bound >> shift & 1).astype(bool)
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value in place ``k`` (from 0) of each range, in ascending order."""
        value = np.zeros(len(low), dtype=np.int64)
        for shift, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            k = np.where(one, k - (b - a), k)
            value |= one.astype(np.int64) << shift
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted ``keys``, where its run of equal keys begins, and how long it is."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    size = np.diff(np.append(first, len(keys)))
    return np.repeat(first, size), np.repeat(size, size)


def _blocks(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``words``, and a row for each grid block that recurs in its text:
    its place, its length and the range of the suffix array that holds its occurrences."""
    n, kinds = len(words), int(words.max()) + 2
    follows = np.append(text[1:] == text[:-1], False)
    pair = (text * kinds + words) * kinds + np.where(follows, np.append(words[1:], 0) + 1, 0)
    suffixes = np.argsort(pair)
    first, size = _groups(pair[suffixes])
    rank = np.empty(n, dtype=np.int64)
    rank[suffixes] = first
    found, m = [], 2
    slot = np.flatnonzero(size > 1)
    first, size = first[slot], size[slot]
    while len(slot):
        at = suffixes[slot]
        on_grid = at % m == 0
        found.append(np.stack((at, np.full(len(at), m), first, first + size))[:, on_grid])
        after = np.minimum(at + m, n - 1)
        inside = (at + m < n) & (text[after] == text[at])
        key = rank[at] * (n + 1) + np.where(inside, rank[after] + 1, 0)
        order = np.argsort(key)
        begin, size = _groups(key[order])
        suffixes[slot], first = at[order], slot[begin]
        rank[suffixes[slot]] = first
        slot, first, size = (v[size > 1] for v in (slot, first, size))
        m *= 2
    return suffixes, np.concatenate(found, axis=1) if found else np.empty((4, 0), dtype=np.int64)


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words of ``a`` and ``b`` agree."""
    end, step = min(len(a), len(b)), 32
    at = 0
    while at < end:
        differ = np.flatnonzero(a[at : min(at + step, end)] != b[at : min(at + step, end)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return end


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows of start, end and period of every run, by start and period.

    ``words`` numbers the words of one or more texts, one text after the other; ``text`` says which
    text each belongs to. Runs never cross texts.
    """
    none = np.empty((0, 3), dtype=np.int64)
    if len(words) < LEAST_WORDS:
        return none
    suffixes, (at, m, low, high) = _blocks(words, text)
    if not len(at):
        return none
    # Only suffixes that some block's range covers are indexed.
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, low, 1)
    np.add.at(covered, high, -1)
    kept = np.cumsum(covered)[:-1] > 0
    tree, moved = WaveletTree(suffixes[kept]), np.concatenate(([0], np.cumsum(kept)))
    low, high = moved[low], moved[high]
    own = tree.below(low, high, at)
    starts, periods = [], []
    for step in (-1, 1):
        some = np.flatnonzero((own + step >= 0) & (own + step < high - low))
        other = tree.smallest(low[some], high[some], own[some] + step)
        period = np.abs(other - at[some])
        near = (2 * period >= m[some]) & (period < m[some])
        starts.append(np.minimum(other, at[some])[near])
        periods.append(period[near])
    start, period = np.concatenate(starts), np.concatenate(periods)
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # The block that a period is found by has the power of two above it as its length.
    end = start + period + 2 ** np.ceil(np.log2(period + 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (period[1:] != period[:-1]) | (start[1:] > end[:-1] - period[:-1]))))[: len(start)]
    last = np.append(new[1:], len(start)) - 1
    runs = set()
    for s, e, p in zip(start[new].tolist(), end[last].tolist(), period[new].tolist()):
        first, past = np.searchsorted(text, text[s]), np.searchsorted(text, text[s], side="right")
        e += _alike(words[e:past], words[e - p : past - p])
        s -= _alike(words[first:s][::-1], words[first + p : s + p][::-1])
        if e - s >= max(LEAST_WORDS, LEAST_PERIODS * p):
            runs.add((s, p, e))
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without their repeats."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    parent, flat = pc.list_parent_indices(split).to_numpy(zero_copy_only=False).astype(np.int64), split.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    parent, flat = parent[real.to_numpy(zero_copy_only=False)], flat.filter(real)
    runs = find_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), parent)
    change = np.zeros(len(flat) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    stays = np.cumsum(change)[:-1] == 0
    edges = np.arange(len(texts) + 1)
    offsets = lambda of: pa.array(np.searchsorted(of, edges), pa.int32())
    left = pa.ListArray.from_arrays(offsets(parent[stays]), flat.filter(pa.array(stays)))
    own = parent[runs[:, 0]]
    first = np.searchsorted(parent, own)
    fields = [pa.array(v) for v in (runs[:, 0] - first, runs[:, 1] - runs[:, 0], runs[:, 2])]
    return pa.ListArray.from_arrays(offsets(own), pa.StructArray.from_arrays(fields, fields=list(RUN))), pc.binary_join(left, " ")


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of consecutive slices of at most ``TOGETHER`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).tolist()
    first = total = 0
    for i, size in enumerate(sizes):
        if i > first and total + size > TOGETHER:
            yield first, i - first
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes) - first


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, its ``runs`` and ``collapsed``, the text without repeats.

    Words are separated by white space of ASCII. ``runs`` lists start (word number from 0), length
    and period of each run by start and period; of overlapping runs all are listed. ``collapsed``
    keeps the first period of each run and joins all words that stay by one space. A NULL or empty
    text has no runs and an empty ``collapsed``. Repeated rows and NULL ids are rows like any other;
    other columns are ignored; an empty table gives an empty result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in _slices(batch.column(1)):
                part = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays([part.column(0), *_collapse(part.column(1))], names=["id", "runs", "collapsed"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(search, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_summary(found: DataFrame) -> DataFrame:
    """The result of :func:`periodic_runs` as numbers: how many runs each text has, its longest one
    (the earliest of equals, then the one of the shortest period) and digests of all runs and of the
    collapsed text. A text without runs has NULL for the longest one."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    named = found.withColumn("__longest", longest)
    return named.select(
        *[c for c in found.columns if c not in ("runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("__longest.s")).alias("start"),
        F.col("__longest.length").alias("length"),
        (-F.col("__longest.p")).alias("period"),
        F.expr("1000 * __longest.length div -__longest.p").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
