"""Connected components of links between rows, and a fixed-size filter for keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

#: Bits of a key filter. Its size is fixed, whatever the data; a fuller one only filters less.
FILTER_BITS = 2**26


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (``a``, ``b``).

    Each round hooks every node to its smallest neighbour and carries the links over to the nodes
    hooked to, until none is left. That at least halves the nodes that still have links, so chains
    of any length take few rounds. Minima are combined before the shuffle.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    hooks = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hook = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "hooks")
        hooks.append(hook)
        left = links.join(hook, "a").select("b", F.col("to").alias("c"))
        moved = left.join(hook.withColumnRenamed("a", "b"), "b").select(F.least("to", "c").alias("a"), F.greatest("to", "c").alias("b"))
        links = stored(moved.where("a <> b").distinct(), "links")
    if not hooks:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = hooks[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for hook in hooks[1:]:
        next_ = hook.select(F.col("a").alias("component"), "to")
        found = found.join(next_, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return stored(found, "components")


def _places(keys: np.ndarray) -> np.ndarray:
    """The bit of the filter that each 64-bit key hashes to."""
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - (FILTER_BITS.bit_length() - 1))


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key passes the filter: always if it was put in, rarely otherwise."""
    at = _places(keys)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def filter_bits(keys: DataFrame) -> np.ndarray:
    """A filter that passes every key in the single column of ``keys``, as packed bits (8 MB)."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_places(batch.column(0).to_numpy()))
            bits = np.left_shift(np.uint64(1), at & np.uint64(63)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bits)], names=["word", "bits"])

    words = keys.mapInArrow(places, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    full = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    full[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return full
