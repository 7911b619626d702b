"""Packing tokenized documents into as few training sequences as best-fit finds.

Documents end with a separator token; only those longer than a sequence are cut. Best-fit takes the
longest pieces first and puts each where it leaves the least room. Done piece by piece that is one
long chain of decisions, so it is done in bulk:

* Pieces of one length are alike, and so are sequences with the same room. Pieces are counted by
  length in one distributed pass, which leaves at most one number per length however many there are.
* A sweep over the lengths, longest first, finds the successor of each: the smallest room that holds
  it. All pieces of that length are matched at once with all sequences of that room, by rank; what is
  left over goes on to the next room, or opens sequences. Then the rooms are updated.
* Every piece finds its place by its rank among the pieces of its length, in parallel. Ranks come
  from counters that tasks keep while they encode, so a length held by a third of all pieces is not
  sorted anywhere.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored

SEQUENCE = 2048
SEPARATOR = 0
TOKENIZER = "word_bpe_49k.json"
SLICE_BYTES = 2**22
#: A worker forgets the words it has encoded once it knows so many.
KNOWN_WORDS = 2**20
#: Ranks take the low bits of a place's key, lengths the high ones.
RANK_BITS = 48


def tokenizer_file(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The tokenizer's definition for all tasks, from ``folder`` or ``$TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast((Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER).read_text())


class WordEncoder:
    """Token ids of texts, for tokenizers whose tokens never reach across white space.

    Each word is encoded once and remembered, as most of a text is words met before. Strings that
    look like special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = [text.split() for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        for first in range(0, len(new), 10_000):
            some = new[first : first + 10_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(some, encoded))
        return (b"".join(map(self.known.__getitem__, words)) for words in split)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def best_fit(counts: dict[int, int], room: int = SEQUENCE) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Each row places pieces of one length, from a rank on: length, first rank, first sequence, pieces
    in each sequence, and the offset of the first of them. A row holds until the next one.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(room + 1)]
    placed, opened = [], 0

    def keep(gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            free[gap].append((first, sequences))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, room + 1) if free[g]), None)
            if gap is None:
                gap, each = room, room // length
                needed = -(-left // each)
                keep(room, opened, needed)
                opened += needed
            first, sequences = free[gap].pop()
            each = gap // length
            taken = min(left, sequences * each)
            placed.append((length, rank, first, each, room - gap))
            full, rest = divmod(taken, each)
            keep(gap - each * length, first, full)
            keep(gap - rest * length, first + full, int(rest > 0))
            keep(gap, first + full + (rest > 0), sequences - full - (rest > 0))
            rank, left = rank + taken, left - taken
    return np.array(sorted(placed), dtype=np.int64).reshape(-1, 5)


def packed(docs: DataFrame, tokenizer: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document's id, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``token_ids`` (little-endian, 32 bits each), ``sequence_id`` and its ``offset`` there.

    Every document ends with token 0, so a NULL or empty text is one piece of one token. Repeated rows
    and NULL ids are packed like any other row; other columns are ignored; an empty table gives an
    empty result. Reruns may place pieces of equal length differently.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, met, task = _encoder(tokenizer.value), [0] * (SEQUENCE + 1), TaskContext.get().partitionId()
        end = np.array([SEPARATOR], dtype="<u4").tobytes()
        for batch in batches:
            for rows, texts in _slices(batch.column(1)):
                of, pieces, starts, lengths, ids, ranks = [], [], [], [], [], []
                for row, tokens in zip(rows, encoder.encode(texts)):
                    tokens += end
                    for piece, at in enumerate(range(0, len(tokens), 4 * SEQUENCE)):
                        own = tokens[at : at + 4 * SEQUENCE]
                        n = len(own) // 4
                        for column, value in zip((of, pieces, starts, lengths, ids, ranks), (row, piece, at // 4, n, own, met[n])):
                            column.append(value)
                        met[n] += 1
                columns = [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                numbers = [pa.array([task] * len(of), pa.int32()), pa.array(ranks, pa.int64())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), *columns, *numbers], names=["id", "piece", "start", "length", "token_ids", "task", "rank"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, token_ids binary, task int, rank long"
    pieces = stored(texts.mapInArrow(encode, schema), "token_pieces")

    counts = stored(pieces.groupBy("task", "length").count(), "piece_counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.sparkContext.broadcast(best_fit(total))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, first_rank, sequence, each, offset = (rows := places.value).T
        row = np.searchsorted(rows[:, 0] << RANK_BITS | first_rank, length << RANK_BITS | rank, side="right") - 1
        nth = rank - first_rank[row]
        found = [pa.array(sequence[row] + nth // each[row]), pa.array(offset[row] + nth % each[row] * length)]
        return pa.StructArray.from_arrays(found, names=["sequence_id", "offset"])

    found = pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("before") + F.col("rank")))
    return found.select(F.col("id").alias(id_col), "piece", "start", "length", "token_ids", "place.sequence_id", "place.offset")


def _slices(texts: pa.Array) -> Iterator[tuple[list[int], list[bytes]]]:
    """Row numbers and texts, as bytes, of slices of a few megabytes."""
    rows, some, size = [], [], 0
    for row, value in enumerate(texts):
        text = (value.as_py() or "").encode()
        rows.append(row)
        some.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield rows, some
            rows, some, size = [], [], 0
    if rows:
        yield rows, some


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2,048 tokens, and a digest of its ids."""
    pieces = packed(read(spark, root, "documents"), tokenizer_file(spark))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
