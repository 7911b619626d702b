"""The strongest collocations of each language: phrases whose words keep to each other.

A phrase that occurs ``a`` times scores a * a / (l * r) for parts that occur ``l`` and ``r`` times,
at the cut that scores lowest. Phrases grow word by word, best first:

1. Single words are counted, then pairs of words that are frequent enough themselves.
2. A longer phrase occurs no more often than the pair it begins with, so that pair's count over
   that of its first word bounds the score of everything grown from it. Each language has a floor,
   the score of a pair far enough down its list; only pairs that can reach the floor are extended,
   and pairs above it are checked for longer phrases that they are merely a part of.
3. Once enough phrases survive at or above the floor, the list is settled, ties included. Otherwise
   the floor of that language is lowered and its frontier grows.

Counts are exact. Words travel as 64-bit ids, which are checked to be unique. Tasks count their
texts in slices and Spark adds the counts up, so a frequent phrase costs a row per slice.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import filter_bits, passes
from tidemark.llm.tables import read, stored

#: A phrase must occur so often.
LEAST = 10
#: A phrase goes if a longer one that holds it occurs at least so often, in percent.
MOSTLY_PART = 50
TOP = 2000
SCALE = 1_000_000
#: A first frontier holds so many times the phrases wanted; each next one so many times more.
WIDER = 2
SLICE_BYTES = 2**22
BATCH_ROWS = 2**15

#: 0: part of a word, 1: between words, 2: between pieces, which phrases never cross.
KIND = np.zeros(256, dtype=np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def split(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in lower case (A-Z only), and the number of the piece each stands in."""
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    kind = KIND[data]
    inside = kind == 0
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate(([0], np.cumsum(end - start))).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])])
    return words, np.cumsum(kind == 2)[start]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Language, distinct words, word numbers and piece numbers of slices of the texts, each in one language."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = (value.as_py() or "").encode()
            texts.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= SLICE_BYTES:
                yield lang, *_numbered(texts.pop(lang))
                del sizes[lang]
        for lang, some in texts.items():
            yield lang, *_numbered(some)


def _numbered(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, piece = split(texts)
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), piece


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in batches that Spark holds in little memory."""
    return (batch.slice(i, BATCH_ROWS) for i in range(0, batch.num_rows, BATCH_ROWS))


def _ids(words: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed=seed) for w in words.to_pylist()), dtype=np.uint64, count=len(words))


def _pair_key(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return x ^ (y << np.uint64(1) | y >> np.uint64(63))


def _pair_column(x: str, y: str) -> Column:
    """The same key as :func:`_pair_key`."""
    return F.col(x).bitwiseXOR(F.shiftleft(y, 1).bitwiseOR(F.shiftrightunsigned(y, 63)))


def _count_words(texts: DataFrame, seed: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, code, _ in _slices(batches):
            n = np.bincount(code, minlength=len(words))
            columns = [pa.array([lang] * len(words), pa.string()), words.cast(pa.string()), pa.array(_ids(words, seed).view(np.int64)), pa.array(n)]
            yield from _small(pa.RecordBatch.from_arrays(columns, names=["lang", "word", "x", "n"]))

    counted = texts.mapInArrow(count, "lang string, word string, x long, n long")
    return stored(counted.groupBy("lang", "word", "x").agg(F.sum("n").alias("n")), "word_counts")


def _count_phrases(texts: DataFrame, seed: int, names: str, wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Frequent phrases of as many words as ``names`` has letters, one column of word ids for each.

    ``wanted`` gets the ids of all words in order and says at which of them a wanted phrase may begin.
    """
    length = len(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, code, piece in _slices(batches):
            ids, last = _ids(words, seed), len(code) - length + 1
            if last <= 0:
                continue
            at = np.flatnonzero(wanted(ids[code]) & (piece[:last] == piece[length - 1 :]))
            key = code[at]
            for j in range(1, length):
                if j > 1:
                    key = np.unique(key, return_inverse=True)[1]
                key = key * len(words) + code[at + j]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            found = [pa.array(ids[code[at[first] + j]].view(np.int64)) for j in range(length)]
            columns = [pa.array([lang] * len(n), pa.string()), *found, pa.array(n)]
            yield from _small(pa.RecordBatch.from_arrays(columns, names=["lang", *names, "n"]))

    kind = ", ".join(f"{c} long" for c in names)
    counted = texts.mapInArrow(count, f"lang string, {kind}, n long").groupBy("lang", *names).agg(F.sum("n").alias("a"))
    return stored(counted.where(F.col("a") >= LEAST), f"phrases_of_{length}")


def _score(a: str, left: str, right: str) -> Column:
    """Rounded down; products have up to 36 digits, enough for phrases that occur 10^15 times."""
    whole = lambda c: f"cast({c} as decimal(15))"
    return F.expr(f"{SCALE} * ({whole(a)} * {whole(a)}) div ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, top: int = TOP, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The first ``top`` phrases of two or three words of each language: ``lang``, ``rank`` (from 1),
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, ``n`` (all words of the
    language) and ``score`` in millionths.

    Phrases are ranked by score, then count, then bytes. A NULL language is ``und``; a NULL or empty
    text has no words; repeated rows count each time; other columns are ignored. A language without a
    phrase that occurs ten times has no rows, nor has an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    for seed in itertools.count():
        words = _count_words(texts, seed)
        if words.groupBy("x").agg(F.min("word").alias("a"), F.max("word").alias("b")).where("a <> b").isEmpty():
            break
    frequent = words.where(F.col("n") >= LEAST)
    known = spark.sparkContext.broadcast(filter_bits(frequent.select("x")))

    def both_frequent(ids: np.ndarray) -> np.ndarray:
        good = passes(known.value, ids)
        return good[:-1] & good[1:]

    pairs = _count_phrases(texts, seed, "xy", both_frequent)
    pairs = pairs.join(frequent.select("lang", "x", F.col("n").alias("l")), ["lang", "x"])
    pairs = pairs.join(frequent.select("lang", F.col("x").alias("y"), F.col("n").alias("r")), ["lang", "y"])
    pairs = pairs.withColumn("score", _score("a", "l", "r")).withColumn("reach", F.expr(f"{SCALE} * a div l"))
    pairs = stored(pairs, "scored_pairs")

    settled, width = [], top * WIDER
    while not pairs.isEmpty():
        best = pairs.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))).where(F.col("place") <= width)
        # One row per language; stored, so that Spark knows how small it is and moves no pairs to join it.
        floors = stored(best.groupBy("lang").agg(F.when(F.count("*") == width, F.min("score")).otherwise(0).alias("floor")), "score_floors")
        open_pairs = stored(pairs.join(floors, "lang"), "open_pairs")
        found = stored(_survivors(texts, seed, open_pairs), "surviving_phrases")
        done = found.groupBy("lang", "floor").count().where((F.col("count") >= top) | (F.col("floor") == 0)).select("lang")
        done = stored(done, "settled_languages")
        settled.append(found.join(done, "lang", "left_semi").drop("floor"))
        pairs = stored(pairs.join(done, "lang", "left_anti"), "unsettled_pairs")
        width *= WIDER * WIDER

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = settled[0] if settled else _survivors(texts, seed, pairs.withColumn("floor", F.lit(0).cast("long"))).drop("floor")
    for more in settled[1:]:
        phrases = phrases.union(more)
    return _ranked(phrases, words, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _survivors(texts: DataFrame, seed: int, pairs: DataFrame) -> DataFrame:
    """Phrases that score their language's ``floor`` or more and are not mostly part of a longer one."""
    context = texts.sparkSession.sparkContext
    filter_of = lambda some: context.broadcast(filter_bits(some.select(_pair_column("x", "y"))))
    grown, held = filter_of(pairs.where("reach >= floor")), filter_of(pairs.where("score >= floor"))
    triples = _count_phrases(texts, seed, "xyz", _either(grown, held))
    begin = pairs.select("lang", "x", "y", F.col("a").alias("xy"), F.col("l").alias("x_n"), "floor")
    end = pairs.select("lang", F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("yz"), F.col("r").alias("z_n"))
    triples = triples.join(begin, ["lang", "x", "y"]).join(end, ["lang", "y", "z"])
    first, second = _score("a", "x_n", "yz"), _score("a", "xy", "z_n")
    triples = triples.withColumn("first", first).withColumn("second", second)
    at_first = F.col("first") <= F.col("second")
    cut = [F.when(at_first, F.col(a)).otherwise(F.col(b)).alias(c) for a, b, c in (("x_n", "xy", "l"), ("yz", "z_n", "r"), ("first", "second", "score"))]
    triples = stored(triples.select("lang", "x", "y", "z", "a", *cut, "floor"), "scored_triples")

    parts = triples.select("lang", "x", "y", "a").union(triples.select("lang", "y", "z", "a"))
    most = parts.groupBy("lang", "x", "y").agg(F.max("a").alias("longer"))
    alone = pairs.where("score >= floor").join(most, ["lang", "x", "y"], "left")
    alone = alone.where(F.col("longer").isNull() | (100 * F.col("longer") < MOSTLY_PART * F.col("a")))
    alone = alone.select("lang", "x", "y", F.lit(None).cast("long").alias("z"), "a", "l", "r", "score", "floor")
    return alone.union(triples.where("score >= floor"))


def _either(grown: Broadcast, held: Broadcast) -> Callable[[np.ndarray], np.ndarray]:
    """Whether three words from a place on begin with a pair of ``grown`` or end with one of ``held``."""

    def wanted(ids: np.ndarray) -> np.ndarray:
        keys = _pair_key(ids[:-1], ids[1:])
        return passes(grown.value, keys[:-1]) | passes(held.value, keys[1:])

    return wanted


def _ranked(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language as text, with their rank."""
    for c in "xyz":
        phrases = phrases.join(words.select("lang", F.col("x").alias(c), F.col("word").alias(f"{c}_word")), ["lang", c], "left")
    named = phrases.withColumn("phrase", F.concat_ws(" ", "x_word", "y_word", "z_word"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read(spark, root, "documents"))
