"""Toxicity scores by a factorization machine over hashed terms.

A document is the set of its words and of their first letters (which catch inflected forms),
hashed into buckets. Besides a weight for each term, the machine learns a small vector for each,
whose products weigh pairs of terms: an insult beside the mention of a group counts for more
than the two alone.

The model is fitted on a bounded sample of labelled documents; every document is scored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidemark.llm.tables import read

WORD = re.compile(r"\w+")
HEADS = (4, 5)
BUCKETS = 2**20
#: At most so many labelled documents are fitted on, and so many terms kept.
TRAINING_ROWS = 20_000
TERMS = 512
FACTORS = 4
#: A term is kept if its share among toxic and other documents differs by so many standard errors.
LEAST_Z = 4.0
REJECTED_FROM = 0.3
#: Words that a task keeps the terms of; scores are the same without.
CACHED_WORDS = 200_000


def buckets(word: str) -> list[int]:
    """Hash buckets of a word and of its heads; a head never shares a key with a whole word."""
    terms = [word, *(f"{word[:n]}*" for n in HEADS if len(word) >= n)]
    return [zlib.crc32(t.encode()) % BUCKETS for t in terms]


def words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass(frozen=True)
class Machine:
    """A fitted model: bias, and a weight and a vector for each kept bucket."""

    bias: float
    index: dict[int, int]
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: list[int]) -> float:
        v = self.vectors[terms]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[terms].sum() + pairs, -30, 30))))


def fit(features: list[np.ndarray], toxic: np.ndarray, seed: int = 0, steps: int = 300) -> Machine:
    """Fit by Adam on logistic loss. With one class only, or no rows, the score is its share."""
    n, n1 = len(features), int(toxic.sum())
    rate = (n1 + 0.5) / (n + 1)
    nothing = Machine(float(np.log(rate / (1 - rate))), {}, np.zeros(0), np.zeros((0, FACTORS)))
    if n1 in (0, n):
        return nothing
    # A row's terms are distinct. Rows are taken one by one, as all terms at once would need much memory.
    counts = np.zeros((2, BUCKETS))
    for terms, label in zip(features, toxic):
        counts[label, terms] += 1
    p1, p0 = counts[1] / n1, counts[0] / (n - n1)
    p = (p1 * n1 + p0 * (n - n1)) / n
    z = np.abs(p1 - p0) / np.sqrt(np.maximum(p * (1 - p), 1e-9) * (1 / n1 + 1 / (n - n1)))
    kept = np.argsort(-z, kind="stable")[:TERMS]
    kept = kept[z[kept] >= LEAST_Z]
    if not len(kept):
        return nothing
    place = np.full(BUCKETS, -1)
    place[kept] = np.arange(len(kept))
    x = np.zeros((n, len(kept)), dtype=np.float32)
    for row, terms in zip(x, features):
        at = place[terms]
        row[at[at >= 0]] = 1

    rng = np.random.default_rng(seed)
    theta = np.concatenate([np.zeros((len(kept), 1)), rng.normal(0, 0.01, (len(kept), FACTORS))], axis=1).astype(np.float32)
    bias, mean, square = nothing.bias, np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        out = x @ theta
        own = x @ (theta[:, 1:] ** 2).sum(axis=1)
        y = 1 / (1 + np.exp(-np.clip(bias + out[:, 0] + 0.5 * ((out[:, 1:] ** 2).sum(axis=1) - own), -30, 30)))
        error = ((y - toxic) / n).astype(np.float32)
        slope = np.concatenate([(x.T @ error)[:, None], x.T @ (error[:, None] * out[:, 1:]) - theta[:, 1:] * (x.T @ error)[:, None]], axis=1)
        slope += 1e-5 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
        bias -= 0.5 * float(error.sum())
    return Machine(bias, {int(b): i for i, b in enumerate(kept)}, theta[:, 0].copy(), theta[:, 1:].copy())


@F.arrow_udf(BinaryType())
def _packed_buckets(texts: pa.Array) -> pa.Array:
    found = ({b for w in words(t.as_py()) for b in buckets(w)} for t in texts)
    return pa.array([np.array(sorted(f), dtype=np.int32).tobytes() for f in found], type=pa.binary())


def train(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Machine:
    """Fit on at most ``most_rows`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a NULL in either are left out.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    # Bounded by most_rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", _packed_buckets("text").alias("terms"))
    rows = rows.toPandas().sort_values(["terms", "toxic"])
    return fit([np.frombuffer(t, dtype=np.int32) for t in rows["terms"]], rows["toxic"].to_numpy(dtype=np.int64))


class _Terms(dict):
    """Word -> places of its kept buckets in the model, looked up when first met."""

    def __init__(self, machine: Machine):
        super().__init__()
        self.machine = machine

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.machine.index[b] for b in buckets(word) if b in self.machine.index)
        return found


def scorer(spark: SparkSession, machine: Machine) -> Callable[..., Column]:
    """Column function from text to a score between 0 and 1. NULL scores as an empty text."""
    shared = spark.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Terms(shared.value)
        for texts in batches:
            yield pa.array([known.machine.score(sorted(set().union(*map(known.__getitem__, words(t.as_py()))))) for t in texts], type=pa.float64())

    return score


def held_out() -> Column:
    """A fixed quarter of the documents whose labels are never learned from."""
    return F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels outside the held-out quarter."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    score = scorer(spark, train(docs, read(spark, root, "labels").where(~held_out())))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECTED_FROM).cast("int"))
