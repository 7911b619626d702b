"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words. A document is first taken as many whole times as fit the
ratio of target to source size; for the rest, documents are ranked by their random odds divided
by their inclusion odds and taken in that order until the target is met (a Pareto sample).
Odds favour documents with enough words to be read as text over fragments.

The random odds come from a hash of the document, so reruns agree. No document is sorted or
moved: word counts between evenly spaced ranks, counted twice, give one cut-off rank per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Shorter documents are less likely to be taken, in proportion to their words.
FULL_ODDS_WORDS = 50
CELLS = 1024
TYPES = {"source": "string", "source_words": "long", "target_words": "double", "whole": "int", "part": "double", "wanted": "double"}


def shares(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Split ``sum(sizes)`` by weight; no share exceeds ``most`` times its size, and what that
    leaves over is split again among the others."""
    out, left, rest = [0.0] * len(sizes), float(sum(sizes)), {i for i, s in enumerate(sizes) if s}
    while rest:
        unit = left / sum(weights[i] for i in rest)
        full = {i for i in rest if weights[i] * unit > most * sizes[i]}
        for i in full or rest:
            out[i] = most * sizes[i] if full else weights[i] * unit
            left -= out[i]
        rest = rest - full if full else set()
    return out


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with ``words``, ``source_words``, ``target_words`` and ``copies`` (0 to ``most_copies``).

    ``weights`` are dealt to the sources in code-point order, NULL (a source of its own) last,
    and repeat when there are more sources. A NULL text has no words. Documents without words
    are taken with the whole copies of their source only. Rows repeated with the same id and
    length share their rank, so they are taken or left together. An empty table gives an empty
    result. Columns of ``docs`` named like the new ones are replaced. Sources are a short list:
    one row for each is kept on the driver.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), "words"), F.lit(2**40)) + 0.5) / 2**40
    slim = docs.select(F.col(source_col).alias("source"), F.col(id_col), words.alias("words"))
    slim = stored(slim.select("source", "words", u.alias("u")), "mix_sizes")

    totals = {r["source"]: r["words"] for r in slim.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = shares([totals[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], most_copies)
    plan = []
    for name, target in zip(names, targets):
        ratio = target / totals[name] if totals[name] else 0.0
        whole = min(int(ratio + 1e-9), most_copies)
        part, wanted = max(0.0, ratio - whole), max(0.0, target - whole * totals[name])
        values = {"source": name, "source_words": totals[name], "target_words": target, "whole": whole, "part": part, "wanted": wanted}
        plan.append(F.struct(*[F.lit(v).cast(TYPES[c]).alias(c) for c, v in values.items()]))
    if not plan:
        plan = [F.struct(*[F.lit(None).cast(t).alias(c) for c, t in TYPES.items()])]
    sources = docs.sparkSession.range(1).select(F.inline(F.array(*plan)))

    ranked = slim.join(F.broadcast(sources), slim.source.eqNullSafe(sources.source)).drop(slim.source)
    ranked = ranked.where("wanted > 0 and words > 0").select("source", "wanted", "words", _rank().alias("rank"))
    cuts = sources.join(F.broadcast(_cut(ranked)), F.col("source").eqNullSafe(F.col("s")), "left")
    cuts = cuts.select(F.struct("source", "source_words", "target_words", "whole", "part", F.coalesce("low", F.lit(0.0)).alias("cut")).alias("__s"))

    added = ("words", "source_words", "target_words", "copies")
    keep = [c for c in docs.columns if c not in added]
    wide = docs.select(*keep, words.alias("words")).withColumn("__u", u)
    wide = wide.join(F.broadcast(cuts), F.col(source_col).eqNullSafe(F.col("__s.source")))
    taken = F.coalesce(_rank("__u", F.col("__s.part")) < F.col("__s.cut"), F.lit(False))
    return wide.select(*keep, "words", "__s.source_words", "__s.target_words", (F.col("__s.whole") + taken.cast("int")).alias("copies"))


def _rank(u: str = "u", part=None):
    """Random odds over inclusion odds, brought into 0 to 1 without changing their order; NULL
    where nothing can be taken."""
    part = F.col("part") if part is None else part
    inclusion = F.nullif(part / (1 - part) * F.least(F.col("words") / FULL_ODDS_WORDS, F.lit(1.0)), F.lit(0.0))
    odds = F.col(u) / (1 - F.col(u)) / inclusion
    return odds / (1 + odds)


def _cut(ranked: DataFrame) -> DataFrame:
    """Per source, the rank below which the words come nearest to those wanted.

    The first count finds the cell of ranks in which the target is met, the second divides it.
    """
    upto = F.sum("w").over(Window.partitionBy("source").orderBy("cell"))
    coarse = ranked.groupBy("source", "wanted", F.floor(F.col("rank") * CELLS).alias("cell")).agg(F.sum("words").alias("w"))
    met = coarse.withColumn("below", upto - F.col("w")).where("below < wanted")
    met = met.groupBy("source").agg(F.max_by(F.struct("cell", "below"), "cell").alias("c"))
    met = F.broadcast(met.select(F.col("source").alias("s"), "c.*"))

    inside = ranked.join(met, F.col("source").eqNullSafe(F.col("s")) & (F.floor(F.col("rank") * CELLS) == F.col("cell")))
    fine = inside.groupBy("source", "wanted", "below", F.floor(F.col("rank") * CELLS**2).alias("cell")).agg(F.sum("words").alias("w"))
    fine = fine.withColumn("upto", F.col("below") + upto)
    ends = F.array(F.struct((F.col("upto") - F.col("w")).alias("taken"), F.col("cell").alias("at")), F.struct(F.col("upto").alias("taken"), (F.col("cell") + 1).alias("at")))
    ends = fine.select("source", "wanted", F.explode(ends).alias("end"))
    best = ends.groupBy("source").agg(F.min_by("end.at", F.struct(F.abs(F.col("end.taken") - F.col("wanted")), "end.at")).alias("at"))
    return best.select(F.col("source").alias("s"), (F.col("at") / CELLS**2).alias("low"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    mixed = mix(read(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id",
        F.col("words").alias("size"),
        F.col("source_words").alias("source_size"),
        F.col("target_words").alias("target"),
        (F.col("words") * F.col("copies")).alias("taken"),
        "copies",
    )
