"""From raw documents to token ids for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables, and returns the documents that stay, with the same columns; the last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe_transducer, line_dedup, shingle_join, source_mixing, toxicity
from tidemark.llm.tables import read, stored


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the labels of the corpus teach to be toxic."""
    score = toxicity.scorer(spark, toxicity.train(docs, read(spark, root, "labels")))
    return docs.where(score("text") < toxicity.REJECTED_FROM)


def cut_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many documents repeat; every document stays."""
    cut = line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that near-duplicates connect, keep the one with the smallest id, a missing id last."""
    # Ids may be missing or repeated, so each row has a number of its own.
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered_documents")
    groups = shingle_join.near_duplicates(rows, "__row").select("__row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(first).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it, up to three times."""
    mixed = source_mixing.mix(docs)
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it again."""
    encoded = bpe_transducer.encode_and_decode(docs, bpe_transducer.vocabulary(spark))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "token_ids", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", cut_common_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``, each written before the next one reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, root)
