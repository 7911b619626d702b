"""Token counts of document sections by offset-mapped attribution.

A document is encoded once, as a whole, so the counts of its sections add up to exactly the
tokens that training will see. Each token's span of bytes is then joined to the spans of the
sections. A token that crosses a border counts for the section that holds most of its bytes,
the earlier one in a tie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.bpe_transducer import SPLIT, parse_ranks, vocabulary
from tidemark.llm.tables import read

#: A section ends with each line break.
LINES = r"\n"
COUNTS = {"section": pa.int32(), "n_bytes": pa.int64(), "n_tokens": pa.int64(), "n_crossing": pa.int64()}


@lru_cache(1)
def _tokenizer(ranks: Broadcast) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, and the bytes of each token. A worker keeps the last one."""
    known = parse_ranks(ranks.value)
    size = np.zeros(max(known.values()) + 1, dtype=np.int64)
    for token, rank in known.items():
        size[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=known, special_tokens={}), size


def _byte_offsets(text: str, at: np.ndarray) -> np.ndarray:
    """Places in the UTF-8 form of ``text`` of the characters ``at`` (its end included)."""
    if text.isascii():
        return at
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[at]


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them cross a border, from ascending end offsets."""
    starts = np.concatenate(([0], token_ends))[:-1]
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    crossing = np.flatnonzero(first != last)
    for i in crossing:
        edges = np.clip(np.concatenate(([starts[i]], section_ends[first[i] : last[i] + 1])), starts[i], token_ends[i])
        first[i] += np.argmax(np.diff(edges))
    n = len(section_ends)
    return np.bincount(first, minlength=n), np.bincount(first[crossing], minlength=n)


def section_tokens(docs: DataFrame, ranks: Broadcast, section_end: str = LINES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per section: its document's id, ``section`` (from 0), ``n_bytes``, ``n_tokens`` and
    ``n_crossing`` (those of its tokens that reach into another section).

    ``section_end`` is a regular expression; what it matches belongs to the section it ends. A
    NULL or empty text is one section without tokens. Repeated rows are counted each by itself;
    other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tokenizer, size), ends = _tokenizer(ranks), re.compile(section_end)
        for batch in batches:
            rows, counts = [], []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                cuts = [m.end() for m in ends.finditer(text) if m.end() > m.start()]
                if not cuts or cuts[-1] < len(text):
                    cuts.append(len(text))
                section_ends = _byte_offsets(text, np.array(cuts, dtype=np.int64))
                token_ends = np.cumsum(size[tokenizer.encode_to_numpy(text, disallowed_special=())])
                counts.append((np.arange(len(cuts)), np.diff(section_ends, prepend=0), *attribute(token_ends, section_ends)))
                rows.append(np.full(len(cuts), i))
            if rows:
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                columns = [pa.array(np.concatenate(c), type=t) for c, t in zip(zip(*counts), COUNTS.values())]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", *COUNTS])

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"id {kind}, section int, n_bytes long, n_tokens long, n_crossing long")
    return counted.withColumnRenamed("id", id_col)


def document_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read(spark, root, "documents"), vocabulary(spark))
