import os
import random
from array import array

import pytest
import tiktoken

from tidemark.llm import bpe_transducer as bpe


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as f:
        return bpe.parse_ranks(f.read())


@pytest.mark.parametrize("kept_steps", [bpe.CACHED_STEPS, 300])
def test_ids_match_the_tiktoken_library(ranks, kept_steps, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_STEPS", kept_steps)
    random.seed(4)
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    pieces = bpe.Pieces(bpe.Transducer(ranks))
    texts = ["", " ", "a" * 5000, "<|endoftext|>", "it's 12,345  \n\n x", "\u0000\u0085 é漢🙂"]
    for letters in ("ab", "aehinrst ", " \n\t-=", "0123abcdefXYZ", "éüñ漢字한🙂 ", "the ing tion"):
        texts += ["".join(random.choices(letters, k=random.randint(1, 60))) for _ in range(150)]
    for text in texts:
        assert list(array("I", pieces.pack(text))) == other.encode_ordinary(text)


def test_streaming_decoder_joins_split_characters(ranks):
    ids = [ranks[bytes((b,))] for b in "é漢🙂x".encode()]
    tokens = {r: t for t, r in ranks.items()}
    assert "".join(bpe.decode_stream(tokens, [[i] for i in ids])) == "é漢🙂x"


def test_round_trip_keeps_rows(spark):
    rows = [(1, "Hello  world", "x"), (1, "Hello  world", "x"), (None, None, None), (3, "", "y"), (4, "é" * 70_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = bpe.encode_and_decode(docs, bpe.vocabulary(spark)).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    apart = docs.select(bpe.decoder(bpe.vocabulary(spark))(bpe.encoder(bpe.vocabulary(spark))("text")).alias("t"))
    assert sorted(r.t for r in apart.collect()) == sorted(t or "" for _, t, _ in rows)
    empty = [r.n_tokens for r in bpe.digests(bpe.encode_and_decode(docs, bpe.vocabulary(spark))).collect() if r.doc_id in (None, 3)]
    assert empty == [0, 0]
    assert bpe.encode_and_decode(docs.limit(0), bpe.vocabulary(spark)).count() == 0
