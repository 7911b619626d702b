import random

import numpy as np

from tidemark.llm.bpe_transducer import Pieces, Transducer, encode_and_decode, parse_ranks, vocabulary
from tidemark.llm.section_tokens import attribute, section_tokens


def test_a_crossing_token_counts_where_most_of_it_lies():
    # Tokens 0-2, 2-6, 6-8; sections 0-3, 3-7, 7-8: the second token lies mostly in the second
    # section, the third is halved and goes to the earlier one.
    counts, crossing = attribute(np.array([2, 6, 8]), np.array([3, 7, 8]))
    assert counts.tolist() == [1, 2, 0] and crossing.tolist() == [0, 2, 0]


def test_sections_add_up_to_the_whole_document(spark):
    rows = [(1, "One line\nand another\n\n\n  third é漢", "a"), (2, None, "b"), (2, None, "b"), (3, "", "c"), (None, "\n", "d")]
    rows.append((5, "long words " * 20_000 + "\nend", "e"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, section string")
    ranks = vocabulary(spark)
    found = section_tokens(docs, ranks).collect()
    whole = {r.doc_id: len(r.token_ids) // 4 for r in encode_and_decode(docs, ranks).collect()}
    for doc_id, text, _ in rows:
        own = [r for r in found if r.doc_id == doc_id]
        assert sum(r.n_tokens for r in own) == whole[doc_id]
        assert sum(r.n_bytes for r in own) == len((text or "").encode())
    assert [r.section for r in found if r.doc_id == 1] == [0, 1, 2, 3, 4]
    assert len([r for r in found if r.doc_id == 2]) == 2
    assert section_tokens(docs.limit(0), ranks).count() == 0


def test_every_section_matches_single_tokens(spark):
    """Each token is laid over its text and given to the section that holds most of its bytes."""
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "word", " ", "\n", "\n\n", "  ", "é", "漢", "1", "."], k=rng.randint(0, 80))) for _ in range(150)]
    ranks = vocabulary(spark)
    found = section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks, r"\n").collect()
    got = {i: [] for i in range(len(texts))}
    for r in sorted(found, key=lambda r: (r.doc_id, r.section)):
        got[r.doc_id].append((r.n_bytes, r.n_tokens, r.n_crossing))
    by_rank = {rank: token for token, rank in parse_ranks(ranks.value).items()}
    pieces, crossed = Pieces(Transducer(parse_ranks(ranks.value))), 0
    for i, text in enumerate(texts):
        data = text.encode()
        sections = data.splitlines(keepends=True) if data else [b""]
        owner = [n for n, s in enumerate(sections) for _ in s]
        want = [[len(s), 0, 0] for s in sections]
        at = 0
        for rank in np.frombuffer(pieces.pack(text), dtype="<u4").tolist():
            own = owner[at : at + len(by_rank[rank])]
            most = max(sorted(set(own)), key=own.count)
            want[most][1] += 1
            want[most][2] += len(set(own)) > 1
            crossed += len(set(own)) > 1
            at += len(own)
        assert got[i] == [tuple(w) for w in want]
    assert crossed > 10
