import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.sequence_packing import SEQUENCE, TOKENIZER, best_fit, packed, tokenizer_file


def one_by_one(lengths, room):
    """How many sequences best-fit opens when it takes the pieces singly, longest first."""
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, gap in enumerate(free) if gap >= length]
        if fitting:
            free[min(fitting, key=free.__getitem__)] -= length
        else:
            free.append(room - length)
    return len(free)


def test_bulk_best_fit_opens_as_many_sequences_as_single_steps():
    rng = random.Random(7)
    for room in (10, 64, 100):
        for _ in range(60):
            lengths = [min(room, 1 + int(rng.expovariate(1 / rng.choice([3, 20, 40])))) for _ in range(rng.randint(1, 300))]
            counts = Counter(lengths)
            rows = best_fit(counts, room)
            used = defaultdict(list)
            for i, (length, rank, first, each, offset) in enumerate(rows.tolist()):
                end = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else counts[length]
                for nth in range(end - rank):
                    used[first + nth // each].append((offset + nth % each * length, length))
            assert sum(map(len, used.values())) == len(lengths)
            for own in used.values():
                at = 0
                for offset, length in sorted(own):
                    assert offset == at
                    at += length
                assert at <= room
            assert len(used) == one_by_one(lengths, room)


def test_sequences_hold_every_token_once(spark):
    rng = random.Random(8)
    words = ["don't", "New", "é́x", "漢字", "2024", "<|endoftext|>", "...", "a b", "ΑΣ"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 60, 400]))) for _ in range(60)]
    texts += [None, "", " \n\t ", "word " * 9000, texts[0], texts[0]]
    rows = [(i if i % 9 else None, t, 5, "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int, task string").repartition(5)
    found = packed(docs, tokenizer_file(spark)).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    tokenizer.encode_special_tokens = True
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.update((doc_id, i, i * SEQUENCE, tuple(ids[i * SEQUENCE : (i + 1) * SEQUENCE])) for i in range(-(-len(ids) // SEQUENCE)))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.token_ids, dtype="<u4").tolist())) for r in found) == want

    sequences = defaultdict(list)
    for r in found:
        assert r.length == len(r.token_ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == [sum(n for o2, n in own if o2 < o) for o, _ in sorted(own)]
        assert sum(n for _, n in own) <= SEQUENCE
    assert len(sequences) == one_by_one([r.length for r in found], SEQUENCE)
    assert packed(docs.limit(0), tokenizer_file(spark)).count() == 0
