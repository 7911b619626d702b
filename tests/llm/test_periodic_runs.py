import hashlib
import random
import re

import numpy as np

from tidemark.llm.periodic_runs import WaveletTree, find_runs, periodic_runs, run_summary


def brute_force(words):
    """Every run by trying all periods from all places."""
    n, found = len(words), set()
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                stretch = words[i : j + p]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, p)):
                    found.add((i, j + p - i, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_wavelet_tree_matches_sorting():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 50, 300)
    tree = WaveletTree(values)
    for _ in range(100):
        low, high = np.sort(rng.integers(0, 301, 2))
        bound = rng.integers(0, 60)
        part = np.sort(values[low:high])
        assert tree.below(np.array([low]), np.array([high]), np.array([min(bound, 63)]))[0] == (part < bound).sum()
        if len(part):
            k = rng.integers(0, len(part))
            assert tree.smallest(np.array([low]), np.array([high]), np.array([k]))[0] == part[k]


def test_finds_the_runs_of_random_texts():
    rng = random.Random(5)
    texts = []
    for i in range(400):
        words = []
        while len(words) < rng.randint(0, 90):
            unit = [rng.randrange(rng.choice([2, 3, 30])) for _ in range(rng.randint(1, 9))]
            words += (unit * rng.randint(1, 12))[: rng.randint(1, 60)]
        texts.append(words)
    flat = np.array([w for t in texts for w in t], dtype=np.int64)
    owner = np.array([i for i, t in enumerate(texts) for _ in t], dtype=np.int64)
    got = {i: [] for i in range(len(texts))}
    first = np.searchsorted(owner, np.arange(len(texts)))
    for start, end, period in find_runs(flat, owner).tolist():
        own = int(owner[start])
        got[own].append((start - int(first[own]), end - start, period))
    wrong = [i for i, t in enumerate(texts) if got[i] != brute_force(t)]
    assert wrong == []
    assert sum(map(len, got.values())) > 300


def test_rows_of_any_kind(spark):
    stuck = "so it goes " * 9 + "and\x0bstops"
    long = "x y\n" * 60_000
    texts = [stuck, None, "", " \t\r\n", "a a a a a", "a a a a a a", "é b c " * 4, long, stuck, "b " * 8 + "c b c b c b c b c"]
    rows = [(None if i == 3 else i % 8, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, id string")
    found = periodic_runs(docs)
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 120_000, 2)] if text is long else brute_force(words)
        want.append((str(doc_id), runs, collapse(words, runs)))
    assert got == sorted(want)
    assert periodic_runs(docs.limit(0)).count() == 0

    for row in run_summary(found).collect():
        runs, text = next((r, c) for i, r, c in want if i == str(row.doc_id) and len(r) == row.n_runs)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
