import random
from collections import Counter

from tidemark.llm.repeated_spans import LENGTH, repeated_spans


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        runs = len([r for r in gone.split(b"\0") if r])
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), runs))
    return out


def test_matches_brute_force(spark):
    random.seed(10)
    prose = lambda n: "".join(random.choices("abcdefghij é", k=n))
    passages = [prose(n) for n in (380, 401, 420, 600, 1500)]
    texts = [None, "", "x" * 399, "x" * 400, "y" * 1000, "ab" * 700, prose(3000)]
    for _ in range(60):
        text = prose(random.randint(0, 500))
        for passage in random.sample(passages, random.randint(1, 3)):
            a = random.randint(0, len(passage) // 3)
            text += passage[a : len(passage) - random.choice([0, 0, random.randint(0, 60)])] + prose(random.randint(0, 300))
        texts.append(text)
    texts += [texts[-1], texts[-1], texts[-2][:900], passages[4], passages[4][1:]]
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, x long, y long")
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeated_spans(docs).collect()}
    want = brute_force(texts)
    assert [i for i in range(len(texts)) if found[i] != want[i]] == []
    assert repeated_spans(docs.limit(0)).count() == 0


def test_passages_just_too_short_stay(spark):
    random.seed(4)
    prose = lambda n: "".join(random.choices("abcdefghij ", k=n))
    texts = []
    for _ in range(150):
        passage = prose(LENGTH - 5)
        texts += [f"{prose(300)}1{passage}2{prose(300)}", f"{prose(300)}3{passage}4{prose(300)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in repeated_spans(docs).where("n_removed > 0").collect()] == []
