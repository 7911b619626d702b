import random
import re
from collections import Counter, defaultdict

from tidemark.llm import collocations as subject


def brute_force(rows, top):
    """The ranked phrases of each language from counts of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= 10]
        dropped = {q for p in candidates if len(p) == 3 for q in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[q]}
        kept = []
        for p in candidates:
            if p not in dropped:
                cuts = [(1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    rows = [(None, "en"), ("", "fr"), (" \t.\n", None), ("rare words only", "rare")]
    fixed = ["New York City", "red\tHerring", "ad hoc", "é la carte", "x y", "Y x"]
    for i in range(300):
        words = rng.choices([f"w{j}" for j in range(40)], weights=[1 / (j + 1) for j in range(40)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(fixed))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", ", ", ".", "\n"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "fr", None])))
    return rows + [("New York pizza " * 3000, "en"), *rows[-3:], *rows[-3:]]


def test_matches_counts_of_all_phrases(spark):
    rows = corpus(4)
    docs = spark.createDataFrame([(t, lang, 1, "b") for t, lang in rows], "text string, lang string, n int, x string")
    for top in (2000, 7):
        got = sorted(tuple(r) for r in subject.collocations(docs, top).collect())
        assert got == brute_force(rows, top)
    assert subject.collocations(docs.limit(0)).count() == 0


def test_lowers_the_floor_until_the_list_is_settled(spark, monkeypatch):
    """The best pairs are all parts of longer, weaker phrases, so the first frontier cannot fill the list."""
    rng = random.Random(6)
    rows = [(f"a{k} b{k} the . ", "en") for k in range(30) for _ in range(15)]
    rows += [(" ".join(rng.choices("pqrstu", k=12)), "en") for _ in range(200)]
    asked = []
    survivors = subject._survivors
    monkeypatch.setattr(subject, "_survivors", lambda *a: asked.append(1) or survivors(*a))
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = sorted(tuple(r) for r in subject.collocations(docs, 14).collect())
    assert got == brute_force(rows, 14)
    assert len(asked) > 1
