import random
import re

from tidemark.llm.components import components
from tidemark.llm.shingle_join import near_duplicates


def shingle_set(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_reachable(nodes, linked):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(name[a], name[b])
            if name[a] != least or name[b] != least:
                name[a] = name[b] = least
                changed = True
    return name


def test_components_of_chains_and_stars(spark):
    random.seed(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)] + [(300, 300), (5, 7), (7, 5)]
    links += [(random.randint(400, 700), random.randint(400, 700)) for _ in range(150)]
    want = least_reachable({n for link in links for n in link}, links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found.get(n, n) == c for n, c in want.items())


def test_matches_all_pairs(spark):
    random.seed(9)
    word = lambda: "".join(random.choices("abcdefgh", k=4))
    shared = " ".join(word() for _ in range(12))
    texts = []
    for copies in (1, 1, 2, 3, 6, 45):
        base = [word() for _ in range(random.choice([40, 90]))]
        for _ in range(copies):
            own = list(base)
            for _ in range(random.randint(0, 3)):
                own[random.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += [f"{shared} {' '.join(word() for _ in range(20))}" for _ in range(20)]
    texts += ["", None, " \t\n", "One two", "one TWO", "one two three", "É a b c d", "é a b c d", texts[3], texts[3], "long " * 30_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n string")).collect()}
    sets = [shingle_set(t) for t in texts]
    near = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = least_reachable(range(len(texts)), near)
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(found[i].n_shingles == len(s) for i, s in enumerate(sets))


def test_long_lists_of_unrelated_and_related_members(spark):
    """Many documents hold one long passage and little else, so that some just reach the limit."""
    random.seed(12)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    passages = [[word() for _ in range(n)] for n in (40, 60)]
    texts = []
    for i in range(90):
        passage = passages[i % 2]
        texts.append(" ".join([word() for _ in range(random.randint(0, 9))] + passage + [word() for _ in range(random.randint(0, 9))]))
    texts += [" ".join(passages[0] + passages[1][:k]) for k in range(0, 30, 3)]
    sets = [shingle_set(t) for t in texts]
    near = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = least_reachable(range(len(texts)), near)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == want
    assert 2 < len(set(want.values())) < 90


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 1), (1, 1), (None, 1), (None, None), (2, 2)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
