"""The insults and groups below are invented words, made up for these tests."""

import random

import numpy as np

from tidemark.llm import toxicity


def test_learns_pairs_that_single_terms_miss():
    random.seed(5)
    features, toxic = [], []
    for _ in range(3000):
        insult, group = random.random() < 0.5, random.random() < 0.5
        terms = {random.randint(100, 5000) for _ in range(20)} | ({1} if insult else set()) | ({2} if group else set())
        features.append(np.array(sorted(terms), dtype=np.int32))
        toxic.append(int(insult and group))
    machine = toxicity.fit(features[:2000], np.array(toxic[:2000]))
    said = [machine.score([machine.index[b] for b in f if b in machine.index]) > 0.5 for f in features[2000:]]
    assert np.mean(np.array(said) == np.array(toxic[2000:])) > 0.98


def test_scores_held_out_documents(spark):
    random.seed(6)
    word = lambda: "".join(random.choices("aeioulnrst", k=random.randint(2, 8)))
    rows, labels = [], []
    for i in range(1500):
        text = [word() for _ in range(random.randint(5, 200))]
        bad = i % 7 == 0
        if bad:
            text[random.randrange(len(text))] = random.choice(["Grumpox", "grumpoxes", "zilkhead"])
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(bad)))
    rows += [(9001, None, "x"), (9002, "", "x"), (9002, "", "x"), (None, "zilkhead " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    machine = toxicity.train(docs, marks.where(~toxicity.held_out()))
    score = toxicity.scorer(spark, machine)
    found = docs.select("doc_id", toxicity.held_out().alias("held_out"), score("text").alias("s")).collect()
    assert len(found) == len(rows) and all(0 <= r.s <= 1 for r in found)
    truth = dict(labels)
    tested = [r for r in found if r.held_out and r.doc_id in truth]
    assert np.mean([(r.s >= toxicity.REJECTED_FROM) == bool(truth[r.doc_id]) for r in tested]) > 0.97
    assert {r.s < 0.3 for r in found if r.doc_id in (9001, 9002)} == {True}
    assert [r.s > 0.3 for r in found if r.doc_id is None] == [True]


def test_no_labels_or_one_class(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    machine = toxicity.train(docs, none)
    assert [r.s for r in docs.select(toxicity.scorer(spark, machine)("text").alias("s")).collect()] == [0.5, 0.5]
    assert docs.limit(0).select(toxicity.scorer(spark, machine)("text")).count() == 0
