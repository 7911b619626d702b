"""The insult below is an invented word, made up for this test."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    random.seed(13)
    prose = lambda n: " ".join("".join(random.choices("aeioulnrst", k=random.randint(3, 8))) for _ in range(n))
    footer = "Read more in our letter, every week."
    rows = [(i, f"{prose(60)}\n{footer}\n{prose(30)}" + (" zilkhead" if i % 5 == 0 else ""), "en", f"s{i % 3}", 0) for i in range(400)]
    rows += [(1000 + i, rows[i][1].replace("a", "e", 1), "en", "s1", 0) for i in range(1, 30) if i % 5] + [(2000, None, None, None, None), (2001, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{len(kept)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(kept)}")
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = {i for i in range(400) if i % 5}
    assert clean <= kept[0].keys() and not [i for i in kept[0] if i < 400 and i % 5 == 0]
    assert kept[1].keys() == kept[0].keys() and sum(footer in (t or "") for t in kept[1].values()) == 1
    assert clean | {2000, 2001} == kept[2].keys()
    assert kept[3].keys() <= kept[2].keys() and kept[3]
    last = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    assert len(last) == docs.count() and all(r.decodes for r in last)


def test_missing_and_repeated_ids_cost_no_clean_document(spark):
    random.seed(14)
    prose = lambda: " ".join("".join(random.choices("aeioulnrst", k=6)) for _ in range(80))
    a, b, c, d = (prose() for _ in range(4))
    line = "This line stands in two of the documents."
    rows = [(1, a), (None, a + " end"), (None, b), (2, c), (2, a + " fin"), (3, d), (3, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (0, b), (2, c), (3, d)])
    docs = spark.createDataFrame([(1, f"{a}\n{line}"), (None, f"{b}\n{line}"), (None, f"{c}\n{d}")], "doc_id long, text string")
    cut = {r.text for r in corpus_pipeline.line_dedup.dedup_lines(docs).collect()}
    assert cut == {f"{a}\n{line}", b, f"{c}\n{d}"}
