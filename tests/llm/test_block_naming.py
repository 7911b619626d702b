import hashlib

from tidemark.llm.block_naming import exact_copies


def test_matches_comparison_of_whole_texts(spark):
    long = "0123456789" * 7
    texts = ["same", "same", "", None, long, long + "x", long, "x" + long, long[:8], "été " * 5, "été " * 5, "same", long[:16], long[8:24]]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "same", "other"), (3, None, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = exact_copies(docs, block_bytes=8).collect()

    by_text = {}
    for i, t, _ in rows:
        by_text.setdefault(t or "", []).append(i)
    want = []
    for i, t, _ in rows:
        ids = by_text[t or ""]
        most = max(ids, key=lambda x: (x is not None, x or 0))
        want.append((i, most, len(ids), hashlib.sha256((t or "").encode()).hexdigest()))
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=key) == sorted(want, key=key)
    assert sum(r.kept for r in found) == len(by_text)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
