import random
import re

import pytest

from tidemark.llm.source_mixing import mix, shares


def test_shares_stop_at_the_cap_and_add_up():
    assert shares([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    out = shares([10, 1000, 1000], [5, 2, 1], 3)
    assert out[0] == 30 and out[1] == pytest.approx(2 * out[2]) and sum(out) == pytest.approx(2010)
    assert shares([], [], 3) == [] and shares([0, 4], [5, 2], 3) == [0, 4]


def test_takes_near_the_target_of_each_source(spark):
    random.seed(3)
    rows = [(i, "w " * random.randint(0, 60), random.choice(["a", "b", "b", "b", "c", None])) for i in range(4000)]
    rows += [(None, None, "a"), (1, "one word two three\x0bfour", "c")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, copies string")
    found = mix(docs).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or 0, r.copies) for r in found) == sorted((r.doc_id or 0, r.copies) for r in mix(docs).collect())
    for source in ["a", "b", "c", None]:
        own = [r for r in found if r.source == source]
        assert {r.words for r in own} <= {len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in own}
        assert sum(r.words for r in own) == own[0].source_words
        assert abs(sum(r.words * r.copies for r in own) - own[0].target_words) <= 60
        assert all(0 <= r.copies <= 3 for r in own)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
