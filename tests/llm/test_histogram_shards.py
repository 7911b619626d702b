import random

from tidemark.llm.histogram_shards import ROW_BYTES, balanced_shards


def test_shards_are_balanced_and_slots_gapless(spark):
    random.seed(1)
    rows = [(i, "w" * random.randint(0, 300), 5) for i in range(3000)]
    rows += [(5000 + i, "copied text", 5) for i in range(40)] + [(None, None, 5), (None, None, 5), (7, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    found = balanced_shards(docs, 7).collect()
    assert len(found) == len(rows)
    size = [0] * 7
    slots = [[] for _ in size]
    for r in found:
        assert r.shard_bytes == len((r.text or "").encode()) + ROW_BYTES
        size[r.shard] += r.shard_bytes
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    group = {}
    for r in found:
        group[r.text or ""] = group.get(r.text or "", 0) + r.shard_bytes
    assert max(size) - min(size) <= 2 * max(group.values())
    assert len({r.shard for r in found if r.text == "copied text"}) == 1


def test_group_larger_than_a_shard_is_spread(spark):
    docs = spark.createDataFrame([(i, "copy" if i % 3 else f"own {i}") for i in range(3000)], "doc_id long, text string")
    counts = [r["count"] for r in balanced_shards(docs, 5).groupBy("shard").count().collect()]
    assert len(counts) == 5 and max(counts) < 1.1 * min(counts)


def test_empty_table(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0
