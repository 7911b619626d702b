import numpy as np
import pandas as pd

from tests.llm.test_shingle_join import least_reachable
from tidemark.llm import vector_graph


def test_matches_brute_force(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(3000, 24))
    x[:400] = x[400:404].repeat(100, axis=0) + rng.normal(size=(400, 24)) * 0.12
    x[2000:2100] = x[2100:2200] + rng.normal(size=(100, 24)) * 0.2
    x[2999] = x[2998]
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(x)]
    odd = [(9001, None, "x"), (9002, [0.0] * 24, "x"), (9003, [None] + [1.0] * 23, "x"), (9004, [float("nan")] * 24, "x"), (9005, [float("inf")] * 24, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n_links string")
    found = {r.vec_id: r for r in vector_graph.near_vectors(vectors).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    truth = near.sum(axis=1)
    counts = np.array([found[i].n_links for i in range(len(x))])
    assert (counts <= truth).all() and counts.sum() >= 0.97 * truth.sum()
    names = least_reachable(range(len(x)), np.argwhere(near).tolist())
    assert np.mean([found[i].component_id == names[i] for i in range(len(x))]) > 0.99
    assert all(found[i].n_links == 0 and found[i].kept for i in range(9001, 9006))
    assert vector_graph.near_vectors(vectors.limit(0)).count() == 0


def test_dense_cluster_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 100)
    monkeypatch.setattr(vector_graph, "BLOCK", 1500)
    rng = np.random.default_rng(5)
    x = np.ones((2_000, 64)) + rng.normal(size=(2_000, 64)) * 0.2
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    truth = np.concatenate([(unit[i : i + 1000] @ unit.T >= 0.9).sum(axis=1) - 1 for i in range(0, len(x), 1000)])
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": x.tolist()}), "vec_id long, embedding array<double>")
    found = vector_graph.near_vectors(vectors).toPandas().sort_values("vec_id")
    assert (found["n_links"].to_numpy() <= truth).all() and found["n_links"].sum() >= 0.99 * truth.sum()
    assert (found["component_id"] == 0).all()
