"""Near-duplicate vectors by a robust-pruned flat graph.

* Vectors are dealt to the shards of their nearest centres, several each, so that neighbours
  share a shard.
* In each shard every vector gets a short list of neighbours: near ones first, leaving out those
  that are nearer to a neighbour already taken (robust pruning), which keeps long edges too.
* The lists of a vector from all its shards are united into one graph.
* Each vector is searched for: greedily from the shard's medoid, then widening over all
  neighbours within range, from there and from the vector itself.
* Neighbours that share no shard are found block by block: every vector is compared with the
  shards of a block whose centre and radius allow a link.
* What is found is verified in double precision, and the recall of the whole is audited against
  brute force for a bounded sample.

Equal vectors are one node with a weight, so copies cost nothing. Links inside a shard leave it as
counts and component names, never as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import read, stored

COSINE = 0.9
#: Vectors for each centre, and the most centres (a few MB) that are broadcast.
SHARD = 1000
MOST_CENTRES = 16_384
SHARDS_OF_ONE = 3
#: Pairs that a search holds at a time, however near the vectors of a shard are.
PAIRS_AT_ONCE = 2**22
#: Vectors that are broadcast at a time, for all others to be compared with.
BLOCK = 16_384
DEGREE = 12
NEAREST = 48
ALPHA = 1.2
#: The search walks on through vectors a little out of range.
WALK = 0.05
AUDITED = 400
LEAST_RECALL = 0.9


def _unit(rows) -> np.ndarray:
    x = np.stack([np.asarray(r, dtype=np.float64) for r in rows])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray) -> list[np.ndarray]:
    """For each vector its pruned list of near ones in ``x``, and whoever lists it."""
    n, k = len(x), min(NEAREST, len(x) - 1)
    lists: list[list[int]] = [[] for _ in range(n)]
    for start in range(0, n if k else 0, 512):
        same = x[start : start + 512] @ x.T
        same[np.arange(len(same)), np.arange(start, start + len(same))] = -2
        near = np.argpartition(-same, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(same, near, axis=1), axis=1), axis=1)
        far = 1 - np.take_along_axis(same, near, axis=1)
        between = 1 - x[near] @ x[near].transpose(0, 2, 1)
        alive = np.ones(near.shape, dtype=bool)
        for _ in range(min(DEGREE, k)):
            rows = np.flatnonzero(alive.any(axis=1))
            first = alive[rows].argmax(axis=1)
            for row, column in zip(rows, near[rows, first]):
                lists[start + row].append(column)
            alive[rows] &= ALPHA * between[rows, first] > far[rows]
            alive[rows, first] = False
    a = np.repeat(np.arange(n), [len(v) for v in lists])
    b = np.array([i for v in lists for i in v], dtype=np.int64)
    a, b = np.unique(np.concatenate((np.stack((a, b)), np.stack((b, a))), axis=1), axis=1) if len(b) else (a, b)
    return np.split(b, np.searchsorted(a, np.arange(1, n)))


def search(x: np.ndarray, lists: list[np.ndarray], asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (each vector of ``asked``, another within range) that the graph leads to."""
    n = len(x)
    size = np.array([len(v) for v in lists])
    first, flat = np.cumsum(size) - size, np.concatenate([*lists, np.zeros(0, dtype=np.int64)]).astype(np.int64)

    def around(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        many = size[node]
        at = np.repeat(first[node] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        return np.repeat(query, many), flat[at]

    here = np.full(n, int(np.argmax(x @ x.mean(axis=0))))
    reached = np.einsum("ij,ij->i", x, x[here])
    moving = asked
    while len(moving):
        query, node = around(moving, here[moving])
        same = np.einsum("ij,ij->i", x[query], x[node])
        order = np.lexsort((same, query))
        last = order[np.append(np.flatnonzero(np.diff(query[order])), len(order) - 1)] if len(order) else order
        better = last[same[last] > reached[query[last]] + 1e-12]
        moving = query[better]
        here[moving], reached[moving] = node[better], same[better]

    seen = np.unique(np.concatenate((asked * n + here[asked], asked * (n + 1))))
    edge, found = seen, []
    while len(edge):
        query, node = edge // n, edge % n
        same = np.einsum("ij,ij->i", x[query], x[node])
        found.append(edge[(same >= COSINE) & (query != node)])
        wide = same >= COSINE - WALK
        query, node = around(query[wide], node[wide])
        edge = np.setdiff1d(query * n + node, seen)
        seen = np.union1d(seen, edge)
    every = np.concatenate(found)
    return every // n, every % n


def _names(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the smallest that the pairs lead to."""
    name, before = np.arange(n), None
    while before is None or (name != before).any():
        before = name.copy()
        np.minimum.at(name, a, before[b])
        np.minimum.at(name, b, before[a])
        name = name[name]
    return name


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_recall: float = LEAST_RECALL) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether that is its own).

    Vectors of cosine 0.9 or more link. Vectors that are NULL, zero, or hold NULL or non-finite
    components link with nothing. Rows repeated with the same vector link with each other. All
    other vectors must have one length. Other columns are ignored; no rows give no rows. If the
    audited recall is below ``least_recall`` an error is raised.
    """
    spark = vectors.sparkSession
    v = F.col("v")
    good = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).withColumn("good", good)
    nodes = rows.where("good").groupBy("v").agg(F.count("*").alias("weight"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vector_nodes")
    n = nodes.count()
    if not n:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    picked = nodes.orderBy(F.xxhash64("node")).limit(min(max(1, n // SHARD), MOST_CENTRES)).select("v").toPandas()
    centres = spark.sparkContext.broadcast(_unit(picked["v"]).astype(np.float32))

    @F.pandas_udf("array<int>")
    def shards(column: pd.Series) -> pd.Series:
        near = np.argsort(-(_unit(column).astype(np.float32) @ centres.value.T), axis=1, kind="stable")[:, :SHARDS_OF_ONE]
        return pd.Series([np.sort(r).astype(np.int32) for r in near], dtype=object)

    dealt = stored(nodes.withColumn("shards", shards("v")), "vector_shards")
    members = dealt.withColumn("shard", F.explode("shards"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["node"].to_numpy()
        return pd.DataFrame({"node": ids, "neighbours": [ids[i] for i in pruned_neighbours(_unit(part["v"]))]})

    graph = members.groupBy("shard").applyInPandas(build, "node long, neighbours array<long>")
    graph = graph.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    graph = stored(graph, "vector_graph")

    def find(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node")
        ids, x = part["node"].to_numpy(), _unit(part["v"])
        lists = []
        for near in part["neighbours"]:
            at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            lists.append(at[ids[at] == near])
        own = np.stack([np.pad(s, (0, SHARDS_OF_ONE - len(s)), constant_values=-1) for s in part["shards"]])
        shard, weight = part["shard"].iloc[0], part["weight"].to_numpy()
        counts, name = np.zeros(len(ids)), np.arange(len(ids))
        step = max(1, PAIRS_AT_ONCE // len(ids))
        for start in range(0, len(ids), step):
            a, b = search(x, lists, np.arange(start, min(start + step, len(ids))))
            # What was connected before stays so.
            name = _names(np.concatenate((a, np.arange(len(ids)))), np.concatenate((b, name)), len(ids))
            # A pair counts in the first shard that both are in.
            earlier = np.zeros(len(a), dtype=bool)
            for c in range(SHARDS_OF_ONE):
                before = (own[a, c] >= 0) & (own[a, c] < shard)
                for d in range(SHARDS_OF_ONE):
                    earlier |= before & (own[a, c] == own[b, d])
            counts += np.bincount(a[~earlier], weights=weight[b[~earlier]], minlength=len(ids))
        return pd.DataFrame({"node": ids, "links": counts.astype(np.int64), "name": ids[name]})

    found = members.join(graph, "node").groupBy("shard").applyInPandas(find, "node long, links long, name long")
    found = stored(found, "vector_links")
    if len(picked) > SHARDS_OF_ONE:
        for part in range(-(-n // BLOCK)):
            found = found.union(_across(dealt, dealt.where(F.pmod(F.xxhash64("node"), F.lit(-(-n // BLOCK))) == part), centres))
    joined = components(found.select(F.col("node").alias("a"), F.col("name").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    _audit(nodes, counts, least_recall)

    named = nodes.join(counts, "node").join(joined, "node", "left")
    named = named.select("v", (F.col("links") + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    linked = rows.where("good").join(named, "v").select("id", "n_links", "component")
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    alone = rows.where("not good").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    every = linked.join(least, "component").select("id", "n_links", "component_id").union(alone)
    return every.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _across(dealt: DataFrame, block: DataFrame, centres: Broadcast) -> DataFrame:
    """Links of all vectors with those of ``block`` that they share no shard with."""
    held = block.select("node", "v", "weight", "shards").toPandas()
    x = _unit(held["v"]) if len(held) else np.zeros((0, centres.value.shape[1]))
    home = np.argmax(x.astype(np.float32) @ centres.value.T, axis=1)
    order = np.argsort(home, kind="stable")
    sent = block.sparkSession.sparkContext.broadcast((x[order], home[order], held["node"].to_numpy()[order], held["weight"].to_numpy()[order], np.array(held["shards"].tolist())[order]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, home, nodes, weights, shards = sent.value
        starts = np.flatnonzero(np.diff(home, prepend=-1))
        parts = []
        for a, b in zip(starts, [*starts[1:], len(home)]):
            centre = centres.value[home[a]].astype(np.float64)
            parts.append((a, b, centre, np.arccos(np.clip((x[a:b] @ centre).min(), -1, 1)) + np.arccos(COSINE) + 1e-3))
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.slice(start, 1024).to_pandas()
                y, ids, own = _unit(rows["v"]), rows["node"].to_numpy(), np.array(rows["shards"].tolist())
                for a, b, centre, reach in parts:
                    asked = np.flatnonzero(np.arccos(np.clip(y @ centre, -1, 1)) <= reach)
                    i, j = np.nonzero(y[asked] @ x[a:b].T >= COSINE)
                    i, j = asked[i], j + a
                    apart = np.ones(len(i), dtype=bool)
                    for c in range(SHARDS_OF_ONE):
                        for d in range(SHARDS_OF_ONE):
                            apart &= own[i, c] != shards[j, d]
                    i, j = i[apart], j[apart]
                    if not len(i):
                        continue
                    # Each vector counts its own side of a link; the other side is counted where it asks.
                    every = np.concatenate((ids, nodes[a:b]))
                    links = np.bincount(i, weights=weights[j], minlength=len(every)).astype(np.int64)
                    name = _names(i, j - a + len(ids), len(every))
                    told = np.unique(np.concatenate((i, j - a + len(ids))))
                    yield pa.RecordBatch.from_arrays([pa.array(c[told]) for c in (every, links, every[name])], names=["node", "links", "name"])

    return stored(dealt.select("node", "v", "shards").mapInArrow(compare, "node long, links long, name long"), "links_across")


def _audit(nodes: DataFrame, counts: DataFrame, least: float) -> None:
    """Compare the links of at most ``AUDITED`` vectors, linked ones first, with brute force over all."""
    linked = counts.orderBy((F.col("links") == 0), F.xxhash64("node")).limit(AUDITED)
    asked = nodes.join(F.broadcast(linked), "node").select("node", "v", "links").toPandas()
    some = counts.orderBy(F.xxhash64("node")).limit(AUDITED)
    asked = pd.concat([asked, nodes.join(F.broadcast(some), "node").select("node", "v", "links").toPandas()]).drop_duplicates("node")
    queries = nodes.sparkSession.sparkContext.broadcast((_unit(asked["v"]), asked["node"].to_numpy()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, ids = queries.value
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = batch.to_pandas()
                near = (_unit(rows["v"]) @ x.T >= COSINE) & (rows["node"].to_numpy()[:, None] != ids)
                total += int((near * rows["weight"].to_numpy()[:, None]).sum())
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["links"])

    truth = nodes.select("node", "v", "weight").mapInArrow(count, "links long").agg(F.sum("links")).first()[0]
    if asked["links"].sum() < least * truth:
        raise RuntimeError(f"the graph found {asked['links'].sum()} of {truth} audited links; raise DEGREE or SHARDS_OF_ONE")


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its near-duplicates counted and named."""
    return near_vectors(read(spark, root, "embeddings"))
