"""Approximate nearest neighbours by cosine, with a robust-pruned graph per shard.

Vectors are dealt over shards of bounded size by the hash of their id. In each
shard equal vectors become one node, and a directed graph over the nodes is
built in batches: a greedy search proposes neighbours for each new node, and
pruning keeps a neighbour only if no kept one is much nearer to it, which
leaves edges in diverse directions. A query searches every shard with a beam;
the nodes it ends with are scored exactly, in double precision, and the best of
all shards are returned.

Vectors that are null, zero, or hold a null or non-finite component take no
part. Of rows that repeat an id the least vector counts. Only vectors of equal
length are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tunelake.llm.workers import prepare
from tunelake.sources.tables import read_table

#: Vectors per shard, and queries searched together.
SHARD_VECTORS, QUERY_BLOCK = 1 << 13, 1 << 12
#: Edges per node, width of the beam, nodes opened per step, and how much nearer a kept edge must be to replace another.
EDGES, BEAM, OPENED, RELAX = 32, 96, 4, 1.2
#: Nodes added to the graph at once.
BATCH = 512


def beam_search(points: np.ndarray, edges: np.ndarray, entry: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nearest nodes found (-1: none) and their squared distances, nearest first.

    All queries advance together: each step opens the nearest unopened nodes of
    every beam and keeps the best of the beam and their neighbours.
    """
    m = len(queries)
    ids = np.full((m, beam), -1)
    far = np.full((m, beam), np.inf)
    opened = np.ones((m, beam), dtype=bool)
    entry = entry[:beam]
    ids[:, : len(entry)] = entry
    far[:, : len(entry)] = 2 - 2 * queries @ points[entry].T
    opened[:, : len(entry)] = False
    live = np.arange(m)
    while len(live):
        rank = np.where(opened[live], np.inf, far[live])
        first = np.argpartition(rank, OPENED - 1, axis=1)[:, :OPENED]
        usable = np.take_along_axis(rank, first, axis=1) < np.inf
        opened[live[:, None], first] = True
        near = np.where(usable[:, :, None], edges[np.where(usable, ids[live[:, None], first], 0)], -1).reshape(len(live), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[(near[:, :, None] == ids[live][:, None, :]).any(axis=2)] = -1
        distance = 2 - 2 * np.matmul(points[near], queries[live][:, :, None])[:, :, 0]
        distance[near < 0] = np.inf
        all_ids, all_far = np.hstack([ids[live], near]), np.hstack([far[live], distance])
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        ids[live] = np.take_along_axis(all_ids, best, axis=1)
        far[live] = np.take_along_axis(all_far, best, axis=1)
        opened[live] = np.take_along_axis(np.hstack([opened[live], near < 0]), best, axis=1)
        live = live[~opened[live].all(axis=1)]
    return np.where(far < np.inf, ids, -1), far


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, edges: int = EDGES) -> np.ndarray:
    """For each node up to ``edges`` of its candidates (-1: none), near and in diverse directions."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == nodes[:, None]] = -1
    vectors = points[candidates]
    distance = 2 - 2 * np.matmul(vectors, points[nodes][:, :, None])[:, :, 0]
    distance[candidates < 0] = np.inf
    between = 2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept = np.full((len(nodes), edges), -1)
    every = np.arange(len(nodes))
    for k in range(edges):
        best = distance.argmin(axis=1)
        there = distance[every, best] < np.inf
        if not there.any():
            break
        kept[there, k] = candidates[every, best][there]
        covered = RELAX**2 * between[every, best] <= distance
        covered[every, best] = True
        distance[covered & there[:, None]] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (n x EDGES, -1: none) between unit vectors, and the entry nodes of a search."""
    n = len(points)
    edges = np.full((n, EDGES), -1)
    order = np.random.default_rng(0).permutation(n)
    entry = order[: min(n, BEAM // 2)]
    edges[entry] = robust_prune(points, entry, np.tile(entry, (len(entry), 1)))
    at = len(entry)
    while at < n:
        new = order[at : at + min(at, BATCH)]  # a batch at most doubles the graph
        at += len(new)
        found, _ = beam_search(points, edges, entry, points[new])
        # Nodes of one batch do not find each other through the graph, so each also sees some of them.
        mates = np.stack([np.roll(new, k) for k in range(1, min(len(new), 9))], axis=1) if len(new) > 1 else found[:, :0]
        edges[new] = robust_prune(points, new, np.hstack([found, mates]))
        source = np.repeat(new, EDGES)[edges[new].ravel() >= 0]
        target = edges[new].ravel()[edges[new].ravel() >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        nodes, first, many = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, many)
        for low in range(0, int(many.max(initial=0)), EDGES):  # a node that many choose is pruned in turns
            taken = (place >= low) & (place < low + EDGES)
            some = np.flatnonzero(many > low)
            back = np.full((len(nodes), EDGES), -1)
            back[np.repeat(np.arange(len(nodes)), many)[taken], place[taken] - low] = source[taken]
            edges[nodes[some]] = robust_prune(points, nodes[some], np.hstack([edges[nodes[some]], back[some]]))
    return edges, entry


def _moderate(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two that brings their largest component near one, so that squares neither overflow nor vanish.

    Cosines stay the same to the last bit.
    """
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponent)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``queries`` holds.

    Returns (query_id, rank, vec_id, score), nearest first, of equal ones the
    least id first; ``score`` is the cosine of the original vectors.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks")
    ).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).withColumn("size", F.size("vector")).checkpoint(eager=True)
    shards = rows.count() // SHARD_VECTORS + 1
    asked = rows.where("asks")
    blocks = asked.count() // QUERY_BLOCK + 1

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        every = np.stack(part["vector"].to_list()).astype("<f8")
        nodes, node = np.unique(every, axis=0, return_inverse=True)
        points = (nodes / np.abs(nodes).max(axis=1, keepdims=True))
        points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype("<f4")
        edges, entry = build_graph(points)
        by_node = np.argsort(node.ravel(), kind="stable")
        return pd.DataFrame({
            "size": [key[0]], "shard": [key[1]], "nodes": [nodes.tobytes()], "points": [points.tobytes()],
            "edges": [edges.astype("<i4").tobytes()], "entry": [entry.astype("<i4").tobytes()],
            "ids": [part["vec_id"].to_numpy()[by_node].astype("<i8").tobytes()],
            "starts": [np.searchsorted(node.ravel()[by_node], np.arange(len(nodes) + 1)).astype("<i4").tobytes()],
        })

    graphs = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("size", "shard").applyInPandas(
        build, "size int, shard int, nodes binary, points binary, edges binary, entry binary, ids binary, starts binary"
    ).checkpoint(eager=True)

    def search(asked: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(graph):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        g, size = graph.iloc[0], int(graph["size"].iloc[0])
        nodes = _moderate(np.frombuffer(g["nodes"], dtype="<f8").reshape(-1, size))
        points = np.frombuffer(g["points"], dtype="<f4").reshape(-1, size)
        edges = np.frombuffer(g["edges"], dtype="<i4").reshape(-1, EDGES).astype(np.int64)
        ids, starts = np.frombuffer(g["ids"], dtype="<i8"), np.frombuffer(g["starts"], dtype="<i4")
        vectors = _moderate(np.stack(asked["vector"].to_list()))
        units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        units = (units / np.linalg.norm(units, axis=1, keepdims=True)).astype(np.float32)
        lengths = np.sqrt((nodes * nodes).sum(axis=1))
        out = []
        for at in range(0, len(asked), BATCH):
            found, _ = beam_search(points, edges, np.frombuffer(g["entry"], dtype="<i4").astype(np.int64), units[at : at + BATCH])
            for query_id, query, near in zip(asked["vec_id"].iloc[at : at + BATCH], vectors[at : at + BATCH], found):
                near = near[near >= 0]
                scores = (nodes[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
                held = [ids[starts[i] : min(starts[i + 1], starts[i] + k + 1)] for i in near]  # the least ids of equal vectors
                found_ids, found_scores = np.concatenate(held), np.repeat(scores, [len(h) for h in held])
                others = found_ids != query_id
                found_ids, found_scores = found_ids[others], found_scores[others]
                best = np.lexsort((found_ids, -found_scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": found_ids[best], "score": found_scores[best]}))
        return pd.concat(out, ignore_index=True)

    asked = asked.select("size", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1).cast("int"))))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))))
    keys = ["size", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(graphs.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
