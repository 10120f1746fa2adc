"""Centroid clustering against plain Python with integers of any size."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tunelake.llm.centroids import Centroids, cluster_vectors, embedding_clusters
from tunelake.sources.tables import read_table


def plain_clusters(rows, clusters=16, rounds=3, seed=1, size=64, scale=64):
    """(vec_id, cluster, distance) and centroids, by comparing every vector with every centroid."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [math.floor(scale * x) if abs(x) < 1e15 else scale * int(x) for x in v]) for i, v in kept]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def assign():
        for i, v in kept:
            distance, c = min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(centroids))
            yield i, v, c, distance

    for _ in range(rounds):
        members = {}
        for _, v, c, _ in assign():
            members.setdefault(c, []).append(v)
        for c, vs in members.items():
            centroids[c] = [sum(x) // len(vs) for x in zip(*vs)]
    return sorted((i, c, d) for i, _, c, d in assign()), centroids


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_of_tables(spark, sf0001, odd, folder):
    root = {"sf0.001": sf0001, "odd": odd}[folder]
    rows = [tuple(r) for r in read_table(spark, root, "embeddings").select("vec_id", "embedding").collect()]
    want, centroids = plain_clusters(rows)
    got = embedding_clusters(spark, root).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    assert {r.inertia for r in got} == {sum(d for _, _, d in want)}
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_ties_odd_rows_and_large_values(spark):
    rows = [(i, [float(i % 3), -1.0, 0.5 * (i % 2)]) for i in range(40)]
    rows += [(50, None), (51, []), (52, [1.0, 2.0]), (53, [1.0, None, 2.0]), (54, [1.0, float("nan"), 0.0]), (55, [float("-inf")] * 3)]
    rows += [(60, [1e9, -1e9, 3e9]), (61, [1e9, -1e9, 3e9 + 1]), rows[3], rows[3]]
    frame = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    for clusters in (1, 5, 100):
        want, centroids = plain_clusters(rows, clusters, size=3)
        got, found = cluster_vectors(frame, clusters, size=3)
        assert found == centroids
        assert sorted(map(tuple, got.collect())) == [(i, c, d if d < 1 << 63 else None) for i, c, d in want]


def test_values_beyond_every_integer_type(spark):
    frame = spark.createDataFrame([(1, [1e300]), (2, [1e300]), (3, [-1e300])], "vec_id long, embedding array<double>")
    got, centroids = cluster_vectors(frame, 1, size=1)
    assert centroids == [[64 * int(1e300) // 3]]
    assert {r.distance for r in got.collect()} == {None}


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    got, centroids = cluster_vectors(frame)
    assert got.collect() == [] and centroids == []


def test_search_finds_what_a_full_comparison_finds():
    draw = np.random.default_rng(0)
    centroids, vectors = draw.integers(-20, 20, (30, 8)), draw.integers(-20, 20, (3000, 8))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = Centroids(centroids.tolist()).nearest(vectors)
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
