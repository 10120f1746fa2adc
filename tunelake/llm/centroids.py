"""Cluster vectors around centroids in exact integer arithmetic.

Components are turned into integers, so that clusters, distances and centroids
do not depend on how Spark splits the rows. The nearest centroid is found by an
equal-average equal-variance search: centroids are sorted by the mean of their
components, each vector scans outwards from its own mean, and two inequalities
rule centroids out before any distance is computed. With k components, sums
S and deviations D = sqrt(k * sum(x^2) - S^2), the squared distance d between x
and c holds ``k * d >= (S_x - S_c)^2 + (D_x - D_c)^2``.

Executors send only sums per cluster. A cluster that holds most vectors is
therefore no larger than any other. The driver holds the centroids alone.

Vectors that are null, have another number of components, or hold null or
non-finite components take no part. Repeated rows count as often as they occur.
With fewer vectors than clusters, every vector starts a cluster. A distance or
sum beyond 64 bits is null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.workers import prepare
from tunelake.sources.tables import read_table

#: Below this, no sum, deviation or distance overflows 64 bits for vectors of up to 128 components.
_SMALL = 1 << 24
#: Sums travel in digits of this base, so they are exact whatever their size.
_DIGIT = 1 << 60
#: Rows whose distances are computed at once.
_ROWS = 1 << 13


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for every component, as Python integers where 64 bits might not do."""
    vectors = vectors.astype(np.float64)
    if not vectors.size or np.abs(vectors).max() * scale < _SMALL:
        return np.floor(vectors * scale).astype(np.int64)
    whole = [int(np.floor(x * scale)) if abs(x) < 1 << 60 else int(x) * scale for x in vectors.ravel().tolist()]
    return np.array(whole, dtype=object).reshape(vectors.shape)


class Centroids:
    """Centroids in the order of their means, with what the inequalities need."""

    def __init__(self, centroids: list[list[int]]):
        values = np.array(centroids, dtype=object)
        self.small = max(map(abs, values.ravel().tolist())) < _SMALL
        self.number = np.argsort(values.sum(axis=1), kind="stable")
        self.values = values[self.number]
        if self.small:
            self.values = self.values.astype(np.int64)
            self.sums, self.deviations = _sums_and_deviations(self.values)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid's number (the smallest of equals) and squared distance for each row of integers."""
        if not (self.small and vectors.dtype == np.int64):
            return self._nearest_of_large(vectors)
        n, size = vectors.shape
        sums, deviations = _sums_and_deviations(vectors)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        best = np.full(n, np.iinfo(np.int64).max)
        cluster = np.zeros(n, dtype=np.int64)
        rows = np.arange(n)
        last = len(self.values) - 1
        for _ in range(len(self.values)):
            below = np.where(left[rows] >= 0, sums[rows] - self.sums[left[rows]], np.inf)
            above = np.where(right[rows] <= last, self.sums[np.minimum(right[rows], last)] - sums[rows], np.inf)
            gap = np.minimum(below, above) ** 2
            limit = size * best[rows].astype(np.float64) * (1 + 1e-9) + 1  # room for rounding
            open_ = gap <= limit
            if not open_.any():
                break
            rows, gap, limit, down = rows[open_], gap[open_], limit[open_], (below <= above)[open_]
            at = np.where(down, left[rows], right[rows])
            left[rows] -= down
            right[rows] += ~down
            close = gap + (deviations[rows] - self.deviations[at]) ** 2 <= limit
            near, at = rows[close], at[close]
            distance = ((vectors[near] - self.values[at]) ** 2).sum(axis=1)
            number = self.number[at]
            better = (distance < best[near]) | ((distance == best[near]) & (number < cluster[near]))
            best[near[better]], cluster[near[better]] = distance[better], number[better]
        return cluster, best

    def _nearest_of_large(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for integers of any size, comparing every centroid."""
        vectors = vectors.astype(object)
        distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in self.values[np.argsort(self.number)]], axis=1)
        cluster = np.array([row.index(min(row)) for row in distances.tolist()], dtype=np.int64)
        return cluster, distances[np.arange(len(vectors)), cluster]


def _sums_and_deviations(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = values.sum(axis=1)
    return sums, np.sqrt(values.shape[1] * (values**2).sum(axis=1) - sums**2)


def _digits(value: int) -> list[int]:
    """A sum cut into digits of base 2**60, the lowest first, all with its sign."""
    sign, value, out = (-1 if value < 0 else 1), abs(value), []
    while value:
        value, digit = divmod(value, _DIGIT)
        out.append(sign * digit)
    return out


def _integers(batch: pa.RecordBatch, column: str, size: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, batch.num_rows, _ROWS):
        part = batch.slice(at, _ROWS)
        yield part, to_integers(part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size), scale)


def usable_vectors(rows: DataFrame, vector: str, size: int) -> DataFrame:
    """Rows whose vector has exactly ``size`` components, none of them null or non-finite."""
    def odd(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return rows.where(F.size(F.col(vector)) == size).where(~F.exists(vector, odd))


def starting_centroids(vectors: DataFrame, clusters: int, seed: int, size: int, scale: int) -> list[list[int]]:
    """Integers of the vectors whose id has the smallest hash, in the order of the hashes."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "embedding").limit(clusters).collect()
    return [[int(x) for x in to_integers(np.array([row.embedding]), scale)[0]] for row in first]


def _sums_by_cluster(vectors: DataFrame, centroids: list[list[int]], size: int, scale: int) -> dict[int, tuple[int, list[int]]]:
    """Count and component sums of each cluster that has vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        counts, sums = [0] * len(centroids), np.zeros((len(centroids), size), dtype=object)
        for batch in batches:
            for _, values in _integers(batch, "embedding", size, scale):
                cluster, _ = search.nearest(values)
                for c in np.unique(cluster).tolist():
                    counts[c] += int((cluster == c).sum())
                    sums[c] += values[cluster == c].sum(axis=0)
        rows = []
        for c, n in enumerate(counts):
            if n:
                rows.append({"cluster": c, "at": -1, "digit": 0, "value": n})
                rows.extend(
                    {"cluster": c, "at": at, "digit": k, "value": digit}
                    for at, total in enumerate(sums[c].tolist()) for k, digit in enumerate(_digits(total))
                )
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([(x, pa.int64()) for x in ("cluster", "at", "digit", "value")]))

    parts = vectors.select("embedding").mapInArrow(add_up, "cluster long, at long, digit long, value long")
    totals = parts.groupBy("cluster", "at", "digit").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total")).collect()
    counts = {r.cluster: int(r.total) for r in totals if r["at"] < 0}
    sums = {c: [0] * size for c in counts}
    for r in totals:
        if r["at"] >= 0:
            sums[r.cluster][r["at"]] += int(r.total) * _DIGIT**r.digit
    return {c: (n, sums[c]) for c, n in counts.items()}


def cluster_vectors(
    rows: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, size: int = 64, scale: int = 64,
) -> tuple[DataFrame, list[list[int]]]:
    """Assign the vectors of ``rows`` (vec_id, embedding) to centroids refined over a number of rounds.

    Each round replaces a centroid by the rounded-down mean of its vectors; one
    without vectors stays. Returns (vec_id, cluster, distance) for every usable
    vector, with the squared distance between integers, and the centroids.
    """
    prepare(rows.sparkSession)
    vectors = usable_vectors(rows.select("vec_id", "embedding"), "embedding", size)
    centroids = starting_centroids(vectors, clusters, seed, size, scale)
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        for c, (n, sums) in _sums_by_cluster(vectors, centroids, size, scale).items():
            centroids[c] = [s // n for s in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for batch in batches:
            for part, values in _integers(batch, "embedding", size, scale):
                cluster, distance = search.nearest(values)
                if distance.dtype == object:
                    distance = [d if d < 1 << 63 else None for d in distance.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(cluster, type=pa.int32()), pa.array(distance, type=pa.int64())],
                    ["vec_id", "cluster", "distance"],
                )

    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id {vec_id}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all embeddings, with the squared distances summed over each cluster and over all of them.

    ``centroid_sha256`` is the checksum of the cluster's centroid, written as
    decimal integers with commas between them.
    """
    assigned, centroids = cluster_vectors(read_table(spark, root, "embeddings"))
    assigned = assigned.checkpoint(eager=True)
    whole = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(20,0)")))
    totals = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(whole.alias("total")).collect()}
    inertia = _long(None if None in totals.values() else sum(totals.values()))
    summary = [
        (c, _long(totals[c]), inertia, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c in totals
    ]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _long(total: int | Decimal | None) -> int | None:
    return int(total) if total is not None and total < 1 << 63 else None
