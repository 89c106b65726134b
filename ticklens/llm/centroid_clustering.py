"""Cluster embedding vectors around centroids, found by the threshold algorithm.

Every dimension keeps its own list of centroid coordinates in ascending order.
A vector enters each list at its own value and walks outward, nearest
coordinate first.  A centroid met in any list gets its whole distance at once.
What no list has shown yet lies at least as far away as all frontiers together,
so the walk ends when their sum is larger than the best distance found.

Vectors stay where Spark put them: a round sends the centroids out and brings
back one total per task and cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.tables import written

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
SCALE = 1024
#: Larger components could make a squared distance overflow 64 bits.
LARGEST = 1 << 27
SLICE_ROWS = 8192
_FAR = np.int64(1) << 62
_HALF = np.int64(32)


def scaled_vectors(rows: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``point``: the components times ``scale``, rounded down to integers.

    Vectors of another length are left out, and those with a component that is
    null, not finite, or beyond ``LARGEST`` once scaled.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    point = F.when((F.size("embedding") == dimensions) & usable, F.transform(scaled, lambda x: F.floor(x)))
    return rows.select("vec_id", point.alias("point")).where("point is not null")


def first_centroids(vectors: DataFrame, n: int, seed: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The points whose ids have the smallest hashes; points without id come last."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(mark.asc_nulls_last(), "point").limit(n).collect()
    return np.array([row.point for row in chosen], np.int64).reshape(-1, dimensions)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every point the nearest centroid (the smaller number if two are) and its squared distance."""
    n, k = len(points), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable").T
    lists = np.take_along_axis(centroids.T, order, axis=1)
    dimension = np.arange(len(lists))
    right = np.column_stack([np.searchsorted(own, x) for own, x in zip(lists, points.T)])
    left = right - 1
    cluster, best = np.zeros(n, np.int64), np.full(n, _FAR)
    met = np.zeros((n, k), bool)
    rows = np.arange(n)
    while len(rows):
        x, lo, hi = points[rows], left[rows], right[rows]
        below = np.where(lo >= 0, x - lists[dimension, np.maximum(lo, 0)], _FAR)
        above = np.where(hi < k, lists[dimension, np.minimum(hi, k - 1)] - x, _FAR)
        down = below <= above
        shown = order[dimension, np.where(down, np.maximum(lo, 0), np.minimum(hi, k - 1))]
        for c in range(k):
            new = rows[(shown == c).any(axis=1) & ~met[rows, c]]
            met[new, c] = True
            distance = np.square(points[new] - centroids[c]).sum(axis=1)
            better = (distance < best[new]) | ((distance == best[new]) & (c < cluster[new]))
            cluster[new[better]], best[new[better]] = c, distance[better]
        left[rows], right[rows] = lo - down, hi + ~down
        # all centroids are met before a list ends, so the frontier of a row that goes on is a true coordinate
        rows, frontier = (v[~met[rows].all(axis=1)] for v in (rows, np.minimum(below, above)))
        rows = rows[np.square(frontier).sum(axis=1) <= best[rows]]
    return cluster, best


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ``SLICE_ROWS`` rows with their points as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            yield part, part["point"].flatten().to_numpy().reshape(part.num_rows, -1)


def cluster_totals(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per cluster for a whole task: its number of points, their sum, and the sum of their distances in two halves."""
    k, d = centroids.shape
    total, n = np.zeros((k, d + 2), np.int64), np.zeros(k, np.int64)
    for _, points in slices(batches):
        cluster, distance = nearest(points, centroids)
        n += np.bincount(cluster, minlength=k)
        np.add.at(total, cluster, np.column_stack([points, distance >> _HALF, distance & ((1 << 32) - 1)]))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(n), pa.array(list(total), pa.list_(pa.int64()))],
                                     ["cluster", "n", "total"])


def gathered(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of points and totals of every cluster over all tasks."""
    parts = vectors.mapInArrow(partial(cluster_totals, centroids=centroids), "cluster long, n long, total array<long>")
    sums = [F.sum(F.get("total", F.lit(i))) for i in range(centroids.shape[1] + 2)]
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*sums).alias("total")).orderBy("cluster").collect()
    return np.array([r.n for r in rows]), np.array([r.total for r in rows], np.int64)


def fit_centroids(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                  dimensions: int = DIMENSIONS) -> np.ndarray:
    """Centroids after ``rounds`` rounds of assigning all points and taking the mean of each cluster, rounded down.

    A cluster without points keeps its centroid.  Rounds end early once no
    centroid moves, which changes nothing.
    """
    centroids = first_centroids(vectors, clusters, seed, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        n, total = gathered(vectors, centroids)
        moved = np.where(n[:, None] > 0, total[:, :-2] // np.maximum(n, 1)[:, None], centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    return centroids


def assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, inertia: list[int | None],
             whole: int | None) -> Iterator[pa.RecordBatch]:
    names = pa.array([sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    inertia = pa.array(inertia, pa.int64())
    for batch, points in slices(batches):
        cluster, distance = nearest(points, centroids)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance), inertia.take(pa.array(cluster)),
             pa.array([whole] * len(cluster), pa.int64()), names.take(pa.array(cluster))],
            ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """The cluster of every usable vector of ``rows(vec_id, embedding)``.

    Returns ``vec_id, cluster, distance`` (squared, in scaled units), the sums
    of distances over the cluster and over all vectors (null beyond 64 bits),
    and the hash of the centroid.  :func:`scaled_vectors` says which vectors are
    usable; the others have no row, so an empty table gives none.  With fewer
    vectors than clusters each starts its own.  Rows that repeat an id are
    clustered like any others.
    """
    vectors = written(scaled_vectors(rows, dimensions, scale), "vectors")
    centroids = fit_centroids(vectors, clusters, rounds, seed, dimensions)
    inertia = []
    if len(centroids):
        _, total = gathered(vectors, centroids)
        inertia = [(int(high) << 32) + int(low) for high, low in total[:, -2:]]
    fitting = [x if x < 2**63 else None for x in (*inertia, sum(inertia))]
    id_type = rows.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(
        partial(assigned, centroids=centroids, inertia=fitting[:-1], whole=fitting[-1]),
        f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the table ``embeddings``."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
