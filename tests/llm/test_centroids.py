"""Clusters found by the threshold algorithm, against a plain search through all centroids."""

import hashlib
import math
import random

import numpy as np
import pytest

from ticklens.llm import centroid_clustering as C


def plain(points, k, rounds, seed):
    """The same clustering with every distance computed; points are (id, integers) in order of their id's hash."""
    points = sorted(points, key=lambda p: hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest())
    centroids = [list(p) for _, p in points[:k]]

    def near(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [near(p)[1] for _, p in points]
        for i in range(len(centroids)):
            if mine := [p for (_, p), o in zip(points, own) if o == i]:
                centroids[i] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: near(p) for i, p in points}, centroids


@pytest.mark.parametrize("spread", [1, 40, 5000])
def test_nearest_centroid_with_ties(spread):
    rng = np.random.default_rng(spread)
    points, centroids = rng.integers(-spread, spread + 1, (500, 5)), rng.integers(-spread, spread + 1, (9, 5))
    centroids[7] = centroids[2]
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    cluster, best = C.nearest(points, centroids)
    assert (cluster == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_clusters_equal_the_plain_method(spark):
    rng = random.Random(7)
    rows = [(i, [rng.gauss((i % 5) * 0.4, 0.2) for _ in range(6)]) for i in range(200)] + [(300 + i, [0.25] * 6) for i in range(9)]
    odd = [(500, None), (501, []), (502, [1.0] * 5), (503, [1.0] * 5 + [None]), (504, [math.nan] * 6), (505, [math.inf] + [0.0] * 5),
           (506, [1e30] * 6)]
    table = spark.createDataFrame([(i, v, "x", 3) for i, v in rows + odd], "vec_id long, embedding array<double>, point string, cluster int")
    expected, centroids = plain([(i, [math.floor(1024 * x) for x in v]) for i, v in rows], 4, 6, 3)
    found = C.cluster_vectors(table, clusters=4, rounds=6, dimensions=6).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected and len(found) == len(rows)
    for r in found:
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (5, [1.0, 2.0]), (5, [1.0, 2.0])], "vec_id long, embedding array<float>")
    found = C.cluster_vectors(table, dimensions=2).collect()
    assert len(found) == 3 and {(r.cluster, r.distance, r.inertia) for r in found} == {(0, 0, 0)}
    assert C.cluster_vectors(table.limit(0), dimensions=2).count() == 0
