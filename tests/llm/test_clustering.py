"""Exact k-means with pivot bounds against a plain version."""

import hashlib

import numpy as np
import pytest

from vintage.llm import clustering

COLUMNS = "id long, weights array<long>, cluster int, inertia string"     # the last two clash with results


def _plain(points, ids, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    centroids = points[order].copy()

    def assign():
        apart = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        cluster, _ = assign()
        for c in range(len(centroids)):
            own = points[cluster == c]
            if len(own):
                centroids[c] = own.sum(axis=0) // len(own)
    return centroids, *assign()


@pytest.mark.parametrize("spread", [3, 1000])
def test_clusters_equal_a_plain_version(spark, spread):
    """A small spread gives many ties and equal vectors, also among the first centroids."""
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (300, 5))
    points[50:120] = points[50]
    rows = [(i, p.tolist(), 1, "x") for i, p in enumerate(points)]
    docs = spark.createDataFrame(rows + [(900, None, 1, "x"), (None, [1] * 5, 1, "x")], COLUMNS).repartition(5)
    got = {r["id"]: r for r in clustering.cluster_vectors(docs, n_clusters=6, rounds=4).collect()}
    centroids, cluster, distance = _plain(points, range(300), 6, 4)
    assert {i: (r["cluster"], r["distance"]) for i, r in got.items()} == {i: (cluster[i], distance[i]) for i in range(300)}
    for c in set(cluster):
        own = next(r for r in got.values() if r["cluster"] == c)
        assert own["cluster_inertia"] == distance[cluster == c].sum() and own["inertia"] == distance.sum()
        assert own["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()


def test_pivots_spare_most_distances():
    rng = np.random.default_rng(7)
    centers = rng.integers(-100_000, 100_000, (8, 64))
    points = np.repeat(centers, 50, axis=0) + rng.integers(-900, 900, (400, 64))
    pivots = clustering.Pivots(centers[:4])
    cluster, distance, exact = clustering.nearest(points, pivots.distances(points), centers, pivots)
    assert (cluster == np.repeat(np.arange(8), 50)).all() and (distance == clustering.squared(points, centers[cluster])).all()
    assert exact < len(points) * 8 / 2


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [5, 5], 1, "x"), (2, [5, 5], 1, "x"), (2, [5, 5], 1, "x")], COLUMNS)
    got = clustering.cluster_vectors(rows, n_clusters=8).collect()
    assert sorted((r["id"], r["cluster"], r["distance"]) for r in got) == [(1, 0, 0), (2, 0, 0), (2, 0, 0)]
    none = clustering.cluster_vectors(rows.limit(0))
    assert none.count() == 0 and none.columns == clustering.cluster_vectors(rows).columns
