"""Clusters against plain k-means over all distances."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from lakeward.llm import centroids


def _brute_force(rows, count, rounds):
    keys = [k for k, _ in rows]
    x = np.floor(np.array([v for _, v in rows], float) * 256).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda i: (keys[i] is None, sha256(f"2:{keys[i]}".encode()).hexdigest(), rows[i][1]))[:count]
    c = x[first].copy()
    distances = lambda: ((x[:, None] - c[None]) ** 2).sum(2)
    for _ in range(rounds):
        own = distances().argmin(1)
        for k in np.unique(own):
            c[k] = x[own == k].sum(0) // (own == k).sum()
    return distances().argmin(1), distances().min(1), c


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(size=(150, 6)), rng.normal(size=(100, 6)) * 0.02 + 1, np.repeat(rng.normal(size=(3, 6)), 20, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, x[0].tolist()), (7, x[7].tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None] * 3), (904, [float("nan")] * 6), (905, [float("inf")] * 6)]
    table = spark.createDataFrame([(k, v, 1) for k, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found, final = centroids.cluster_vectors(table, count=9, rounds=4, width=6)
    own, distance, c = _brute_force(rows, 9, 4)
    got = sorted((r.vec_id is None, r.vec_id or 0, r.cluster, r.distance) for r in found.collect())
    assert got == sorted((k is None, k or 0, int(o), int(d)) for (k, _), o, d in zip(rows, own, distance, strict=True))
    assert [r.centroid for r in final.orderBy("cluster").collect()] == c.tolist()
    digests = {r.cluster: (r.cluster_inertia, r.inertia, r.centroid_sha256) for r in centroids.with_inertia(found, final).collect()}
    assert digests == {
        k: (int(distance[own == k].sum()), int(distance.sum()), sha256(",".join(map(str, c[k].tolist())).encode()).hexdigest()) for k in set(own.tolist())
    }


def test_equally_near_centroids_go_to_the_first():
    c = np.array([[4, 0], [0, 4], [0, 4], [-4, 0]])
    own, distance = centroids.nearest_centroids(np.array([[0, 0], [2, 2], [0, 5]]), c)
    assert own.tolist() == [0, 0, 1]
    assert distance.tolist() == [16, 8, 1]


def test_huge_and_missing_vectors_have_a_result(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    assert centroids.with_inertia(*centroids.cluster_vectors(table, width=2)).count() == 2
    assert centroids.with_inertia(*centroids.cluster_vectors(table.limit(0), width=2)).count() == 0
