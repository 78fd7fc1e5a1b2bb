"""Clusters and the pruned centroid search against plain Python."""

import hashlib
import math
import random

import numpy as np

from forgepulse.llm.clustering import cluster_vectors, nearest


def test_search_equals_all_distances():
    draw = np.random.default_rng(3)
    for size, scale in [(1, 3), (4, 2), (64, 40), (64, 2**26)]:
        vectors, centroids = draw.integers(-scale, scale + 1, (400, size)), draw.integers(-scale, scale + 1, (23, size))
        vectors[::9] = centroids[5]
        centroids[11] = centroids[5]  # a tie
        centroids[12] = -centroids[5]
        every = ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        label, distance = nearest(vectors, centroids)
        assert (label == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def brute(rows, size, scale, clusters, rounds, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centers = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(closest(v)[1], []).append(v)
        for n, group in groups.items():
            centers[n] = [sum(column) // len(group) for column in zip(*group)]
    out = [(i, *reversed(closest(v))) for i, v in kept]
    inertia = {n: sum(d for _, m, d in out if m == n) for _, n, _ in out}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, n, d in out)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster int, distance string")


def test_clusters_equal_plain_python(spark):
    pick = random.Random(5)
    rows = [(i, [float(np.float32(pick.gauss(i % 5, 0.7))) for _ in range(6)]) for i in range(300)]
    rows += [(400, rows[3][1]), (400, rows[3][1]), (401, [0.0] * 6), (402, [-0.01] * 6)]
    odd = [(500, None), (501, []), (502, [1.0] * 5), (503, [1.0] * 5 + [None]), (504, [1.0] * 5 + [math.nan]), (505, [math.inf] + [1.0] * 5)]
    how = {"size": 6, "scale": 8, "clusters": 7, "rounds": 3, "seed": 2}
    found = sorted(tuple(r) for r in cluster_vectors(vectors(spark, rows + odd), **how).collect())
    assert found == brute(rows + odd, **how)


def test_few_or_no_vectors(spark):
    assert cluster_vectors(vectors(spark, [(1, [1.0])])).collect() == []
    rows = [(1, [1.0, 2.0]), (2, [3.0, 4.0])]
    found = cluster_vectors(vectors(spark, rows), size=2).collect()
    assert sorted((r.vec_id, r.distance) for r in found) == [(1, 0), (2, 0)] and len({r.cluster for r in found}) == 2
