"""Centroid clusters against k-means that measures every distance."""

import hashlib
import random

from quire.llm.centroids import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute(vectors, k, rounds, scale):
    """vec_id -> cluster, distance, its centroid."""
    v = {i: [int(x * scale // 1) for x in e] for i, e in vectors}
    first = sorted(v, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [v[i] for i in first]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x: min((far(x, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        of = {i: nearest(x)[1] for i, x in v.items()}
        for j in range(len(centroids)):
            own = [v[i] for i in v if of[i] == j]
            if own:
                centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    return {i: (j, d, centroids[j]) for i, x in v.items() for d, j in [nearest(x)]}


def check(spark, rows, want, **options):
    found = centroid_clusters(spark.createDataFrame(rows, SCHEMA), **options).collect()
    assert sorted((r.vec_id, (r.cluster, r.distance, r.centroid)) for r in found) == sorted(want.items())
    inertia = {}
    for j, d, _ in want.values():
        inertia[j] = inertia.get(j, 0) + d
    assert all(r.cluster_inertia == inertia[r.cluster] and r.inertia == sum(inertia.values()) for r in found)


def test_matches_plain_k_means(spark):
    rnd = random.Random(5)
    middles = [[rnd.uniform(-1, 1) for _ in range(6)] for _ in range(7)]
    # Eighths are exact as floats, and give ties and repeated vectors.
    vectors = [(i, [round((m + rnd.gauss(0, 0.2)) * 8) / 8 for m in middles[i % 7]]) for i in range(400)]
    for k, rounds in ((5, 8), (1, 2), (3, 0)):
        check(spark, [(*v, "x") for v in vectors], brute(vectors, k, rounds, 16), k=k, rounds=rounds, dims=6, scale=16)


def test_odd_vectors(spark):
    good = [(1, [0.5, -0.5]), (2, [0.5, -0.5]), (3, [-1.25, 3.0])]
    nan, inf = float("nan"), float("inf")
    bad = [(4, None), (5, []), (6, [1.0]), (7, [1.0, None]), (8, [nan, 1.0]), (9, [1.0, -inf]), (10, [1.0, 2.0, 3.0]), (11, [1e30, 0.0])]
    check(spark, [(*v, None) for v in good + bad], brute(good, 8, 3, 10), k=8, rounds=3, dims=2, scale=10)
    assert centroid_clusters(spark.createDataFrame([(*v, None) for v in bad], SCHEMA), dims=2).collect() == []
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).collect() == []
