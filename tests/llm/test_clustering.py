import hashlib
import math

import numpy as np

from nestframe.llm.clustering import cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _expected(rows, clusters, rounds, dims):
    """The same rounds with whole Python numbers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v and len(v) == dims and None not in v and all(map(math.isfinite, v)) and max(map(abs, v)) < 1e4]
    centers = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    place = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centers))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(place(v)[1], []).append(v)
        centers = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else c for k, c in enumerate(centers)]
    found = [(i, *place(v)) for i, v in kept]
    inertia = {k: sum(d for _, d, c in found if c == k) for k in range(len(centers))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, d, k in found)


def test_clusters_match_exact_rounds(spark):
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((6, 8))
    vectors = [(centers[rng.integers(6)] + rng.standard_normal(8) * 0.3).astype(np.float32).tolist() for _ in range(300)]
    vectors += vectors[:40] * 3  # repeated vectors: some start as equal centroids, which leaves one of them empty
    vectors += [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [1e30] * 8, [0.0] * 8]
    rows = [(i, v, "k") for i, v in enumerate(vectors)]
    rows += [rows[0], (0, vectors[1], "k")]  # repeated rows, and an id with two vectors
    for clusters in (12, 1000):
        got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=clusters, rounds=3, dims=8)
        assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
        assert sorted(map(tuple, got.collect())) == _expected(rows, clusters, 3, 8)


def test_ties_go_to_the_smaller_number():
    cluster, distance = nearest(np.array([[0, 0], [3, 0]]), np.array([[2, 0], [-2, 0], [4, 0]]))
    assert (cluster.tolist(), distance.tolist()) == ([0, 0], [4, 1])


def test_empty_table(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, None, "k")], SCHEMA)).count() == 0
