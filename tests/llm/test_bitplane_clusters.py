"""Clusters from bit planes against ordinary integer arithmetic."""

import hashlib
import math
import random

import numpy as np

from tastegrid.llm import bitplane_clusters as bitplane

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_kmeans(rows, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centroids


def by_id(row):
    return row[0] is None, row[0] or 0


def test_planes_give_exact_distances():
    rng = np.random.default_rng(3)
    for low, high in [(0, 1), (-1, 0), (-300, 200), (1 - bitplane.LARGEST, bitplane.LARGEST - 1)]:
        x, c = rng.integers(low, high + 1, (700, 64)), rng.integers(low, high + 1, (9, 64))
        planes = bitplane.pack_planes(x)
        assert (bitplane.unpack_planes(planes) == x).all()
        cluster, distance = bitplane.nearest_centroids(planes, bitplane.pack_planes(c))
        apart = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_equal_plain_arithmetic(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(64)]) for i in range(160)]
    rows += [(500 + i, rows[0][1]) for i in range(40)]  # a third of a kind
    rows += [(7, rows[7][1]), (None, rows[8][1]), (900, [1e-9] * 64), (901, [40000.0] * 64)]
    unusable = [(902, None), (903, []), (904, [0.5] * 63), (905, [0.5] * 65), (906, [None] + [0.5] * 63),
                (907, [math.nan] + [0.5] * 63), (908, [-math.inf] + [0.5] * 63)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + unusable], SCHEMA)
    expected, centroids = plain_kmeans(rows, 7, 3)
    for parts in (1, 5):
        assigned, found = bitplane.cluster_vectors(vectors.repartition(parts), k=7, rounds=3)
        got = bitplane.describe_clusters(assigned, found).collect()
        assert found == centroids
        assert sorted([(r.vec_id, r.cluster, r.distance) for r in got], key=by_id) == sorted(expected, key=by_id)
        assert {r.inertia for r in got} == {sum(d for _, _, d in expected)}
        for row in got:
            assert row.cluster_inertia == sum(d for _, c, d in expected if c == row.cluster)
            assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_fewer_vectors_than_clusters_and_none(spark):
    few = spark.createDataFrame([(1, [0.25] * 64, "x"), (2, [0.75] * 64, "x")], SCHEMA)
    assigned, centroids = bitplane.cluster_vectors(few, k=40)
    assert len(centroids) == 2 and {r.distance for r in assigned.collect()} == {0}
    assigned, centroids = bitplane.cluster_vectors(few.limit(0))
    assert centroids == [] and bitplane.describe_clusters(assigned, centroids).collect() == []
