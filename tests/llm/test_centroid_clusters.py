"""Clusters with bounds, against plain rounds over all distances."""

import hashlib
import math

import numpy as np

from procurelens.llm import centroid_clusters as C

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string, x string"


def plain(ids, x, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:clusters]
    centroids = x[order]
    for _ in range(rounds):
        nearest = np.square(x[:, None] - centroids).sum(2).argmin(1)
        centroids = np.array([x[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)])
    distances = np.square(x[:, None] - centroids).sum(2)
    return list(zip(ids, distances.argmin(1).tolist(), distances.min(1).tolist())), centroids


def test_equals_plain_rounds(spark):
    draw = np.random.default_rng(1)
    # Few different values give many ties; groups give bounds that settle most vectors.
    for size, spread, rounds in ((2, 0.02, 6), (5, 1.0, 9)):
        centres = draw.normal(0, 1, (7, size))
        values = (centres[draw.integers(0, 7, 400)] + spread * draw.normal(0, 1, (400, size))).astype(np.float32)
        rows = [(i, v.tolist(), None, None, None) for i, v in enumerate(values)]
        found = C.clustered(spark.createDataFrame(rows, SCHEMA).repartition(5), size=size, clusters=9, rounds=rounds)
        expected, centroids = plain(range(400), np.floor(values.astype(float) * 64).astype(np.int64), 9, rounds)
        assert sorted(map(tuple, found.rows.collect())) == expected
        assert found.centroids.tolist() == centroids.tolist()


def test_odd_rows(spark):
    rows = [(1, [0.5, -0.01]), (1, [0.5, -0.01]), (None, [0.25, 3.0]), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]),
            (6, [math.nan, 1.0]), (7, [math.inf, 1.0]), (8, [3e38, 1.0]), (9, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame([(*r, "own", "own", "own") for r in rows], SCHEMA)
    found = C.clustered(vectors, size=2).rows.collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (1, 0)]
    assert C.clustered(vectors.limit(0), size=2).rows.count() == 0


def test_vector_query_sums_distances(spark, odd_dir):
    found = C.vector_clusters(spark, odd_dir).toPandas()
    assert list(found.columns) == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert set(found.inertia) == {found.distance.sum()}
    assert (found.groupby("cluster").distance.sum() == found.groupby("cluster").cluster_inertia.first()).all()
    assert found.centroid_sha256.str.fullmatch("[0-9a-f]{64}").all()
