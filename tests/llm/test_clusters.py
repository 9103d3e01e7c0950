"""Clustering by slices of dimensions, compared with whole vectors in numpy."""

import hashlib

import numpy as np
import pytest

from logsift.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, id string, block long"


def plain_clusters(rows, k, rounds):
    rows = sorted(rows, key=lambda row: (row[0] is None, hashlib.sha256(f"7:{row[0]}".encode()).hexdigest(), row[1]))
    vectors = np.array([vector for _, vector in rows], np.int64)
    centroids = vectors[:k].copy()
    for i in range(rounds + 1):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        for c in range(len(centroids)) if i < rounds else ():
            if (best == c).any():
                centroids[c] = vectors[best == c].sum(axis=0) // (best == c).sum()
    ids = [-1 if i is None else i for i, _ in rows]
    return sorted(zip(ids, best.tolist(), distances.min(axis=1).tolist())), centroids.tolist()


@pytest.mark.parametrize("width", [1, 2, 5, 32])
def test_clusters_equal_whole_vector_rounds(spark, width):
    random = np.random.default_rng(3)
    vectors = [random.normal(size=5).round(2).tolist() for _ in range(60)]
    rows = [(i, vector) for i, vector in enumerate(vectors + vectors[:4])] + [(5, vectors[5]), (None, vectors[7])]
    unusable = [(90, None), (91, [1.0] * 4), (92, [1.0] * 6), (93, [float("nan")] + [0.0] * 4), (94, [float("-inf")] + [0.0] * 4),
                (95, [None] + [0.0] * 4), (96, [])]
    table = spark.createDataFrame([(i, vector, "x", "y", 1) for i, vector in rows + unusable], SCHEMA)
    whole = [(i, np.floor(np.array(vector, np.float32).astype(float) * 256).astype(int).tolist()) for i, vector in rows]
    expected, centroids = plain_clusters(whole, 6, 3)
    got, found = clusters.cluster(table, dims=5, k=6, rounds=3, salt="7:", width=width)
    assert sorted((-1 if row.id is None else row.id, row.cluster, row.distance) for row in got.collect()) == expected
    assert found == centroids


def test_more_clusters_than_vectors_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], "", "", 0), (2, [0.25, 0.0], "", "", 0)], SCHEMA)
    got, centroids = clusters.cluster(table, dims=2, k=9, rounds=2)
    assert len(centroids) == 2 and [row.distance for row in got.collect()] == [0, 0]
    got, centroids = clusters.cluster(table.limit(0), dims=2, k=9, rounds=2)
    assert centroids == [] and got.collect() == []
