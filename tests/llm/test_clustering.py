"""Clusters, distances and centroids against the same rounds in plain Python. All vectors are made up."""

import hashlib
import random

import numpy as np
import pytest

from ledgerspark.llm import clustering, queries


def by_hand(vectors, clusters, rounds, seed):
    """(id, cluster, distance) of each vector and the final centroids."""
    first = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [v for _, v in first[:clusters]]

    def assign():
        out = []
        for i, v in vectors:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, apart.index(min(apart)), min(apart)))
        return out
    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (_, cluster, _) in zip(vectors, found) if cluster == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(1)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    out = [(i, [float(np.float32(m + rng.gauss(0, 0.3))) for m in rng.choice(middles)]) for i in range(150)]
    return out + [(i, out[0][1]) for i in range(200, 230)] + [out[3], (300, [0.0] * 64), (301, [-0.0004] * 64)]


SCHEMA = "vec_id long, embedding array<float>, cluster string, `VECTOR` int"
ODD = [(400, None), (401, [1.0] * 63), (402, [None] + [1.0] * 63), (403, [float("nan")] * 64),
       (404, [float("inf")] + [0.0] * 63), (405, []), (406, [1e30] * 64)]


def test_clusters_match_plain_python(spark, vectors, tmp_path):
    rows = [(i, v, "x", 1) for i, v in vectors + ODD]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.clustered_vectors(spark, str(tmp_path)).collect()
    want, centroids = by_hand([(i, [int(np.floor(1024 * x)) for x in v]) for i, v in vectors], 8, 10, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(want)
    assert len({r.cluster for r in got}) > 2
    for r in got:
        assert r.inertia == sum(d for *_, d in want)
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark, vectors):
    few = clustering.cluster_vectors(spark.createDataFrame([(i, v, "x", 1) for i, v in vectors[:3]], SCHEMA))
    assert sorted(r.cluster for r in few.collect()) == [0, 1, 2]
    assert clustering.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert clustering.cluster_vectors(spark.createDataFrame([(i, v, "x", 1) for i, v in ODD], SCHEMA)).count() == 0


def test_pivots_rule_out_no_nearest_centroid():
    rng = np.random.default_rng(2)
    vectors, centroids = rng.integers(-9, 9, (3000, 4)), rng.integers(-9, 9, (20, 4))
    centroids[7] = centroids[3]
    pivots = clustering.pick_pivots(vectors[:50], 5)
    assert len(np.unique(pivots, axis=0)) == 5
    cluster, distance = clustering.nearest(vectors, clustering.pivot_distances(vectors, pivots), centroids, pivots)
    apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
