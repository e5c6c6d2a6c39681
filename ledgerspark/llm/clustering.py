"""Clustering vectors around centroids, with few distances measured in full.

Each vector's distances to a few fixed pivots are measured once and stored. By the triangle
inequality a vector is at least as far from a centroid as their distances to any pivot differ, so
in every round most centroids are ruled out without looking at the vector. The others get an exact
distance in integers. Sums are exact too, so results don't depend on how the vectors are split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, stored

PIVOTS = 8
PIVOT_SAMPLE = 256  # vectors that pivots are picked from
SLACK = 1e-3  # more than the rounding errors of pivot distances, which are below 2 to the 32


def squared_distances(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - other
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector (rows) to every pivot (columns)."""
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1))


def pick_pivots(sample: np.ndarray, number: int) -> np.ndarray:
    """Vectors of ``sample`` that lie far apart: each has the greatest sum of distances to those before it."""
    chosen, total = [0], np.zeros(len(sample))
    while len(chosen) < min(number, len(sample)):
        total += np.sqrt(squared_distances(sample, sample[chosen[-1]]))
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return sample[chosen]


def nearest(vectors: np.ndarray, reach: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one of a tie, and the squared distance.

    ``reach`` holds the vectors' distances to ``pivots``.
    """
    least = np.zeros((len(vectors), len(centroids)))
    for own, theirs in zip(reach.T, pivot_distances(centroids, pivots).T):
        np.maximum(least, np.abs(own[:, None] - theirs), out=least)
    first = least.argmin(axis=1)
    best, cluster = squared_distances(vectors, centroids[first]), first.copy()
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, c] <= np.sqrt(best) + SLACK) & (first != c))
        found = squared_distances(vectors[rows], centroid)
        nearer = (found < best[rows]) | ((found == best[rows]) & (c < cluster[rows]))
        best[rows[nearer]], cluster[rows[nearer]] = found[nearer], c
    return cluster, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
                    dimensions: int = 64, scale: int = 1024, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every usable vector.

    Components count as floor(``scale`` * x). The first centroids are the vectors whose ids, after
    ``seed``, have the smallest hashes; each round moves them to the floor of their vectors' mean.
    ``distance`` is squared, and inertia sums it over the cluster and over all.

    Left out are vectors of another length, with a null, infinite or undefined component, or with
    one so large that squared distances would not fit 64 bits (2 to the 17 for the defaults).
    Repeated rows count as vectors of their own. Fewer vectors than clusters give fewer clusters,
    an empty table gives an empty result. ``PIVOT_SAMPLE`` vectors and each round's centroids are
    all that reaches Spark's driver.
    """
    limit = int((2 ** 63 / dimensions) ** 0.5 / 2)
    rows = pick(vectors, vec_id=id_col, vector=vector_col)
    kind = rows.schema["vec_id"].dataType.simpleString()
    usable = lambda x: F.coalesce((x * scale > -limit) & (x * scale < limit), F.lit(False))
    whole = (rows.withColumn("vector", F.col("vector").cast("array<double>"))
             .where((F.size("vector") == dimensions) & F.forall("vector", usable))
             .select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("vector")))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    sample = whole.orderBy(mark, "vector").select("vector").limit(max(PIVOT_SAMPLE, clusters)).collect()
    sample = np.array([r.vector for r in sample], np.int64).reshape(-1, dimensions)
    centroids, pivots = sample[:clusters], pick_pivots(sample, PIVOTS) if len(sample) else sample

    def measured(batches):
        for batch in batches:
            if batch.num_rows:
                reach = pivot_distances(_matrix(batch.column("vector"), dimensions), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(reach, pa.float64())],
                                                 names=["vec_id", "vector", "reach"])

    table = stored(whole.mapInArrow(measured, f"vec_id {kind}, vector array<int>, reach array<double>"))

    def assigned(batches, centroids):
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column("vector"), dimensions)
                yield batch, own, *nearest(own, _matrix(batch.column("reach"), len(pivots)), centroids, pivots)

    def summed(centroids):
        def task(batches):
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, own, cluster, _ in assigned(batches, centroids):
                for c in range(len(centroids)):
                    sums[c] += own[cluster == c].sum(axis=0)
                counts += np.bincount(cluster, minlength=len(centroids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(centroids))), pa.array(counts), _lists(sums, pa.int64())],
                names=["cluster", "size", "sums"])
        return task

    for _ in range(rounds if len(centroids) else 0):
        parts = table.mapInArrow(summed(centroids), "cluster long, size long, sums array<long>")
        totals = (parts.select("cluster", "size", F.posexplode("sums").alias("place", "value"))
                  .groupBy("cluster", "place").agg(F.sum("size").alias("size"),
                                                   F.sum(F.col("value").cast("decimal(38,0)")).alias("total")))
        centroids = centroids.copy()
        for r in totals.where("size > 0").collect():
            centroids[r.cluster, r.place] = int(r.total) // r.size

    def final(batches):
        for batch, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    found = stored(table.mapInArrow(final, f"vec_id {kind}, cluster int, distance long"))
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = found.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (found.join(F.broadcast(facts), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
