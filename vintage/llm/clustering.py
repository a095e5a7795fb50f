"""K-means over integer vectors, exact, with distance bounds from pivots.

A few pivots are fixed at the start, and every vector's distances to them are
worked out once and kept. By Ptolemy's inequality, for a vector x, a centroid c
and two pivots p and s,

    d(x, c) * d(p, s)  >=  | d(x, p) * d(c, s) - d(x, s) * d(c, p) |

so each pair of pivots gives a lower bound for the distance of every vector to
every centroid, whatever the number of dimensions (Hetland et al., 2013). Bounds
are rounded down by more than floating point can err, and only the centroids
that they leave in question are compared exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm.texts import read_table
from vintage.llm.vector_search import quantized

PIVOTS = 4
LARGEST = 1 << 27       # size of a component up to which squared distances fit 64 bits (64 components)
_SLACK = 1e-13          # relative; each bound takes about ten operations that err by up to 1.2e-16


def squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of rows to rows (or of all to one), in 64-bit integers."""
    apart = vectors - others
    return np.einsum("...i,...i->...", apart, apart)


class Pivots:
    """Fixed points, and what distances to them say about distances between others."""

    def __init__(self, points: np.ndarray):
        self.points = points
        gaps = self.distances(points)
        self.pairs = [(i, j, gaps[i, j]) for i in range(len(points)) for j in range(i) if gaps[i, j] > 0]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of every vector to every pivot."""
        return np.sqrt(np.stack([squared(vectors, p) for p in self.points], axis=1).astype(np.float64))

    def bounds(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """At most the squared distance of every vector to every centroid, given both sides' pivot distances."""
        found = np.zeros((len(near), len(far)))
        for i, j, gap in self.pairs:
            one, other = near[:, i, None] * far[:, j], near[:, j, None] * far[:, i]
            np.maximum(found, (np.abs(one - other) - _SLACK * (one + other)) / gap, out=found)
        return found ** 2 * (1 - _SLACK)


def nearest(vectors: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, ties to the smaller number.

    Also returns how many distances were worked out exactly.
    """
    bounds = pivots.bounds(near, pivots.distances(centroids))
    cluster = bounds.argmin(axis=1)
    best = squared(vectors, centroids[cluster])
    exact = len(vectors)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, c] <= best) & (cluster != c))
        found = squared(vectors[rows], centroid)
        exact += len(rows)
        closer = (found < best[rows]) | ((found == best[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], best[rows[closer]] = c, found[closer]
    return cluster, best, exact


def _matrix(column: pa.Array, rows: int, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(rows, -1)


def cluster_vectors(vectors: DataFrame, n_clusters: int = 8, rounds: int = 10, seed: str = "3", n_pivots: int = PIVOTS) -> DataFrame:
    """Assign every vector to one of ``n_clusters`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` has ``id`` and ``weights``, whole numbers, the same count in
    every row. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``, in that order. A round assigns every vector to the nearest
    centroid and then moves each centroid to its vectors' mean, rounded down;
    one without vectors stays. Returns ``id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid_sha256`` (of the final centroid's
    components in decimal, joined by commas).

    Repeated rows each count and get their own row. With fewer vectors than
    clusters there are as many centroids as vectors, and an empty table gives an
    empty one. Rows with a null id or null weights are left out. Components
    beyond ``LARGEST`` raise an error. Each round reads the stored vectors once
    and sends a few sums per task on.
    """
    rows = vectors.select("id", F.col("weights").cast("array<long>").alias("weights")).dropna()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order, "weights").limit(n_clusters).collect()
    out = "id long, cluster int, distance long"
    if not first:
        return rows.sparkSession.createDataFrame([], f"{out}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["weights"] for r in first], np.int64)
    pivots = Pivots(np.unique(centroids, axis=0)[:n_pivots])

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column(1), batch.num_rows, np.int64)
                if np.abs(points).max(initial=0) > LARGEST:
                    raise ValueError(f"components beyond {LARGEST} have no exact distances")
                near = pivots.distances(points)
                lists = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1], near.reshape(-1))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "weights", "near"])

    stored = rows.mapInArrow(with_pivots, "id long, weights array<long>, near array<double>").checkpoint()

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            if batch.num_rows:
                points, near = (_matrix(batch.column(i), batch.num_rows, t) for i, t in ((1, np.int64), (2, np.float64)))
                yield batch.column(0), points, *nearest(points, near, centroids, pivots)[:2]

    def totals(centroids: np.ndarray) -> np.ndarray:
        """Per centroid: the sum of its vectors' components, their number, and their distances summed."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
            for _, points, cluster, distance in assigned(batches, centroids):
                np.add.at(sums, cluster, np.column_stack([points, np.ones_like(distance), distance]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.reshape(-1))], ["place", "total"])

        found = stored.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        sums = {r["place"]: int(r["total"]) for r in found.collect()}
        width = centroids.shape[1] + 2
        return np.array([sums[i] for i in range(len(centroids) * width)], object).reshape(-1, width)

    for _ in range(rounds):
        sums = totals(centroids)
        centroids = np.array([[s // row[-2] for s in row[:-2]] if row[-2] else old.tolist()
                              for row, old in zip(sums, centroids)], np.int64)
    inertia = [int(row[-1]) for row in totals(centroids)]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    about = [(c, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
             for c, centroid in enumerate(centroids)]
    about = rows.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return stored.mapInArrow(answer, out).join(F.broadcast(about), "cluster").select(       # one row per centroid
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str, dimensions: int = 64) -> DataFrame:
    """All embeddings of ``dimensions`` usable components in eight clusters."""
    vectors = read_table(spark, data_dir, "embeddings").where(F.size("embedding") == dimensions)
    return cluster_vectors(quantized(vectors, scale=1024)).withColumnRenamed("id", "vec_id")
