"""K-means over whole-number vectors, with distances ruled out by Ptolemy's inequality.

For any pivots p and q, a vector x and a centroid c lie at least
|d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q) apart. The distances of all vectors
to a few pivots are computed once and stored with the vectors; in every round
those of the centroids are cheap. Only centroids whose bound does not exceed the
best distance found are then compared exactly. Bounds are rounded down by more
than floating-point arithmetic can be off, and all else is integer arithmetic, so
the result is that of a plain search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table, stored
from panelcast.llm.vectors import matrix, usable, whole

# Far above the relative error of the few operations behind a bound.
SLACK = 1e-12


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer vectors to one point."""
    gaps = vectors - point
    return np.einsum("ij,ij->i", gaps, gaps)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(float))


def lower_bounds(near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Safe lower bounds of the squared distances between vectors and centroids.

    ``near`` holds the distances of the vectors to the pivots. Neighbouring pivots form the pairs.
    """
    far, between = pivot_distances(centroids, pivots), pivot_distances(pivots, pivots)
    bounds = np.zeros((len(near), len(centroids)))
    for p in range(len(pivots)):
        q = (p + 1) % len(pivots)
        if between[p, q] > 0:
            a, b = near[:, [p]] * far[:, q], near[:, [q]] * far[:, p]
            np.maximum(bounds, (np.abs(a - b) - SLACK * (a + b)) / between[p, q], out=bounds)
    return np.floor(bounds * bounds * (1 - SLACK))


def nearest(vectors: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray):
    """Number and squared distance of the nearest centroid of every vector (ties: the smaller number)."""
    bounds = lower_bounds(near, centroids, pivots)
    first = bounds.argmin(axis=1)
    cluster, distance = first.copy(), squared_distances(vectors, centroids[first])
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bounds[:, number] <= distance) & (first != number))
        found = squared_distances(vectors[open_rows], centroid)
        closer = (found < distance[open_rows]) | ((found == distance[open_rows]) & (number < cluster[open_rows]))
        cluster[open_rows[closer]], distance[open_rows[closer]] = number, found[closer]
    return cluster, distance


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pivot_distances(matrix(batch.column("v")), pivots)
            lists = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * len(pivots), near.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "v", "near"])

    return vectors.mapInArrow(measure, "vec_id long, v array<int>, near array<double>")


def _assign(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near").flatten().to_numpy().reshape(-1, len(pivots))
            cluster, distance = nearest(matrix(batch.column("v")), near, centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return table.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: every task adds up its vectors, and Spark adds up the tasks."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors, near = matrix(batch.column("v")), batch.column("near").flatten().to_numpy().reshape(-1, len(pivots))
            cluster, _ = nearest(vectors, near, centroids, pivots)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            if len(present):
                totals[present] += np.add.reduceat(vectors[order], starts)
                counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used]),
                                          pa.array(totals[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = table.select("v", "near").mapInArrow(add_up, "cluster int, n long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("total")[d]) for d in range(centroids.shape[1])])
    moved = centroids.copy()
    for cluster, n, *total in sums.collect():  # one row per centroid
        moved[cluster] = [t // n for t in total]
    return moved


def cluster_vectors(vectors: DataFrame, centroids: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Nearest centroid of every vector after ``rounds`` rounds of k-means.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Rows
    take part if the vector has ``dims`` components, none missing or non-finite.
    Components become floor(scale * x). The first centroids are the vectors whose
    ids have the smallest seeded hashes (ties: the smaller vector; missing ids come
    last), fewer if there are fewer rows. Repeated rows count as often as they
    occur. A centroid without vectors stays where it is.

    One row per vector: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all), centroid_sha256.
    """
    spark = vectors.sparkSession
    kept = vectors.filter(usable("embedding") & (F.size("embedding") == dims)).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole("embedding", scale).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = kept.orderBy(order.asc_nulls_last(), "v").limit(centroids).collect()
    if not start:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    points = pivots = np.array([row["v"] for row in start], np.int64)
    table = stored(_with_pivots(kept, pivots), "cluster-vectors")
    for _ in range(rounds):
        points = _moved(table, points, pivots)
    assigned = stored(_assign(table, points, pivots), "cluster-assigned")
    sums = {row["cluster"]: row["total"] for row in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(cluster, total, sum(sums.values()), hashlib.sha256(",".join(map(str, points[cluster])).encode()).hexdigest())
            for cluster, total in sums.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all stored embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
