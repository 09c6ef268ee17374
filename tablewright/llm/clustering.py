"""Clustering of vectors around centroids, exact in whole numbers.

The nearest centroid is found by equal-average equal-variance search.  The
centroids are scanned outward from the one whose component mean is nearest to
the vector's.  The difference of the means alone, and that of the means and the
deviations together, bound the distance from below, so most centroids are ruled
out without comparing their components; the others are compared exactly.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.texts import read_table
from tablewright.llm.vectors import whole_numbers
from tablewright.sources.warehouse import checkpoint_root

#: Bounds are lowered by this share, so that rounding never rules out a centroid.
ROUNDING = 1e-9


def mean_and_deviation(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component mean and deviation of each vector, scaled so that their differences bound distances."""
    size, exact = values.shape[1], values.astype(np.float64)
    mean = exact.mean(axis=1)
    return mean * np.sqrt(size), np.sqrt(((exact - mean[:, None]) ** 2).sum(axis=1))


def nearest_centroids(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equally near ones) and the squared distance to it."""
    mean, deviation = mean_and_deviation(values)
    centre, spread = mean_and_deviation(centroids)
    away = np.abs(mean[:, None] - centre)
    outward = np.argsort(away, axis=1, kind="stable")
    nearest, distance = np.full(len(values), len(centroids)), np.full(len(values), np.iinfo(np.int64).max)
    searching = np.arange(len(values))
    for step in range(len(centroids)):
        tried = outward[searching, step]
        # Centroids further out differ even more in their mean, so the search ends here for these vectors.
        open_ = away[searching, tried] ** 2 * (1 - ROUNDING) <= distance[searching]
        searching, tried = searching[open_], tried[open_]
        bound = away[searching, tried] ** 2 + (deviation[searching] - spread[tried]) ** 2
        close = bound * (1 - ROUNDING) <= distance[searching]
        rows, tried = searching[close], tried[close]
        exact = ((values[rows] - centroids[tried]) ** 2).sum(axis=1)
        better = (exact < distance[rows]) | (exact == distance[rows]) & (tried < nearest[rows])
        nearest[rows[better]], distance[rows[better]] = tried[better], exact[better]
    return nearest, distance


def whole_vectors(vectors: DataFrame, dims: int, scale: int, key: str, vector: str) -> DataFrame:
    """(key, values) of the usable vectors, stored in the shared folder, since each round reads them."""
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(F.size("vector") == dims)

    def scaled(batches):
        for batch in batches:
            usable, values = whole_numbers(batch.column("vector"), scale)
            offsets = pa.array(np.arange(len(values) + 1) * dims, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("key").filter(pa.array(usable)), lists], ["key", "values"])

    path = f"{checkpoint_root(vectors.sparkSession)}/vectors-{uuid.uuid4().hex}"
    rows.mapInArrow(scaled, f"key {rows.schema['key'].dataType.simpleString()}, values array<long>").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("values").flatten().to_numpy().reshape(-1, dims)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, total distance and component sums of each cluster that is not empty."""

    def sums(batches):
        count, inertia = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64)
        totals = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            values = _matrix(batch, centroids.shape[1])
            nearest, distance = nearest_centroids(values, centroids)
            count += np.bincount(nearest, minlength=len(count))
            np.add.at(inertia, nearest, distance)
            np.add.at(totals, nearest, values)
        place = np.arange(centroids.shape[1] + 2)
        table = np.column_stack([count, inertia, totals])[count > 0]
        columns = [np.repeat(np.flatnonzero(count), len(place)), np.tile(place, len(table)), table.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "place", "total"])

    total = F.sum(F.col("total").cast("decimal(38,0)"))
    rows = vectors.mapInArrow(sums, "cluster long, place long, total long").groupBy("cluster", "place").agg(total).collect()
    found: dict[int, dict[int, int]] = {}
    for cluster, place, value in rows:
        found.setdefault(cluster, {})[place] = int(value)
    return {cluster: (of[0], of[1], [of[n + 2] for n in range(centroids.shape[1])]) for cluster, of in found.items()}


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose keys, hashed with the seed, come first."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)
    return np.array([row["values"] for row in vectors.orderBy(order, "values").limit(k).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids, moved ``rounds`` times to the middle of their vectors.

    Components count as floor(scale * x).  Returns ``key``, cluster, distance
    (squared), cluster_inertia and inertia (distance summed over the cluster and
    over all) and centroid, its components.  Vectors that are null, have another
    number of components than ``dims``, or hold a null or non-finite one take no
    part.  Repeated rows and null keys count like any other; with fewer than
    ``k`` vectors each is a centroid, and without any there are no rows.
    Squared distances must fit 64 bits.
    """
    values = whole_vectors(vectors, dims, scale, key, vector)
    centroids = first_centroids(values, k, seed).reshape(-1, dims)
    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, (count, _, totals) in cluster_sums(values, centroids).items():
            moved[cluster] = [total // count for total in totals]
        if (moved == centroids).all():
            break
        centroids = moved
    inertia = {cluster: distance for cluster, (_, distance, _) in cluster_sums(values, centroids).items()}

    def assign(batches):
        for batch in batches:
            nearest, distance = nearest_centroids(_matrix(batch, dims), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())], ["key", "cluster", "distance"])

    assigned = values.mapInArrow(assign, f"key {values.schema['key'].dataType.simpleString()}, cluster int, distance long")
    own = [(cluster, total, sum(inertia.values()), centroids[cluster].tolist()) for cluster, total in inertia.items()]
    totals = vectors.sparkSession.createDataFrame(own, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(totals), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def run_vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of all embeddings, with a digest of each centroid."""
    clusters = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clusters.withColumn("centroid_sha256", F.sha2(components.cast("binary"), 256)).drop("centroid")
