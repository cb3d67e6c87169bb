"""Exact centroid clustering (k-means) of embeddings by lookup tables of squared differences.

Components are cut to integers, so every distance and mean is exact and a rerun gives the same
clusters however the rows are dealt. In each round a task tabulates, for every dimension, the
squared difference between each integer value that occurs there and each centroid. Distances are
then sums of table entries, and nothing is multiplied for single vectors. Tasks hand on only the
sum and number of each cluster's vectors.

Vectors count when they have the expected number of components and all are finite numbers below
``LARGEST`` in size, so that squared distances fit a long; others are left out. Rows with equal
vectors count each. With fewer vectors than clusters each vector starts a cluster. Without
vectors the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import written
from freightlens.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
LARGEST = 2**17


def scaled_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector`` of the rows that count, with each component x as the integer floor(scale * x)."""
    sized = F.when(F.size(vector_column) == dimensions, F.col(vector_column).cast("array<double>"))
    sound = F.forall(sized, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return vectors.where(sound).select(
        F.col(id_column).alias("id"), F.transform(sized, lambda x: F.floor(x * scale)).alias("vector")
    )


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in the order of their hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("vector").orderBy(order, "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of equal ones the first) and the squared distance to it."""
    distances = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for dimension in range(vectors.shape[1]):
        values, places = np.unique(vectors[:, dimension], return_inverse=True)
        table = (values[:, None] - centroids[None, :, dimension]) ** 2
        distances += table[places]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays.

    The driver receives one exact sum for each cluster and dimension.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            block = _matrix(batch)
            cluster, _ = nearest(block, centroids)
            found = np.unique(cluster)
            totals = [block[cluster == c].sum(axis=0) for c in found]
            counts = [int((cluster == c).sum()) for c in found]
            yield pa.RecordBatch.from_pydict(
                {"cluster": pa.array(found, pa.int64()), "n": pa.array(counts, pa.int64()), "totals": totals}
            )

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, n long, totals array<long>")
    rows = (
        parts.select("cluster", "n", F.posexplode("totals").alias("dimension", "total"))
        .groupBy("cluster", "dimension")
        .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        .collect()
    )
    moved = centroids.copy()
    for row in rows:
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, nearest ``cluster`` and squared ``distance`` of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            cluster, distance = nearest(_matrix(batch), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                ["id", "cluster", "distance"],
            )

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``id``, ``cluster`` and ``distance``, and the final centroids."""
    scaled = written(scaled_vectors(vectors, id_column, vector_column, dimensions, scale), "scaled-vectors")
    centroids = first_centroids(scaled, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(scaled, centroids)
    return assigned(scaled, centroids), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters, with how tight each cluster and the whole clustering is."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = written(found, "clusters")
    hashes = [
        (number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
    ]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    about = inertia.join(spark.createDataFrame(hashes, "cluster int, centroid_sha256 string"), "cluster").join(F.broadcast(whole))
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
