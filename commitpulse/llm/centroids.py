"""Centroid clustering of integer vectors with squared distances looked up in tables.

Components are scaled and floored to integers. Few different integers occur in a dimension, so for
each batch of vectors the squared differences are worked out once for every dimension, occurring
value and centroid; a distance is then a sum of table entries. Distances, sums and centroids are
exact integers. Only the centroids and their sums (clusters x dimensions numbers) pass the driver.

Vectors of another length, or with a null or non-finite component, are left out. Repeated rows count
each. With fewer vectors than clusters there are fewer clusters; without vectors the result is
empty. Components are held to +-10^18 and distances to the largest long."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.llm.tables import materialise, read

_LARGEST = 2**63 - 1
# Components up to this size keep sums of squares within 64 bits for 64 dimensions.
_SMALL = 2**27


def integer_rows(column: pa.Array, dimensions: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and floor(scale * component) of each."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False))
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    with np.errstate(over="ignore"):
        scaled = np.floor(scale * values[finite])
    return rows[finite], np.clip(scaled, -1e18, 1e18).astype(np.int64)


def _occurring(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The integer values of a column, and each row's place among them."""
    low, high = column.min(), column.max()
    if high - low < 4096:
        return np.arange(low, high + 1), column - low
    return np.unique(column, return_inverse=True)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid, summed from one table per dimension."""
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= _SMALL and vectors.shape[1] <= 64
    number = np.int64 if small else object
    total = np.zeros((len(vectors), len(centroids)), dtype=number)
    for d in range(vectors.shape[1] if len(vectors) else 0):
        values, place = _occurring(vectors[:, d])
        table = (values.astype(number)[:, None] - centroids[:, d].astype(number)) ** 2
        total += table[place]
    return total


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _cluster_sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums and sizes of the clusters within one task, as (cluster, dimension, total, members)."""
    def run(batches):
        k, dimensions = centroids.shape
        total, members = np.zeros((k, dimensions), dtype=object), np.zeros(k, dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), dimensions)
            nearest = squared_distances(vectors, centroids).argmin(axis=1)
            number = np.int64 if np.abs(vectors).max(initial=0) <= _SMALL else object
            for c in np.unique(nearest):
                total[c] += vectors[nearest == c].astype(number).sum(axis=0)
            members += np.bincount(nearest, minlength=k)
        filled = np.flatnonzero(members)
        yield pa.record_batch({
            "cluster": pa.array(np.repeat(filled, dimensions), pa.int32()),
            "dimension": pa.array(np.tile(np.arange(dimensions), len(filled)), pa.int32()),
            "total": pa.array([Decimal(int(x)) for x in total[filled].ravel()], pa.decimal128(38, 0)),
            "members": pa.array(np.repeat(members[filled], dimensions), pa.int64())})
    return run


def _nearest(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            distance = squared_distances(_matrix(batch.column("vector"), centroids.shape[1]), centroids)
            nearest = distance.argmin(axis=1)
            least = np.minimum(distance[np.arange(len(nearest)), nearest], _LARGEST).astype(np.int64)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": pa.array(nearest, pa.int32()),
                                   "distance": pa.array(least)})
    return run


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of its vectors; one without vectors stays."""
    parts = vectors.mapInArrow(_cluster_sums(centroids), "cluster int, dimension int, total decimal(38,0), members long")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        moved[row.cluster, row.dimension] = int(row.total) // row.members
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    scale: float = 64.0, seed: int = 1) -> DataFrame:
    """Cluster the rows of ``vectors`` (vec_id, embedding).

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256. After
    ``rounds`` moves every vector goes to its nearest centroid, the smaller number among equals.
    Columns: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256."""
    spark = vectors.sparkSession

    def to_integers(batches):
        for batch in batches:
            rows, values = integer_rows(batch.column("embedding"), dimensions, scale)
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * dimensions)
            yield pa.record_batch({"vec_id": batch.column("vec_id").take(pa.array(rows)),
                                   "vector": pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))})

    kept = materialise(vectors.select(F.col("vec_id").cast("long"), "embedding")
                       .mapInArrow(to_integers, "vec_id long, vector array<long>"), "integer-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([row.vector for row in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(kept, centroids)
    placed = materialise(kept.mapInArrow(_nearest(centroids), "vec_id long, cluster int, distance long"), "placed-vectors")
    spread = {row.cluster: int(row.total) for row in
              placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    summary = [(c, min(total, _LARGEST), min(sum(spread.values()), _LARGEST),
                hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
               for c, total in spread.items()]
    table = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return placed.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                             "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    return cluster_vectors(read(spark, base_dir, "embeddings"))
