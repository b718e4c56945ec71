"""Exact k-means clustering of integer vectors, with most distances ruled out by a few cached ones.

Every vector's distances to some pivots are measured once. They place it as the
apex of a simplex over the pivots: a point of few coordinates, whose last one is
its height over the pivots' plane. The distance between two apexes is a lower
bound of the distance between their vectors, and the distance with one apex
mirrored below the plane an upper bound. A centroid whose lower bound exceeds
another's upper bound can't be the nearest; only the others are compared, in
exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from flowlens.llm.frames import stored

SIZE = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
PIVOTS = 8
# Components are kept below this, so that squared distances stay within 64 bits.
LIMIT = 2 ** 26


class Simplex:
    """Pivots among given vectors, and the apexes of other vectors over them."""

    def __init__(self, vectors: np.ndarray, pivots: int = PIVOTS):
        """Take the first vector and those far from the plane of the ones already taken."""
        self.first = vectors[0]
        rest = (vectors - self.first).astype(float)
        axes: list[np.ndarray] = []
        chosen: list[int] = []
        longest = np.sqrt((rest ** 2).sum(1).max())
        left = rest.copy()
        while len(chosen) < pivots - 1:
            height = np.sqrt((left ** 2).sum(1))
            far = int(height.argmax())
            # Pivots close to the plane of the others would make the apexes inexact.
            if height[far] <= 0.01 * longest:
                break
            chosen.append(far)
            axes.append(left[far] / height[far])
            left -= np.outer(left @ axes[-1], axes[-1])
        self.others = vectors[chosen]
        self.base = rest[chosen] @ np.array(axes).T if axes else np.zeros((0, 0))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its place in the pivots' plane and its height, from its distances to the pivots alone."""
        first = squared_distances(vectors, self.first).astype(float)
        if not len(self.others):
            return np.sqrt(first)[:, None]
        others = np.stack([squared_distances(vectors, p) for p in self.others], axis=1).astype(float)
        place = np.linalg.solve(self.base, ((first[:, None] - others + (self.base ** 2).sum(1)) / 2).T).T
        return np.column_stack([place, np.sqrt(np.maximum(first - (place ** 2).sum(1), 0))])


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances in 64-bit integers."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def possible_centroids(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest to which vector, judging by the apexes of both (vectors x centroids)."""
    flat = ((apexes[:, None, :-1] - centroids[None, :, :-1]) ** 2).sum(2)
    low = flat + (apexes[:, None, -1] - centroids[None, :, -1]) ** 2
    high = flat + (apexes[:, None, -1] + centroids[None, :, -1]) ** 2
    # Far more than the rounding errors of the apexes.
    slack = 1e-6 * ((apexes ** 2).sum(1) + (centroids ** 2).sum(1).max() + 1)
    return low <= (high.min(1) + slack)[:, None]


def nearest(vectors: np.ndarray, centroids: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equally near ones the first) and its squared distance."""
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = squared_distances(vectors[rows], centroid)
        closer = found < best[rows]
        best[rows[closer]], cluster[rows[closer]] = found[closer], number
    return cluster, best


def integer_vectors(vectors: Column, size: int = SIZE, scale: int = SCALE) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; NULL unless there are ``size`` finite ones below ``LIMIT``."""
    wide = F.transform(vectors, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vectors) == size) & F.forall(vectors, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False)))
    return F.when(usable, F.transform(wide, lambda x: x.cast("int")))


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    values = batch.column(batch.schema.get_field_index(column))
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width)


def _with_apexes(points: DataFrame, simplex: Simplex, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = simplex.apexes(_matrix(batch, "point", size).astype(np.int64))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, found.ravel())],
                                             [*batch.schema.names, "apex"])

    return points.mapInArrow(run, StructType([*points.schema.fields, StructField("apex", ArrayType(DoubleType()))]))


def _assigned(batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray):
    """Batches of ``point`` and ``apex`` with their vectors, nearest centroids and squared distances."""
    over = simplex.apexes(centroids)
    for batch in batches:
        vectors = _matrix(batch, "point", centroids.shape[1]).astype(np.int64)
        possible = possible_centroids(_matrix(batch, "apex", over.shape[1]), over)
        yield batch, vectors, *nearest(vectors, centroids, possible)


def _moved(points: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the floored means of their vectors; those without vectors stay."""
    count, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, 1 + size), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, simplex, centroids):
            for number in np.unique(cluster):
                mine = cluster == number
                sums[number] += np.append(mine.sum(), vectors[mine].sum(0))
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "part"])

    parts = points.select("point", "apex").mapInArrow(run, "place long, part long")
    sums = np.zeros(count * (1 + size), object)
    for row in parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.place] = int(row.total)
    sums = sums.reshape(count, 1 + size)
    full = sums[:, 0] > 0
    out = centroids.copy()
    out[full] = (sums[full, 1:] // sums[full, :1]).astype(np.int64)
    return out


def clustered(vectors: DataFrame, column: str = "embedding", name: str = "vec_id", clusters: int = CLUSTERS,
              rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = 1, pivots: int = PIVOTS) -> DataFrame:
    """Cluster the vectors in ``column``; one row per usable vector.

    A vector is usable if it has ``size`` components, all finite and smaller
    than ``LIMIT / scale``; others are left out. Components become whole
    numbers (``floor(scale * x)``), with which all else is exact. The first
    centroids are the vectors whose ``seed:name`` has the smallest SHA-256;
    vectors without a name come last, and of equal names the smaller vector
    first. Each round assigns every vector to the nearest centroid (of equally
    near ones the first) and moves each centroid to the floored mean of its
    vectors. Repeated rows count as often as they occur. Only the first
    centroids and sums per cluster reach the driver.

    Returns the name as ``vec_id``, ``cluster``, ``distance`` (squared, after
    the last round), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all, NULL beyond 64 bits) and ``centroid_sha256`` (of
    the final centroid's components in decimal, joined by commas).
    """
    spark = vectors.sparkSession
    points = vectors.select(F.col(name).alias("vec_id"), integer_vectors(F.col(column), size, scale).alias("point"))
    points = points.where("point is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    result = StructType([points.schema["vec_id"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not first:
        return spark.createDataFrame([], StructType([
            *result.fields, StructField("cluster_inertia", LongType()), StructField("inertia", LongType()),
            StructField("centroid_sha256", StringType())]))
    centroids = np.array([r.point for r in first], np.int64)
    simplex = Simplex(centroids, pivots)
    points = stored(_with_apexes(points, simplex, size), "apexes")
    for _ in range(rounds):
        centroids = _moved(points, simplex, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, simplex, centroids):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)], result.names)

    found = stored(points.mapInArrow(assign, result), "clusters")
    sums = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    known = [(i, own if own < 2 ** 63 else None, total if (total := sum(sums.values())) < 2 ** 63 else None,
              hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest()) for i, own in sums.items()]
    about = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(*result.names, "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable embedding, its cluster, its distance from the centroid and the cluster's figures."""
    return clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
