"""Clusters of vectors around centroids, each vector's nearest one found by Orchard's search."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.session import stored

CLUSTERS = 40
DIMENSIONS = 64
ROUNDS = 5
SCALE = 256
SEED = 2
# Whole components stay below this size, so that squared distances fit in 64 bits.
LARGEST = 1 << 27


def _squared(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


class OrchardSearch:
    """Finds the nearest of a few centroids without comparing with all of them.

    Each centroid has the list of the others, nearest first.  A search walks the list of the
    best centroid so far and moves to a closer one's list when it meets one.  A centroid over
    twice as far from the best as the vector can't be closer, nor can any after it.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.stack([_squared(centroids - c) for c in centroids])
        self.order = np.argsort(apart, axis=1, kind="stable")
        # A quarter of the squared distance, rounded up, exceeds the vector's squared distance
        # just when the distance exceeds twice the vector's.  The last column ends each list.
        quarter = -(-np.take_along_axis(apart, self.order, axis=1) // 4)
        self.quarter = np.pad(quarter, ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max)
        self.order = np.pad(self.order, ((0, 0), (0, 1)))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smaller number on ties, and its squared distance."""
        count = len(vectors)
        best = np.zeros(count, dtype=np.int64)
        distance = _squared(vectors - self.centroids[0])
        visited = np.zeros((count, len(self.centroids)), dtype=bool)
        visited[:, 0] = True
        place = np.zeros(count, dtype=np.int64)
        walking = np.arange(count)
        while len(walking):
            here, at = best[walking], place[walking]
            ahead = self.quarter[here, at] <= distance[walking]
            walking, other = walking[ahead], self.order[here[ahead], at[ahead]]
            place[walking] += 1
            new = ~visited[walking, other]
            rows, other = walking[new], other[new]
            visited[rows, other] = True
            found = _squared(vectors[rows] - self.centroids[other])
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], found[closer], 0
        return best, distance


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str,
                  dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``id`` and ``components``, scaled and rounded down, of each vector that can be used.

    Left out are null vectors, those of another length, and those with a component that is
    null, not finite, or 2**27 or more after scaling.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            with np.errstate(invalid="ignore", over="ignore"):
                values = np.floor(values.reshape(-1, dimensions) * scale)
                usable = (np.abs(values) < LARGEST).all(axis=1)
            whole = values[usable].astype(np.int32)
            offsets = np.arange(len(whole) + 1, dtype=np.int32) * dimensions
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.ListArray.from_arrays(offsets, whole.ravel())],
                names=["id", "components"])

    rows = vectors.where(F.size(vector_column) == dimensions).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(convert, f"id {id_type}, components array<int>")


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("components").flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def moved_centroids(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; empty ones stay.

    Each task adds up its own vectors, so a few numbers per task and centroid are shuffled.
    """
    search = whole.sparkSession.sparkContext.broadcast(OrchardSearch(centroids))
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions + 1), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch, dimensions)
            nearest, _ = search.value.nearest(vectors)
            order = np.argsort(nearest, kind="stable")
            found, starts = np.unique(nearest[order], return_index=True)
            if len(found):
                counted = np.pad(vectors[order], ((0, 0), (0, 1)), constant_values=1)
                sums[found] += np.add.reduceat(counted, starts)
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": sums[cluster, place]})

    totals = np.zeros((clusters, dimensions + 1), dtype=np.int64)
    for row in whole.mapInArrow(add_up, "cluster long, place long, total long").groupBy(
            "cluster", "place").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster, row.place] = row.total
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    clusters: int = CLUSTERS, dimensions: int = DIMENSIONS, rounds: int = ROUNDS,
                    scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's id with ``cluster`` and squared ``distance``, and the centroids.

    Components are whole numbers, ``scale`` times the given ones, so that sums don't depend on
    the order of rows.  The first centroids are the vectors with the smallest hashes of seed and
    id, ties by the vector; with fewer vectors than ``clusters`` there are fewer centroids.

    Vectors that ``whole_vectors`` leaves out get no row.  A null id is hashed as an empty one.
    Repeated rows stay and each count.  Other columns are ignored; an empty table gives an empty
    result.
    """
    whole = stored(whole_vectors(vectors, id_column, vector_column, dimensions, scale), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(drawn, "components").limit(clusters).select("components").collect()
    centroids = np.array([row.components for row in first], dtype=np.int64).reshape(-1, dimensions)
    id_type = whole.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column), centroids
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    search = whole.sparkSession.sparkContext.broadcast(OrchardSearch(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = search.value.nearest(_matrix(batch, dimensions))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                names=["id", "cluster", "distance"])

    return stored(whole.mapInArrow(assign, schema), "vector-clusters").withColumnRenamed("id", id_column), centroids


def embedding_clusters(spark, root: str) -> DataFrame:
    """40 clusters of ``embeddings``, with each cluster's and the total squared distance."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    sums = {row.cluster: row.total for row in
            found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = pd.DataFrame({
        "cluster": range(len(centroids)),
        "cluster_inertia": [sums.get(i, 0) for i in range(len(centroids))],
        "inertia": sum(sums.values()),
        "centroid_sha256": [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]})
    table = spark.createDataFrame(
        clusters.itertuples(index=False, name=None) if len(clusters) else [],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
