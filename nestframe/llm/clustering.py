"""Cluster vectors around centroids, with distances read from tables.

Components are turned into integers, of which few occur.  In each round a block
of vectors tabulates, for every dimension, the squared difference between each
occurring value and each centroid.  A distance is then a sum of table entries,
and exact.  Tasks return sums for each centroid; the new centroids, whose number
is a parameter, are computed from them on the driver and sent out again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.session import materialize

#: Vectors that share one set of tables.
BLOCK = 4096
LONG_MAX = (1 << 63) - 1


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first one among equals, and the squared distance to it."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, center in zip(np.ascontiguousarray(vectors.T), centroids.T):
        values, at = np.unique(column, return_inverse=True)
        table = (values[:, None] - center) ** 2
        total += table[at]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(vectors)), cluster]


def _blocks(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, batch.num_rows, BLOCK):
        part = batch.slice(at, BLOCK)
        yield part, part["v"].flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def _sums(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, inertia, sums = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for _, vectors in _blocks(batch, centroids.shape[1]):
                cluster, distance = nearest(vectors, centroids)
                counts += np.bincount(cluster, minlength=len(centroids))
                np.add.at(inertia, cluster, distance)
                np.add.at(sums, cluster, vectors)
        held = np.flatnonzero(counts)
        values = np.column_stack([counts, inertia, sums])[held]
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(list(values), pa.list_(pa.int64()))], ["cluster", "sums"])

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors in _blocks(batch, centroids.shape[1]):
                cluster, distance = nearest(vectors, centroids)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2, vector: str = "embedding", id_col: str = "vec_id"
) -> DataFrame:
    """One row for each usable vector: its id, ``cluster``, ``distance`` and what describes the cluster.

    A component x counts as the integer floor(``scale`` * x).  The first centroids
    are the vectors with the smallest SHA-256 of ``<seed>:<id>``, fewer if the table
    holds fewer.  In each round every vector goes to its nearest centroid by
    squared Euclidean distance, the one with the smaller number among equals,
    and each centroid moves to the floor of its vectors' mean; one without
    vectors stays.  ``distance`` is the squared distance to the final centroid,
    ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over all
    vectors, and ``centroid_sha256`` is taken of the centroid's components, joined
    by commas.

    Left out are vectors that are null, have another length than ``dims``, or
    hold null or non-finite components, and those with a component so large
    that a distance could pass 64 bits (half a million, at 64 dimensions and
    the default scale).  Repeated rows each count, other columns are not read,
    and an empty table gives an empty result.
    """
    v = F.col(vector)
    limit = int((1 << 30) / dims**0.5)
    usable = (F.size(v) == dims) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < limit))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    points = materialize(vectors.where(v.isNotNull() & usable).select(F.col(id_col).alias("id"), whole.alias("v")), "cluster-points")
    first = points.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "v").limit(clusters).select("v").collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(-1, dims)

    inertia: dict[int, int] = {}
    for number in range(rounds + 1):  # the last time around only the inertia is of interest
        parts = points.mapInArrow(_sums(centroids), "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
        sums: dict[int, dict[int, int]] = {}
        for r in parts.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect():
            sums.setdefault(r.cluster, {})[r.pos] = int(r.total)
        inertia = {cluster: of[1] for cluster, of in sums.items()}
        if number < rounds:
            for cluster, of in sums.items():
                centroids[cluster] = [of[d + 2] // of[0] for d in range(dims)]

    about = [
        (k, min(inertia.get(k, 0), LONG_MAX), min(sum(inertia.values()), LONG_MAX), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for k, c in enumerate(centroids.tolist())
    ]
    described = points.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    assigned = points.mapInArrow(_assign(centroids), f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance long")
    return assigned.join(F.broadcast(described), "cluster").select(  # one row for each cluster
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
