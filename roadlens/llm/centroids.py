"""k-means over integer vectors with an incremental distance matrix.

The exact inner product of every vector with every centroid is kept beside the vectors. When a centroid moves, only
the components that changed are multiplied and added; distances and the nearest centroid follow from the updated products.
Vectors are kept in blocks of a few thousand, with the sums of their clusters, so a pass reads one table, writes its successor and sends
no vector over the network.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.frames import Generations

# Scaled components are held within this bound, so that products of up to 256 components fit 64 bits.
LARGEST = 2**26
_BLOCKS = "ids binary, vectors binary, products binary, clusters binary, distances binary, sums array<long>"


@dataclass
class Clusters:
    """Members (``vec_id``, ``cluster``, ``distance``: squared), final centroids, and the distances summed over each cluster."""

    members: DataFrame
    centroids: list[list[int]]
    inertias: list[int]


def _blocks(dimensions: int, clusters: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            parts = [batch.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64), values.astype(np.int32),
                     np.zeros(len(batch) * clusters, np.int64), np.zeros(0), np.zeros(0)]
            yield pa.RecordBatch.from_arrays([*[pa.array([p.tobytes()], pa.binary()) for p in parts], pa.array([[]], pa.list_(pa.int64()))],
                                             ["ids", "vectors", "products", "clusters", "distances", "sums"])
    return run


def updated_products(products: np.ndarray, vectors: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Inner products after every centroid moved by its row of ``moved``; components that stayed cost nothing."""
    products = products.copy()
    for k, step in enumerate(moved):
        changed = np.flatnonzero(step)
        products[:, k] += vectors[:, changed] @ step[changed]
    return products


def _assigned(centroids: np.ndarray, moved: np.ndarray) -> Callable:
    """Update products, assign every vector to its nearest centroid, and sum each cluster: count, distance, components."""
    lengths = (centroids * centroids).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
                products = updated_products(np.frombuffer(row["products"], np.int64).reshape(len(vectors), -1), vectors, moved)
                apart = lengths - 2 * products
                nearest = apart.argmin(axis=1)
                distance = apart[np.arange(len(vectors)), nearest] + (vectors * vectors).sum(axis=1)
                sums = np.zeros((len(centroids), 2 + centroids.shape[1]), np.int64)
                for k in range(len(centroids)):
                    own = nearest == k
                    sums[k] = [own.sum(), distance[own].sum(), *vectors[own].sum(axis=0)]
                parts = [row["ids"], row["vectors"], products.tobytes(), nearest.astype(np.int32).tobytes(), distance.tobytes()]
                yield pa.RecordBatch.from_arrays([*[pa.array([p], pa.binary()) for p in parts], pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))],
                                                 ["ids", "vectors", "products", "clusters", "distances", "sums"])
    return run


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            parts = [np.frombuffer(row[c], t) for c, t in (("ids", np.int64), ("clusters", np.int32), ("distances", np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(p) for p in parts], ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Group vectors around ``clusters`` centroids by ``rounds`` rounds of k-means, exactly and repeatably.

    Each component x becomes floor(``scale`` * x), within ``LARGEST``. Centroids start as the vectors whose hashes of ``seed`` and id are
    smallest. A round assigns every vector to the nearest centroid (ties: the smaller number) and moves each centroid to the
    floor of its members' mean; one without members stays. Then vectors are assigned once more. Rows without an id, or
    with a vector that is null, of another length, or holds a null, NaN or infinity take no part. Repeated rows each count. With fewer
    vectors than centroids there are as many centroids as vectors.
    """
    vector = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & (F.size(vector) == dimensions)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    whole = vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = np.array([r.vector for r in whole.orderBy(order, "vector").limit(clusters).collect()], np.int64).reshape(-1, dimensions)

    tables = Generations(vectors.sparkSession, "vector-clusters")
    state = tables.save(whole.mapInArrow(_blocks(dimensions, len(centroids)), _BLOCKS))
    moved, totals = centroids, np.zeros((len(centroids), 2 + dimensions), object)
    for left in range(rounds, -1, -1):
        state = tables.save(state.mapInArrow(_assigned(centroids, moved), _BLOCKS))
        totals = np.zeros(len(centroids) * (2 + dimensions), object)
        for at, total in state.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect():
            totals[at] = total
        totals = totals.reshape(-1, 2 + dimensions)
        if left:
            means = [[t // n for t in parts] if n else old for (n, _, *parts), old in zip(totals.tolist(), centroids.tolist())]
            after = np.array(means, np.int64).reshape(-1, dimensions)
            centroids, moved = after, after - centroids
    members = state.select("ids", "clusters", "distances").mapInArrow(_members, "vec_id long, cluster int, distance long")
    return Clusters(members, centroids.tolist(), [int(t) for t in totals[:, 1]])


def centroid_digest(centroid: list[int]) -> str:
    """Hexadecimal SHA-256 of a centroid's components, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
