"""Clusters of vectors around centroids, with whole-number distances and bounds that spare most of them.

The distances of a vector to a few pivots place it as the apex of a simplex over them.  Two apexes on the same side of
the base are as near as their vectors can be, on opposite sides as far.  A round computes the exact distance only
to centroids whose lower bound is within the smallest upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.llm.tables import saved

LARGEST = 1 << 27
SAFE_CONDITION = 1e4
SLACK = 1e-6


def _whole(column: pa.Array, scale: int, size: int) -> np.ndarray:
    """Rows of `size` whole numbers, floor(scale * x) for every component x."""
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, size)
    if (np.abs(values) > LARGEST).any():
        raise ValueError(f"a component times {scale} exceeds {LARGEST}, so distances may not fit 64 bits")
    return values.astype(np.int32)


@dataclass(frozen=True)
class Simplex:
    """Pivots and the coordinates of all but the first in their own span, the first being the origin."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def over(cls, vectors: np.ndarray, most: int) -> Simplex:
        """Up to `most` of the vectors, leaving out those that lie too near the span of earlier ones."""
        chosen, base = [0], np.zeros((0, 0))
        for i in range(1, len(vectors)):
            if len(chosen) == most:
                break
            edges = (vectors[[*chosen[1:], i]] - vectors[0]).astype(np.float64)
            if np.linalg.cond(edges @ edges.T) < SAFE_CONDITION**2:
                chosen.append(i)
                base = np.linalg.cholesky(edges @ edges.T)
        return cls(vectors[chosen], base)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector: coordinates over the base, height above it, and squared distance to the first pivot."""
        near = np.stack([((vectors - p).astype(np.float64) ** 2).sum(axis=1) for p in self.pivots])
        sides = (self.base**2).sum(axis=1)[:, None]
        over = np.linalg.solve(self.base, (near[:1] - near[1:] + sides) / 2) if len(self.base) else near[1:]
        height = np.sqrt(np.maximum(near[0] - (over**2).sum(axis=0), 0))
        return np.vstack((over, height, near[:1])).T


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (the first of equally near ones), its squared distance, and how many were computed."""
    scale = apexes[:, -1:] + tops[:, -1]
    middle = scale - 2 * apexes[:, :-2] @ tops[:, :-2].T
    spread = 2 * apexes[:, -2:-1] * tops[:, -2]
    least = (middle + spread + SLACK * scale).min(axis=1, keepdims=True)
    row, centroid = np.nonzero(middle - spread - SLACK * scale <= least)
    apart = vectors[row].astype(np.int64) - centroids[centroid]
    exact = np.full(scale.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = np.einsum("ij,ij->i", apart, apart)
    found = exact.argmin(axis=1)
    return found, exact[np.arange(len(found)), found], len(row)


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.int32)
    apexes = np.frombuffer(b"".join(batch.column("apex").to_pylist()), np.float64)
    return vectors.reshape(len(batch), -1), apexes.reshape(len(batch), -1)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2, pivots: int = 16
) -> tuple[DataFrame, DataFrame]:
    """Assignments (vec_id, cluster, distance) and centroids (cluster, centroid) after `rounds` of moving the centroids.

    vectors has vec_id and embedding; only embeddings of exactly `size` components, none null or non-finite, count.
    Components become floor(scale * x).  The first centroids are the vectors with the smallest SHA-256 of
    `<seed>:<vec_id>`, fewer if there are fewer vectors.  A round moves each centroid that has vectors to their mean,
    rounded down.  distance is squared; of equally near centroids the smaller number wins.  Repeated rows each count.
    A component too large for whole-number distances stops the job.
    """
    spark = vectors.sparkSession
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(usable).select("vec_id", "embedding")

    first = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "embedding").limit(clusters)
    start = [row.embedding for row in first.collect()]
    if not start:
        empty = spark.createDataFrame([], "cluster int, centroid array<long>")
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance"), empty
    centroids = _whole(pa.array(start), scale, size).astype(np.int64)
    simplex = Simplex.over(centroids, pivots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column("embedding"), scale, size)
            columns = [batch.column("vec_id"), _packed(whole), _packed(simplex.apexes(whole))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "apex"])

    projected = saved(vectors.mapInArrow(project, "vec_id long, vector binary, apex binary"))

    def sums(centroids: np.ndarray):
        tops = simplex.apexes(centroids)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for batch in batches:
                if len(batch):
                    whole, apexes = _read(batch)
                    found, _, _ = nearest(whole, apexes, centroids, tops)
                    member = (found == np.arange(len(centroids))[:, None]).astype(np.float64)
                    total[:, :size] += (member @ whole).astype(np.int64)
                    total[:, size] += np.bincount(found, minlength=len(centroids))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.tolist())], ["cluster", "sums"])

        return run

    adding = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size + 1)]).alias("sums")
    for _ in range(rounds):
        moved = projected.mapInArrow(sums(centroids), "cluster int, sums array<long>").groupBy("cluster").agg(adding).collect()
        centroids = centroids.copy()
        for row in moved:
            if row.sums[-1]:
                centroids[row.cluster] = [x // row.sums[-1] for x in row.sums[:-1]]

    tops = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found, distance, _ = nearest(*_read(batch), centroids, tops)
                columns = [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = saved(projected.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    return assigned, spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
