"""Exact k-means over integer vectors, with zone maps that leave out far centroids.

Vectors are sorted along a Hilbert curve and kept in blocks of neighbours with the least and the greatest value of
every component. For a block, a centroid whose nearest point of that box is farther than the farthest point for another
centroid can't be the nearest one of any vector. The vectors are compared with the centroids that remain. All numbers
are integers, so results don't depend on how the data are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.staging import ready, written

BLOCK_ROWS = 1024
#: Bits of each component in a vector's place on the curve.
CURVE_BITS = 2
#: Components are kept within this bound, so that distances fit 64 bits for up to 64 components.
MOST = 1 << 27


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """The place of each row on a Hilbert curve through a grid of ``2**bits`` cells a side; keys sort in curve order."""
    x = cells.T.astype(np.int64)
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        for row in x:
            high = (row & q) > 0
            swap = np.where(high, 0, (x[0] ^ row) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            row ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    planes = np.concatenate([x >> k & 1 for k in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [key.tobytes() for key in np.packbits(planes.T, axis=1)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _keys(low: int, high: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = (_matrix(batch.column("vector")) - low) * (1 << CURVE_BITS) // (high - low + 1)
                yield pa.record_batch([*batch.columns, pa.array(hilbert_keys(cells), pa.binary())], [*batch.schema.names, "key"])
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours on the curve in one row, with their box."""
    for batch in batches:
        for lo in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(lo, BLOCK_ROWS)
            vectors = _matrix(part.column("vector"))
            lists = [part.column("id"), *(pa.array(v.astype(np.int64)) for v in (vectors.ravel(), vectors.min(axis=0), vectors.max(axis=0)))]
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists], ["ids", "vectors", "low", "high"])


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector in the box."""
    near = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    far = np.maximum(abs(low - centroids), abs(high - centroids))
    return np.flatnonzero((near ** 2).sum(axis=1) <= (far ** 2).sum(axis=1).min())


def nearest(vectors: np.ndarray, centroids: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the given centroids and its squared distance; of equals, the one with the smallest number."""
    distances = np.stack([((vectors - centroids[k]) ** 2).sum(axis=1) for k in numbers])
    best = distances.argmin(axis=0)
    return numbers[best], distances[best, np.arange(len(vectors))]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for ids, flat, low, high in zip(*batch.columns):
            vectors = flat.values.to_numpy().reshape(len(ids), -1)
            yield ids.values, vectors, *nearest(vectors, centroids, candidates(low.values.to_numpy(), high.values.to_numpy(), centroids))


def _totals(centroids: np.ndarray) -> Callable:
    """Rows and sums of components of each cluster, for the blocks of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids):
            for k in np.unique(cluster):
                rows[k] += (cluster == k).sum()
                sums[k] += vectors[cluster == k].sum(axis=0)
        k, at = np.indices(sums.shape)
        yield pa.record_batch([pa.array(k.ravel()), pa.array(at.ravel()), pa.array(rows[k.ravel()]), pa.array(sums.ravel())],
                              ["cluster", "at", "rows", "total"])
    return run


def _clusters(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.record_batch([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, dimensions: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) for every usable vector, and the final centroids as integers.

    Usable are vectors of exactly ``dimensions`` components, none of which is null or not finite. Components count as
    ``floor(scale * x)``, within plus and minus 2^27. The first centroids are the vectors whose ``seed:id`` has the smallest
    SHA-256 digests; with fewer vectors there are fewer centroids. Every round assigns each vector to the nearest centroid, by
    squared distance and then by number, and moves each centroid to the floored mean of its vectors, if it has any. ``distance``
    is squared. Rows that repeat an id or a vector count each. Other columns are ignored.
    """
    spark = ready(vectors.sparkSession)
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(MOST))), F.lit(-float(MOST)))))
    kept = written(vectors.where((F.size(v) == dimensions) & finite).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector"),
        F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256).alias("order")), "vectors")
    first = kept.orderBy("order", "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    if not len(first):
        return spark.createDataFrame([], "id long, cluster int, distance long").withColumnRenamed("id", id_col), centroids
    low, high = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    placed = kept.select("id", "vector", F.monotonically_increasing_id().alias("row")).mapInArrow(
        _keys(low, high), "id long, vector array<long>, row long, key binary")
    blocks = written(placed.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("id", "vector").mapInArrow(
        _blocks, "ids array<long>, vectors array<long>, low array<long>, high array<long>"), "blocks")
    for _ in range(rounds):
        parts = blocks.mapInArrow(_totals(centroids), "cluster long, at long, rows long, total long")
        for r in parts.groupBy("cluster", "at").agg(F.sum("rows").alias("rows"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            if r.rows:
                centroids[r.cluster, r.at] = int(r.total) // r.rows
    found = written(blocks.mapInArrow(_clusters(centroids), "id long, cluster int, distance long"), "clusters")
    return found.withColumnRenamed("id", id_col), centroids


def with_totals(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``found`` with cluster_inertia and inertia, the distances summed over the cluster and over all, and a digest of the centroid."""
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    named = found.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row for each centroid
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(sums.join(named, "cluster")), "cluster")
