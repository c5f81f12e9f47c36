"""Cluster vectors around centroids, with exact distances from bit planes.

Components become whole numbers, counted from the smallest in the table so that none is negative. Bit
plane ``i`` of a vector holds bit ``i`` of each of its 64 components, and so fits into one 64-bit number.
The dot product of two vectors is then the sum, over all pairs of their planes, of the bits that both
have in common, weighted by the planes' places. It is exact, and so are distances and centroids: the
result depends neither on the order of the rows nor on how they are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee._shipping import ship_by_value
from marquee.llm.storage import saved

ship_by_value(__name__)

#: Components of a vector: as many as a 64-bit number has bits.
SIZE = 64
#: Steps between two whole numbers of the original components.
SCALE = 256
#: With more planes, squared distances could exceed 64 bits.
MAX_PLANES = 28
_ROWS = 1024  # vectors compared at once


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The planes of vectors of numbers from 0 to ``2**planes - 1``, lowest first."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of each vector on the left with each on the right, all as planes."""
    planes = left.shape[1]
    places = np.zeros((2 * planes - 1, len(left), len(right)), np.uint16)  # up to 28 * 64 common bits
    for i in range(planes):
        for j in range(planes):
            places[i + j] += np.bitwise_count(left[:, i, None] & right[None, :, j])
    return np.tensordot(1 << np.arange(2 * planes - 1), places.astype(np.int64), 1)


def _quantized(low: int, planes: int):
    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            values = np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64) - low
            packed = bit_planes(values, planes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in packed], pa.binary()), pa.array((values ** 2).sum(axis=1))],
                names=["vec_id", "planes", "square"])

    return quantize


def _nearest(packed: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; of equally near ones the first."""
    centres = bit_planes(centroids, packed.shape[1])
    distances = squares[:, None] + (centroids ** 2).sum(axis=1) - 2 * dot_products(packed, centres)
    return distances.argmin(axis=1), distances.min(axis=1)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for first in range(0, batch.num_rows, _ROWS):
        ids, planes, squares = batch.slice(first, _ROWS).columns
        packed = np.frombuffer(b"".join(planes.to_pylist()), "<u8").reshape(len(ids), -1)
        yield ids, packed, squares.to_numpy()


def _sums(centroids: np.ndarray):
    """Each task's number of vectors by nearest centroid, and their sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for _, packed, squares in _blocks(batch):
                cluster, _ = _nearest(packed, squares, centroids)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                bits = np.unpackbits(packed[order].view(np.uint8), axis=1, bitorder="little").reshape(len(order), -1, SIZE)
                ones = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
                sums[found] += np.einsum("kps,p->ks", ones, 1 << np.arange(bits.shape[1]))
                counts += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"])

    return add


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed, squares in _blocks(batch):
                cluster, distance = _nearest(packed, squares, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``
    and ``centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``embedding``. Only vectors of 64 finite components count. Those with the
    smallest SHA-256 of seed and id are the first centroids. Each round assigns every vector to the
    nearest one and moves each centroid to the whole-numbered mean of its vectors; one without vectors
    stays. ``distance`` is the squared one to the final centroid, the inertias are its sums over the
    cluster and over all. With fewer vectors than ``clusters``, each is a centroid. Rows that repeat an
    id count each; rows without one are assigned, but never start a cluster. Raises ``ValueError`` if
    components spread over more than 28 bits.
    """
    x = F.col("embedding")
    usable = vectors.select("vec_id", x.cast("array<double>").alias("embedding")).where(
        (F.size(x) == SIZE) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    low, high = usable.agg(F.floor(F.min(F.array_min(x)) * SCALE), F.floor(F.max(F.array_max(x)) * SCALE)).first()
    low, high = low or 0, high or 0
    planes = max(1, (high - low).bit_length())
    if planes > MAX_PLANES:
        raise ValueError(f"components reach from {low / SCALE} to {high / SCALE}, which needs {planes} bits")
    packed = saved(usable.mapInArrow(_quantized(low, planes), "vec_id bigint, planes binary, square bigint"), "bit-planes")
    starts = usable.where("vec_id IS NOT NULL").orderBy(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "embedding").limit(clusters).collect()
    if not starts:
        return packed.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(name) for name in (
            "distance", "cluster_inertia", "inertia")], F.lit("").alias("centroid_sha256")).limit(0)
    centroids = np.floor(SCALE * np.array([row["embedding"] for row in starts])).astype(np.int64) - low
    for _ in range(rounds):
        parts = packed.mapInArrow(_sums(centroids), "cluster int, n bigint, sums array<bigint>")
        moved = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(SIZE)])
        for cluster, n, *sums in moved.where("n > 0").collect():  # one row per centroid
            centroids[cluster] = [total // n for total in sums]
    assigned = saved(packed.mapInArrow(_assigned(centroids), "vec_id bigint, cluster int, distance bigint"), "assigned-vectors")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in (centroids + low).tolist()]
    numbers = sorted(inertia)
    found = assigned.sparkSession.createDataFrame(pa.table({
        "cluster": pa.array(numbers, pa.int32()), "cluster_inertia": pa.array([inertia[i] for i in numbers], pa.int64()),
        "inertia": pa.array([sum(inertia.values())] * len(numbers), pa.int64()),
        "centroid_sha256": [digests[i] for i in numbers]}))
    return assigned.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
