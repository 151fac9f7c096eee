"""k-means over integer vectors of 64 components, with exact distances from bit counts.

Components are scaled to integers.  Bit plane b of a vector is one 64-bit number that
holds bit b of all components; the last plane holds their signs.  The inner product of
two vectors is the sum over their pairs of planes of the number of ones both have,
times the planes' weights, and squared distances follow from it.  All of it is integer
arithmetic, so the clusters never depend on how the vectors are spread over tasks.

The planes take a fraction of the vectors' space.  They are written once and read by
every round.  A round sends one row of sums for each task and cluster, so a cluster
that holds most vectors costs no more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tastegrid.llm.graph import cut

DIMENSIONS = 64
SCALE = 256
# Beyond this size of a component a squared distance can exceed 63 bits.
LARGEST = 1 << 27
BLOCK = 512
PACKED_SCHEMA = "vec_id long, planes binary"


def pack_planes(values: np.ndarray) -> np.ndarray:
    """(vectors, 64) integers as (vectors, planes) 64-bit numbers, lowest bit first and signs last."""
    bits = max(int(values.max(initial=0)).bit_length(), int(~values.min(initial=0)).bit_length()) + 1
    planes = [np.packbits((values >> b & 1).astype(bool), axis=1, bitorder="little").view("<u8") for b in range(bits)]
    return np.concatenate(planes, axis=1)


def plane_weights(planes: np.ndarray) -> list[int]:
    """What a one in each plane is worth; the sign plane counts negative."""
    bits = planes.shape[1]
    return [1 << b for b in range(bits - 1)] + [-(1 << bits - 1)]


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The integers that ``pack_planes`` was given."""
    total = np.zeros((len(planes), DIMENSIONS), np.int64)
    for b, weight in enumerate(plane_weights(planes)):
        ones = np.unpackbits(np.ascontiguousarray(planes[:, b:b + 1]).view(np.uint8), axis=1, bitorder="little")
        total += np.multiply(ones, weight, dtype=np.int64)
    return total


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products (one row for each y) of every x with every y, both given as planes.

    Counts of plane pairs with the same weight are added up before they are weighted.
    """
    last_x, last_y = x.shape[1] - 1, y.shape[1] - 1
    ones = np.zeros((last_x + last_y + 1, len(y), len(x)), np.int16)
    x = np.ascontiguousarray(x.T)
    for i in range(last_x + 1):
        for j in range(last_y + 1):
            both = np.bitwise_count(x[i] & y[:, j, None])
            add = np.add if (i == last_x) == (j == last_y) else np.subtract
            add(ones[i + j], both, out=ones[i + j])
    return sum(np.multiply(n, 1 << weight, dtype=np.int64) for weight, n in enumerate(ones))


def squared_lengths(planes: np.ndarray) -> np.ndarray:
    """Exact inner product of each vector with itself."""
    weights = plane_weights(planes)
    return sum(np.multiply(np.bitwise_count(planes[:, i] & planes[:, j]), a * b, dtype=np.int64)
               for i, a in enumerate(weights) for j, b in enumerate(weights))


def nearest_centroids(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of several, and its squared distance."""
    own = squared_lengths(centroids)
    cluster, distance = np.empty((2, len(planes)), np.int64)
    for at in range(0, len(planes), BLOCK):
        block = planes[at:at + BLOCK]
        apart = own[:, None] - 2 * inner_products(block, centroids) + squared_lengths(block)
        best = apart.argmin(axis=0)
        cluster[at:at + BLOCK], distance[at:at + BLOCK] = best, apart[best, np.arange(len(block))]
    return cluster, distance


def _stored_planes(column: pa.Array) -> np.ndarray:
    """Planes of a batch of rows; a row with fewer planes repeats its signs."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 8
    sizes = np.diff(offsets)
    words = np.frombuffer(column.buffers()[2], "<u8")
    return words[offsets[:-1, None] + np.minimum(np.arange(sizes.max(initial=1)), sizes[:, None] - 1)]


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, planes) of every usable row of ``vectors`` (vec_id, embedding): 64 components, all finite."""
    usable = (F.size("embedding") == DIMENSIONS) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(SCALE * batch.column(1).flatten().to_numpy()).reshape(-1, DIMENSIONS)
            if np.abs(values).max(initial=0) >= LARGEST:
                raise ValueError(f"components must be below {LARGEST // SCALE} for exact distances")
            planes = pack_planes(values.astype(np.int64))
            rows = [row.tobytes() for row in planes]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["vec_id", "planes"])

    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(usable).mapInArrow(run, PACKED_SCHEMA))


def first_centroids(packed: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The k vectors whose ids have the smallest seeded hashes, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = packed.orderBy(order, "planes").limit(k).collect()
    return [unpack_planes(np.frombuffer(row.planes, "<u8")[None])[0].tolist() for row in rows]


def move_centroids(packed: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it; without any it stays."""
    planes = pack_planes(np.array(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(planes), DIMENSIONS), np.int64), np.zeros(len(planes), np.int64)
        for batch in batches:
            stored = _stored_planes(batch.column(0))
            cluster, _ = nearest_centroids(stored, planes)
            np.add.at(sums, cluster, unpack_planes(stored))
            counts += np.bincount(cluster, minlength=len(planes))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    partial = packed.select("planes").mapInArrow(run, "cluster long, n long, sums array<long>")
    totals = partial.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(DIMENSIONS)]).alias("sums"))
    moved = list(centroids)
    for row in totals.collect():  # at most one row for each centroid
        moved[row.cluster] = [int(total) // row.n for total in row.sums]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) of every usable vector, and the final centroids.

    Vectors with another number of components than 64, or with a null, NaN or infinite one, take
    no part.  Components count as floor(256 x).  With fewer than ``k`` vectors each starts a
    cluster; among equal distances the smaller cluster number wins.  Repeated rows and rows
    without a vec_id count like all others; other columns are ignored.
    """
    packed = cut(pack_vectors(vectors))
    centroids = first_centroids(packed, k, seed)
    if not centroids:
        return packed.selectExpr("vec_id", "0L AS cluster", "0L AS distance"), []
    for _ in range(rounds):
        centroids = move_centroids(packed, centroids)
    planes = pack_planes(np.array(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_stored_planes(batch.column(1)), planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return packed.mapInArrow(run, "vec_id long, cluster long, distance long"), centroids


def describe_clusters(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Every vector's cluster and distance with its cluster's and the whole result's inertia and the centroid's hash."""
    assigned = cut(assigned)
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [Row(cluster=c, cluster_inertia=total, inertia=sum(inertia.values()),
                centroid_sha256=hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for c, total in sorted(inertia.items())]
    clusters = assigned.sparkSession.createDataFrame(
        rows, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(  # one row for each centroid
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
