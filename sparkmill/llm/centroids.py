"""k-means over whole-number vectors, exact to the last bit.

A vector's bit planes are 64-bit words. The dot product of two vectors is the weighted sum,
over all pairs of their planes, of the number of bits that both have set. Sums, means and
distances are whole numbers, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.bit_planes import Shape, is_whole, pack, planes_of, unpack, weight, with_planes
from sparkmill.workspace import cut_lineage

_ROWS = 2048


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of all vectors in ``a`` with all in ``b``, both as planes of words (vectors x
    planes x words)."""
    count = a.shape[1]
    total = np.zeros((len(a), len(b)), np.int64)
    for i in range(count):
        for j in range(count):
            common = np.zeros(total.shape, np.int64)
            for word in range(a.shape[2]):
                common += np.bitwise_count(a[:, i, word, None] & b[None, :, j, word])
            total += common * (weight(i, count) * weight(j, count))
    return total


def _words(planes: np.ndarray) -> np.ndarray:
    short = -planes.shape[2] % 8
    return np.ascontiguousarray(np.pad(planes, ((0, 0), (0, 0), (0, short)))).view(np.uint64)


class Nearest:
    """Finds the nearest of some centroids, the first of equally near ones."""

    def __init__(self, centroids: np.ndarray, shape: Shape):
        self.shape, self.words = shape, _words(pack(centroids, shape))
        self.squares = (centroids ** 2).sum(1)

    def __call__(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The vectors of a column, run by run, with the number of the nearest centroid and
        the squared distance to it."""
        for first in range(0, len(column), _ROWS):
            planes = planes_of(column.slice(first, _ROWS), self.shape)
            vectors = unpack(planes)
            apart = self.squares - 2 * dot_products(_words(planes), self.words)
            nearest = apart.argmin(1)
            yield vectors, nearest, apart[np.arange(len(apart)), nearest] + (vectors ** 2).sum(1)


def _moved(packed: DataFrame, centroids: np.ndarray, shape: Shape) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; without any it stays."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts, sums = Nearest(centroids, shape), np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            for vectors, nearest, _ in find(batch.column("planes")):
                counts += np.bincount(nearest, minlength=k)
                np.add.at(sums, nearest, vectors)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full]), pa.array(list(sums[full]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    parts = packed.select("planes").mapInArrow(run, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)])
    moved = centroids.copy()
    for cluster, n, *sums in totals.collect():  # one row for each centroid at most
        moved[cluster] = [total // n for total in sums]
    return moved


def cluster(rows: DataFrame, k: int = 40, rounds: int = 5, dimension: int = 64, scale: int = 256, salt: str = "2:",
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector.

    Vectors that are null, have other than ``dimension`` components, or any that is null or
    not finite, are left out. Components count as floor(``scale`` * x). Clustering starts from
    the ``k`` vectors (or all, if fewer) whose key has the lowest SHA-256 after ``salt``.
    ``distance`` is squared; the inertias are its sums over the cluster and over all.
    ``centroid_sha256`` is a checksum of the centroid's components as decimal numbers. Every
    row counts, also one that repeats another.
    """
    kept = rows.select(F.col(key), F.col(vector)).where((F.size(vector) == dimension) & is_whole(F.col(vector)))
    packed, shape = with_planes(kept, vector, scale)
    packed = cut_lineage(packed)
    order = F.sha2(F.concat(F.lit(salt), F.col(key).cast("string")), 256)
    first = packed.orderBy(order, "planes").select("planes").limit(k).toArrow().column("planes")
    centroids = unpack(planes_of(first, shape))
    for _ in range(rounds):
        centroids = _moved(packed, centroids, shape)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Nearest(centroids, shape)
        for batch in batches:
            for at, (_, nearest, distance) in enumerate(find(batch.column("planes"))):
                keys = batch.column(key).slice(at * _ROWS, _ROWS)
                yield pa.RecordBatch.from_arrays([keys, pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                                 names=[key, "cluster", "distance"])

    kind = packed.schema[key].dataType.simpleString()
    assigned = cut_lineage(packed.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"))
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c[:dimension])).encode()).hexdigest() for c in centroids.tolist()]
    named = [(c, n, sum(sums.values()), digests[c]) for c, n in sums.items()]
    clusters = rows.sparkSession.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia",
                                                                  "centroid_sha256")
