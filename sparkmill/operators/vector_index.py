"""An index of vectors for approximate nearest neighbours, saved as tables and reused.

Vectors are grouped into lists around coarse centres and stored as one byte per component. A
search looks only at the lists whose centres are nearest to the query, picks candidates by
their short codes, and ranks those by their true cosine. How many lists that takes is
measured when the index is built: exact neighbours of some vectors tell how far down their own
order of lists the neighbours lie.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.operators.blocks import blocked_top_k
from sparkmill.operators.neighbours import exact_similarity
from sparkmill.workspace import cut_lineage

#: Most vectors from which the centres are learnt, most lists, and vectors whose neighbours are
#: measured.
CENTRE_SAMPLE, MOST_LISTS, MEASURED = 100_000, 4096, 500
#: Most vectors, and most queries, of one list in a task.
PART_ROWS = 20_000


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of a list column with length 1; those of length 0 stay."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    matrix = values.reshape(len(flat), -1) if len(flat) else np.zeros((0, 1), np.float32)
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(length > 0, length, 1)


def _codes(unit: np.ndarray) -> pa.Array:
    """One byte per component, scaled to each vector's largest."""
    most = np.abs(unit).max(axis=1, keepdims=True, initial=1e-30)
    return pa.array([row.tobytes() for row in np.round(127 * unit / most).astype(np.int8)], pa.binary())


def _decoded(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    matrix = np.frombuffer(b"".join(rows), np.int8).reshape(len(rows), -1).astype(np.float32)
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(length > 0, length, 1)


class VectorIndex:
    """``vectors`` is ``id, vector``; ``entries`` is ``id, list, code``. ``centres`` has at most
    ``MOST_LISTS`` rows."""

    def __init__(self, vectors: DataFrame, entries: DataFrame, centres: np.ndarray, lists: int):
        self.vectors, self.entries, self.centres, self.lists = vectors, entries, centres, lists

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        about = json.loads(spark.read.text(f"{folder}/about", wholetext=True).first()[0])
        return cls(spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/entries"),
                   np.array(about["centres"], np.float32), about["lists"])

    def _nearest_lists(self, vectors: DataFrame, most: int) -> DataFrame:
        """``id, code, list, place`` for the ``most`` nearest lists of every vector, from place 1."""
        centres = self.centres

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unit = _unit(batch.column("vector"))
                near = np.argsort(-(unit @ centres.T), axis=1, kind="stable")[:, :most]
                at = np.repeat(np.arange(len(unit)), near.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)), _codes(unit).take(pa.array(at)),
                     pa.array(near.ravel().astype(np.int32)), pa.array(np.tile(np.arange(1, near.shape[1] + 1, dtype=np.int32), len(unit)))],
                    names=["id", "code", "list", "place"])

        kind = vectors.schema["id"].dataType.simpleString()
        return vectors.select("id", "vector").mapInArrow(run, f"id {kind}, code binary, list int, place int")

    def compared_share(self) -> float:
        """Of all pairs of indexed vectors, the share that a search for all of them looks at."""
        sizes = self.entries.groupBy("list").agg(F.count("*").alias("n"))
        asked = self._nearest_lists(self.vectors, self.lists).groupBy("list").agg(F.count("*").alias("asked"))
        pairs = asked.join(sizes, "list").agg(F.sum(F.col("asked") * F.col("n"))).first()[0]
        return (pairs or 0) / max(1, self.entries.count()) ** 2

    def search(self, queries: DataFrame, k: int = 5, candidates: int = 20) -> DataFrame:
        """``id, rank, neighbour, similarity``: about the ``k`` indexed vectors most similar to
        each of ``queries`` (``id, vector``) but the one of the same id. Similarities are exact."""
        asked = cut_lineage(self._nearest_lists(queries, self.lists).select("id", "code", "list"))
        parts = lambda rows: F.ceil(F.count("*") / PART_ROWS).cast("int")
        sizes = (self.entries.groupBy("list").agg(parts("id").alias("entry_parts"))
                 .join(asked.groupBy("list").agg(parts("id").alias("query_parts")), "list"))  # a row for each list at most
        split = F.broadcast(cut_lineage(sizes))

        def cells(rows: DataFrame, own: str, other: str) -> DataFrame:
            mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
            theirs = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
            return rows.join(split, "list").select("list", "id", "code", mine, theirs)

        def best(query: pa.Table, entry: pa.Table) -> pa.Table:
            names, found = entry.column("id"), []
            rows, ids = _decoded(entry.column("code")), np.array(names.to_pylist(), object)
            mine, own = _decoded(query.column("code")), np.array(query.column("id").to_pylist(), object)
            for first in range(0, len(mine), 512):
                score = mine[first:first + 512] @ rows.T
                score[own[first:first + 512, None] == ids] = -np.inf
                most = min(candidates, len(ids))
                top = np.argpartition(-score, most - 1, axis=1)[:, :most]
                at = np.repeat(np.arange(len(score)), most)
                found.append((first + at, top.ravel(), score[at, top.ravel()]))
            at, to, score = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, int)] * 3
            kept = np.isfinite(score)
            return pa.table({"id": query.column("id").take(pa.array(at[kept])), "neighbour": names.take(pa.array(to[kept])),
                             "score": pa.array(score[kept].astype(np.float32))})

        kind = {name: table.schema["id"].dataType.simpleString() for name, table in (("id", queries), ("neighbour", self.entries))}
        key = ["list", "query_parts", "entry_parts"]
        near = (cells(asked, "query_parts", "entry_parts").groupBy(*key)
                .cogroup(cells(self.entries, "entry_parts", "query_parts").groupBy(*key))
                .applyInArrow(best, f"id {kind['id']}, neighbour {kind['neighbour']}, score float"))

        def top(rows: DataFrame, score: str, most: int) -> DataFrame:
            order = Window.partitionBy("id").orderBy(F.desc(score), "neighbour")
            return rows.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= most)

        pairs = top(near, "score", candidates).select("id", "neighbour")
        true = exact_similarity(queries, pairs, "id", "vector", self.vectors)
        return top(true, "true_similarity", k).select("id", "rank", "neighbour", F.col("true_similarity").alias("similarity"))


def build_index(vectors: DataFrame, folder: str, key: str, vector: str, recall: float = 0.95, k: int = 5, seed: int = 7) -> VectorIndex:
    """Write an index of ``vectors`` into ``folder``, which must be new, and return it.

    The centres are learnt from a sample of at most about ``CENTRE_SAMPLE`` vectors; all are
    indexed. A search looks at as many lists as hold the share ``recall`` of the ``k`` exact
    neighbours of a sample of about ``MEASURED`` vectors.
    """
    spark = vectors.sparkSession
    vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where(F.col(vector).isNotNull()).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    count = vectors.count()
    sample = lambda most: vectors if count <= most else vectors.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20)) < (most << 20) // count)
    lists = max(1, min(MOST_LISTS, round(2 * math.sqrt(count)), count))
    centres = np.zeros((1, len(vectors.first()["vector"]) if count else 1), np.float32)
    if lists > 1:
        learnt = cut_lineage(sample(CENTRE_SAMPLE).select(array_to_vector("vector").alias("features")))
        model = KMeans(k=lists, maxIter=10, seed=seed, distanceMeasure="euclidean").fit(_unit_rows(learnt))
        centres = np.array(model.clusterCenters(), np.float32)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-30)
    index = VectorIndex(vectors, vectors, centres, len(centres))
    index._nearest_lists(vectors, 1).select("id", "list", "code").write.parquet(f"{folder}/entries")
    index.entries = spark.read.parquet(f"{folder}/entries")
    if count > 1:
        measured = cut_lineage(sample(MEASURED))
        true = blocked_top_k(measured, vectors.withColumnRenamed("id", "neighbour"), k, query_key="id", cand_key="neighbour", query_vec="vector",
                             cand_vec="vector", exclude=measured.select("id", F.col("id").alias("neighbour")), cosine=True)
        at = true.join(index.entries.select(F.col("id").alias("neighbour"), "list"), "neighbour")
        places = at.join(index._nearest_lists(measured, len(centres)), ["id", "list"]).groupBy("place").count().orderBy("place").collect()
        reached = np.cumsum([r["count"] for r in places])  # a row for each list at most
        if len(places):
            index.lists = places[int(np.searchsorted(reached, recall * reached[-1]))]["place"]
    about = json.dumps({"lists": int(index.lists), "centres": centres.tolist()})
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{folder}/about")
    return index


def _unit_rows(rows: DataFrame) -> DataFrame:
    from pyspark.ml.feature import Normalizer

    return Normalizer(inputCol="features", outputCol="unit").transform(rows).select(F.col("unit").alias("features"))
