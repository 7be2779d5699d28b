"""Top-k cosine neighbours of every vector in a table, computed block by block.

Each task takes a block of query rows and scores them against the whole
(normalised) vocabulary matrix, which is broadcast once after a size check;
only the k best per query leave the task, so no pair table is ever built.
:mod:`sparkmill.operators.vector_index` searches approximately.

A vocabulary larger than the broadcast bound is searched exactly by the
blocked operator instead, which shuffles blocks of both sides to each other
and never holds the whole matrix in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.operators.blocks import blocked_top_k

# largest vocabulary matrix (rows x dimensions) broadcast to every executor: 160 MB of doubles
MAX_BROADCAST_VALUES = 20_000_000


def _matrix(vectors: DataFrame, key: str, vec: str):
    """Keys and vectors as one array, without a Python object for every row's numbers."""
    rows = vectors.select(key, F.col(vec).cast("array<double>").alias(vec)).toArrow()
    values = rows.column(vec).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return rows.column(key).to_pylist(), values.reshape(len(rows), -1) if len(rows) else np.zeros((0, 0))


def _normalise(mat: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(mat, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return mat / norms


def cosine_top_k(vectors: DataFrame, key: str = "word", vec: str = "vector", k: int = 5,
                 max_broadcast_values: int = MAX_BROADCAST_VALUES) -> DataFrame:
    """``key, rank, neighbour, similarity`` for the k most cosine-similar other rows.

    Ties are broken by neighbour key. A vocabulary matrix within
    ``max_broadcast_values`` is broadcast; a larger one goes to the exact
    blocked search.
    """
    spark = vectors.sparkSession
    count = vectors.count()
    width = len(vectors.select(vec).first()[0]) if count else 0
    if count * width > max_broadcast_values:
        self_pairs = vectors.select(F.col(key), F.col(key).alias("neighbour"))
        found = blocked_top_k(vectors, vectors.withColumnRenamed(key, "neighbour"), k, query_key=key,
                              cand_key="neighbour", query_vec=vec, cand_vec=vec, exclude=self_pairs, cosine=True)
        return found.withColumnRenamed("score", "similarity")
    keys, mat = _matrix(vectors, key, vec)
    unit = _normalise(mat)
    order = np.argsort(np.array(keys, dtype=object), kind="stable")
    keys_sorted = [keys[i] for i in order]
    unit_sorted = unit[order] if len(keys) else unit
    bc = spark.sparkContext.broadcast((keys_sorted, unit_sorted))
    index = {w: i for i, w in enumerate(keys_sorted)}
    bc_index = spark.sparkContext.broadcast(index)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words_all, u = bc.value
        idx = bc_index.value
        names = np.array(words_all, dtype=object)
        for pdf in batches:
            qi = np.array([idx[w] for w in pdf[key]], dtype=np.int64)
            out_w, out_r, out_n, out_s = [], [], [], []
            for start in range(0, len(qi), 256):
                block = qi[start:start + 256]
                sims = u[block] @ u.T
                sims[np.arange(len(block)), block] = -np.inf
                for row, q in enumerate(block):
                    s = sims[row]
                    kk = min(k, len(s) - 1)
                    if kk <= 0:
                        continue
                    # candidates: every index whose score reaches the k-th best, then exact tie order
                    kth = np.partition(-s, kk - 1)[kk - 1]
                    cand = np.nonzero(-s <= kth)[0]
                    o = cand[np.lexsort((cand, -s[cand]))][:kk]
                    for rank, j in enumerate(o, start=1):
                        out_w.append(names[q]); out_r.append(rank)
                        out_n.append(names[j]); out_s.append(float(s[j]))
            yield pd.DataFrame({key: out_w, "rank": np.array(out_r, dtype=np.int32),
                                "neighbour": out_n, "similarity": np.array(out_s, dtype=np.float64)})

    key_type = vectors.schema[key].dataType.simpleString()
    queries = vectors.select(key).repartition(max(1, min(64, len(keys) // 2000 + 1)))
    return queries.mapInPandas(score, f"{key} {key_type}, rank int, neighbour {key_type}, similarity double")


def exact_similarity(queries: DataFrame, pairs: DataFrame, key: str = "word", vec: str = "vector",
                     others: DataFrame | None = None) -> DataFrame:
    """``pairs`` (``key, neighbour``) with ``true_similarity``, the cosine of their vectors. The
    neighbours' vectors are in ``others``, or else in ``queries``, under ``key`` too."""
    v = queries.select(F.col(key).alias("_k"), F.col(vec).alias("_v"))
    n = (queries if others is None else others).select(F.col(key).alias("_n"), F.col(vec).alias("_nv"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda t, x: t + x)
    length = F.sqrt(dot("_v", "_v")) * F.sqrt(dot("_nv", "_nv"))
    return (pairs.join(v, pairs[key] == v["_k"]).join(n, pairs["neighbour"] == n["_n"])
                 .select(*pairs.columns, F.when(length > 0, dot("_v", "_nv") / length).otherwise(0.0).alias("true_similarity")))
