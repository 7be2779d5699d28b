"""Hard negatives for contrastive training: for an anchor and a row of its label, the rows of
other labels that score nearly as high.

Scores are inner products of whole numbers, by the method of Four Russians. Every eight
components of an anchor have a table of the sums of all their subsets. A byte of a
candidate's bit plane is one such subset, so a score is built from table look-ups: plane by
plane from the top, doubling in between.

All rows are candidates of every anchor. Both sides are cut into parts by a hash of their
keys, and each pair of parts is one task's work; it returns only the best few rows of each
anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.bit_planes import Shape, is_whole, planes_of, unpack, with_planes
from sparkmill.workspace import cut_lineage

#: Most candidates and anchors of one task.
CANDIDATES, ANCHORS = 1 << 15, 1 << 13
#: Smaller tables are still cut into this many parts of at least ``_FEWEST`` candidates.
_PARTS, _FEWEST = 32, 1 << 10
_BLOCK = 512
_NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight components the sums of all 256 subsets of them (groups x 256 x anchors)."""
    groups = anchors.shape[1] // 8
    parts = anchors.T.reshape(groups, 8, len(anchors))
    table = np.zeros((groups, 256, len(anchors)), np.int64)
    for bit in range(8):
        table[:, 1 << bit:2 << bit] = table[:, :1 << bit] + parts[:, bit, None]
    return table


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (candidates x anchors) from the anchors' ``subset_sums`` and the
    candidates' planes (candidates x planes x bytes)."""
    total = np.zeros((len(planes), table.shape[2]), table.dtype)
    found = np.empty_like(total)
    for plane in range(planes.shape[1] - 1, -1, -1):
        total += total
        for group in range(len(table)):
            np.take(table[group], planes[:, plane, group], axis=0, out=found, mode="clip")
            total += found
        if plane == planes.shape[1] - 1:
            np.negative(total, out=total)
    return total


def _best(score: np.ndarray, able: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` highest scores of every column among ``able`` ones; of
    equal scores the first rows."""
    n = len(score)
    order = np.where(able, score.astype(np.int64) * n + np.arange(n - 1, -1, -1)[:, None], _NONE)
    top = np.argpartition(order, n - most, axis=0)[n - most:] if most < n else np.broadcast_to(np.arange(n)[:, None], score.shape)
    rows, columns = top.ravel(), np.tile(np.arange(score.shape[1]), len(top))
    kept = order[rows, columns] != _NONE
    return rows[kept], columns[kept]


def _merged(found: list[tuple], names: list[str], most: int) -> pa.Table:
    """The best ``most`` rows over all blocks of a task for every value of the columns before
    the last two, which are a row's key and its score."""
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    *groups, keys, score = columns
    order = np.lexsort([keys, -score, *groups[::-1]])
    first = np.ones(len(order), bool)
    first[1:] = np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)
    at = np.arange(len(order))
    order = order[at - np.maximum.accumulate(np.where(first, at, 0)) < most]
    return pa.table([c[order] for c in columns], names=names)


class _Block:
    """The rows of one side of a task, in the order of their keys."""

    def __init__(self, table: pa.Table, key: str, shape: Shape):
        table = table.sort_by(key)
        self.table, self.keys, self.labels = table, table.column(key).to_numpy(), table.column("label").to_numpy()
        self.planes = planes_of(table.column("planes"), shape)


def _scored(anchors: _Block, candidates: _Block) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """All pairs of a task in blocks: which anchors, which candidates, and their scores."""
    values = unpack(anchors.planes)
    bound = int(np.abs(values).sum(1).max(initial=0)) << candidates.planes.shape[1]
    for a in range(0, len(values), _BLOCK):
        table = subset_sums(values[a:a + _BLOCK]).astype(np.int32 if bound < 1 << 31 else np.int64)
        for c in range(0, len(candidates.keys), _BLOCK):
            yield slice(a, a + _BLOCK), slice(c, c + _BLOCK), scores(table, candidates.planes[c:c + _BLOCK])


def _positives(shape: Shape, most: int):
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        a, c = _Block(anchors, "anchor_id", shape), _Block(candidates, "id", shape)
        found = []
        for at, among, score in _scored(a, c):
            able = (c.labels[among, None] == a.labels[at]) & (c.keys[among, None] != a.keys[at])
            row, column = _best(score, able, most)
            found.append((a.keys[at][column], c.keys[among][row], score[row, column].astype(np.int64)))
        return _merged(found, ["anchor_id", "positive_id", "positive_score"], most)

    return find


def _negatives(shape: Shape, most: int, low: int, high: int):
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        a, c = _Block(anchors, "anchor_id", shape), _Block(candidates, "id", shape)
        lists = a.table.column("positives").combine_chunks()
        count = np.diff(lists.offsets.to_numpy())
        ids, limits = (lists.flatten().field(k).to_numpy() for k in (0, 1))
        first = np.cumsum(count) - count
        found = []
        for at, among, score in _scored(a, c):
            other = c.labels[among, None] != a.labels[at]
            hundred = 100 * score.astype(np.int64)
            for place in range(int(count[at].max(initial=0))):
                has = np.flatnonzero(count[at] > place)
                mine = first[at][has] + place
                inside = (hundred[:, has] >= low * limits[mine]) & (hundred[:, has] <= high * limits[mine])
                row, column = _best(score[:, has], other[:, has] & inside, most)
                found.append((a.keys[at][has[column]], ids[mine[column]], limits[mine[column]], c.keys[among][row],
                              score[row, has[column]].astype(np.int64)))
        return _merged(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], most)

    return find


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is an SQL condition on ``rows``. An anchor's positives are the ``positives``
    other rows of its label that score highest; a positive's hard negatives are the
    ``negatives`` highest rows of other labels that score from ``low`` to ``high`` percent of
    it, ranked from 1. Of equal scores the smaller key comes first.

    Components count as floor(``scale`` * x). Rows without a key, label or vector, or with a
    component that is null or not finite, take no part. Where vectors differ in length, the
    shorter one counts as zero beyond its end. Of rows that share a key one is used: that of
    the smallest label, then of the smallest vector by its bits.
    """
    kept = (rows.where(is_whole(F.col(vector)) & F.col(label).isNotNull() & F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.coalesce(F.expr(is_anchor), F.lit(False)).alias("anchor"), F.col(vector).alias("vector")))
    packed, shape = with_planes(kept, "vector", scale)
    packed = cut_lineage(packed.groupBy("id").agg(F.min(F.struct("label", "planes", "anchor")).alias("row")).select("id", "row.*"))
    n, asking = packed.agg(F.count("*"), F.count_if("anchor")).first()
    parts = max(-(-n // CANDIDATES), min(_PARTS, -(-n // _FEWEST)), 1)
    blocks = max(-(-asking // ANCHORS), 1)

    def cells(mine: str, of: int, others: int, step: int) -> list:
        """Every row goes to one part of its own side and to all of the other."""
        own = F.pmod(F.xxhash64(mine), F.lit(of)) * (others if step else 1)
        return ["*", F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"), own.alias("own")]

    def search(anchors: DataFrame, find, schema: str) -> DataFrame:
        candidates = packed.select("id", "label", "planes").select(*cells("id", parts, blocks, 1))
        asked = anchors.select(*cells("anchor_id", blocks, parts, 0)).withColumn("other", F.col("other") * blocks)
        cell = (F.col("own") + F.col("other")).cast("int").alias("cell")
        return (asked.select("*", cell).drop("own", "other").groupBy("cell")
                .cogroup(candidates.select("*", cell).drop("own", "other").groupBy("cell")).applyInArrow(find, schema))

    def ranked(found: DataFrame, by: list[str], score: str, tie: str, most: int) -> DataFrame:
        best = Window.partitionBy(*by).orderBy(F.desc(score), tie)
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)

    anchors = packed.where("anchor").select(F.col("id").alias("anchor_id"), "label", "planes")
    near = ranked(search(anchors, _positives(shape, positives), "anchor_id long, positive_id long, positive_score long"),
                  ["anchor_id"], "positive_score", "positive_id", positives)
    # at most ``positives`` for each anchor
    lists = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = search(cut_lineage(anchors.join(lists, "anchor_id")), _negatives(shape, negatives, low, high),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
