"""The items whose sets of users overlap most, exactly, for every item.

Items are numbered and dealt into blocks. A task gets the item lists of all users who like
something in its block, adds up how often every other item stands beside each of its own, and
returns only the best ones, so no table of pairs is ever shuffled or stored. Lists are cut into
parts by item, which bounds what a task holds however long they are.

Users with few items come first: what they alone show is a lower bound of every similarity, and
so of each item's k-th best. Pairs below it are dropped as soon as they are counted.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.operators.recommend import dense_ids
from sparkmill.workspace import cut_lineage

#: Users with at most this many items are counted first.
LIGHT_ITEMS = 20
#: Most items of a part.
PART_ITEMS = 1_000_000
#: Most blocks of items, each of which gets a copy of its users' lists.
BLOCKS = 48
_ITEMS_PER_BLOCK = 500
_AT_ONCE = 1 << 22


class _Search(NamedTuple):
    """What is looked for: the ``k`` best of ``items`` (``item, size, floor``), dealt out in ``blocks`` and ``parts``."""

    items: DataFrame
    k: int
    blocks: int
    parts: int


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, one after the other, and where each list starts and ends."""
    lengths = np.concatenate([[0], *[c.value_lengths().to_numpy(zero_copy_only=False) for c in column.chunks]])
    values = [c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]
    return np.concatenate([np.zeros(0, np.int32), *values]), np.cumsum(lengths, dtype=np.int64)


def _beside(rows: np.ndarray, values: np.ndarray, starts: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Which values stand in the lists ``rows``, and how often."""
    lengths = starts[rows + 1] - starts[rows]
    ends = np.cumsum(lengths)
    if ends[-1] > _AT_ONCE and len(rows) > 1:  # a popular item: some of its users at a time
        total = np.zeros(kinds, np.int64)
        for some in np.split(rows, np.searchsorted(ends, np.arange(_AT_ONCE, ends[-1], _AT_ONCE))):
            if len(some):
                size = starts[some + 1] - starts[some]
                at = np.arange(size.sum()) + np.repeat(starts[some] - np.cumsum(size) + size, size)
                total += np.bincount(values[at], minlength=kinds)
    else:
        found = values[np.arange(ends[-1]) + np.repeat(starts[rows] - ends + lengths, lengths)]
        if len(found) * 16 < kinds:
            return np.unique(found, return_counts=True)
        total = np.bincount(found, minlength=kinds)
    other = np.flatnonzero(total)
    return other, total[other]


def _common(rows: DataFrame, search: _Search) -> DataFrame:
    """``a, b, common, similarity``: for each item ``a`` and part of the items its best ``b`` there
    among the users in ``rows`` (``user, item``), if they reach the ``floor`` of ``a``."""
    items, k, blocks, parts = search

    def count(key: tuple, lists: pa.Table, known: pa.Table) -> pa.Table:
        block, part = (x.as_py() for x in key)
        item, size, floor = (known.column(c).to_numpy() for c in ("item", "size", "floor"))
        own, there = item % blocks == block, item % parts == part
        most = int(item.max(initial=0))
        sizes, floors, others = np.zeros(most // blocks + 1), np.zeros(most // blocks + 1), np.zeros(most // parts + 1)
        sizes[item[own] // blocks], floors[item[own] // blocks] = size[own], floor[own]
        others[item[there] // parts] = size[there]
        values, starts = _lists(lists.column("items"))
        values //= parts
        mine, ends = _lists(lists.column("mine"))
        order = np.argsort(mine, kind="stable")
        users, mine = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[order], mine[order]
        first = np.flatnonzero(np.diff(mine, prepend=-1))
        found = []
        for a, fans in zip(mine[first].tolist(), np.split(users, first[1:])):
            b, common = _beside(fans, values, starts, len(others))
            similarity = common / (sizes[a // blocks] + others[b] - common)
            keep = (similarity >= floors[a // blocks]) & (b * parts + part != a)
            b, common, similarity = b[keep], common[keep], similarity[keep]
            if len(b) > k:
                keep = similarity >= np.partition(similarity, len(b) - k)[len(b) - k]
                b, common, similarity = b[keep], common[keep], similarity[keep]
                best = np.argsort(-similarity, kind="stable")[:k]  # ties stay in order of items
                b, common, similarity = b[best], common[best], similarity[best]
            found.append((np.full(len(b), a), b * parts + part, common, similarity))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 4
        return pa.table([pa.array(c.astype(t)) for c, t in zip(columns, (np.int32, np.int32, np.int64, np.float64))],
                        names=["a", "b", "common", "similarity"])

    block, part = F.col("item") % blocks, F.col("item") % parts
    mine = rows.groupBy("user", block.alias("block")).agg(F.collect_list("item").alias("mine"))
    lists = mine.join(rows.groupBy("user", part.alias("part")).agg(F.collect_list("item").alias("items")), "user")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    known = (items.select("*", block.alias("block"), every(parts).alias("part"))
             .union(items.select("*", every(blocks).alias("block"), part.alias("part"))))
    return (lists.select("block", "part", "mine", "items").groupBy("block", "part")
            .cogroup(known.groupBy("block", "part")).applyInArrow(count, "a int, b int, common long, similarity double"))


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_overlaps(likes: DataFrame, k: int = 10, user: str = "user_id", item: str = "item_id", light_items: int = LIGHT_ITEMS,
                 part_items: int = PART_ITEMS) -> DataFrame:
    """``item, rank, other, common, similarity``: for every item the ``k`` others with the highest
    Jaccard similarity of their users, ties by the smaller id. Items that share no user are not
    listed. Repeated rows count once; rows without a user or an item don't count."""
    likes = cut_lineage(likes.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna().distinct())
    names = cut_lineage(dense_ids(likes, "item"))
    rows = cut_lineage(likes.join(names, "item").select("user", F.col("_dense").alias("item")))
    sizes = cut_lineage(rows.groupBy("item").agg(F.count("*").cast("int").alias("size")))
    n = sizes.count()
    search = _Search(sizes.withColumn("floor", F.lit(0.0)), k, min(BLOCKS, math.ceil(n / _ITEMS_PER_BLOCK)) or 1,
                     math.ceil(n / part_items) or 1)
    light = rows.groupBy("user").agg(F.count("*").alias("n")).where(F.col("n") <= light_items)
    kth = _best(_common(rows.join(light, "user", "left_semi"), search), k).where(F.col("rank") == k)
    floors = cut_lineage(sizes.join(kth.select(F.col("a").alias("item"), F.col("similarity").alias("floor")), "item", "left")
                         .na.fill(0.0, ["floor"]))
    best = _best(_common(rows, search._replace(items=floors)), k)
    name = lambda column, to: names.select(F.col("_dense").alias(column), F.col("item").alias(to))
    return (best.join(name("a", "item"), "a").join(name("b", "other"), "b")
            .select("item", F.col("rank").cast("int"), "other", "common", "similarity"))
