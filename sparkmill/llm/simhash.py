"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's fingerprint takes each of its 64 bits from the majority of its word shingles'
hashes, so similar texts differ in few bits. Fingerprints within ``bits`` of each other are
linked, and linked ones form groups.

Of ``bits`` + 1 bands of a fingerprint, two linked ones agree in at least one. Each band has a
vantage-point tree whose every level parts fingerprints by their Hamming distance, within the
band, from that level's vantage point. As the distance to search in that band is zero, the
triangle bound leaves one child on every level, and linked fingerprints meet in a leaf. Leaves
are the shards; one that is too large for a task is cut into parts, and every pair of parts
becomes a shard. Within a shard, trees over all 64 bits part the fingerprints at the median
distance from a vantage point, and only those near the boundary are compared across it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.components import connected_components
from sparkmill.llm.text import add_columns, broadcast_if_small
from sparkmill.workspace import cut_lineage

LEVELS = 6
SHARD_ROWS = 50_000
LEAF_ROWS = 10_000
_DIRECT = 96


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The fingerprint of a text, its capitals A-Z made small; zero without words. A text of
    fewer words than a shingle is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:].tolist()
    counts, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(last), 1 << 14):
        hashes = [hashed(joined[a:b], 42) for a, b in zip(starts[i:i + (1 << 14)].tolist(), last[i:i + (1 << 14)])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = 4, text: str = "text", cleared: bool = False) -> DataFrame:
    """Add ``simhash``, the fingerprint as a long. Null is an empty text."""

    def run(data: np.ndarray, offsets: np.ndarray) -> list:
        raw, at = data.tobytes(), offsets.tolist()
        return [np.array([fingerprint(raw[a:b], shingle) for a, b in zip(at, at[1:])], np.uint64).view(np.int64)]

    return add_columns(docs, "simhash long", run, text, cleared)


class Links:
    """Groups points while links between them come in, without keeping the links."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def link_near(points: np.ndarray, bits: int, links: Links) -> None:
    """Link all pairs of fingerprints that differ in at most ``bits`` bits, by a
    vantage-point tree."""
    work = [(np.arange(len(points)), None)]
    while work:
        a, b = work.pop()  # pairs within a, or between a and b
        other = a if b is None else b
        if not len(a) or not len(other):
            continue
        vantage = points[a[len(a) // 2]]
        from_a = np.bitwise_count(points[a] ^ vantage).astype(np.int64)
        from_b = from_a if b is None else np.bitwise_count(points[b] ^ vantage).astype(np.int64)
        middle = int(np.median(from_a))
        near_a, near_b = from_a <= middle, from_b <= middle
        rim_a, rim_b = near_a & (from_a > middle - bits), near_b & (from_b > middle - bits)
        out_a, out_b = ~near_a & (from_a <= middle + bits), ~near_b & (from_b <= middle + bits)
        crossing = rim_a.sum() * out_b.sum() + (0 if b is None else out_a.sum() * rim_b.sum())
        parted = near_a.sum() * near_b.sum() + (~near_a).sum() * (~near_b).sum() + crossing
        if len(a) * len(other) <= _DIRECT ** 2 or parted > 0.9 * len(a) * len(other):
            for i in range(0, len(a), 256):  # too few, or too alike, for the tree to part them
                for j in range(0, len(other), 4096):
                    part, rest = a[i:i + 256], other[j:j + 4096]
                    x, y = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[rest]) <= bits)
                    links.add(part[x], rest[y])
        elif b is None:
            work += [(a[near_a], None), (a[~near_a], None), (a[rim_a], a[out_a])]
        else:
            work += [(a[near_a], b[near_b]), (a[~near_a], b[~near_b]), (a[rim_a], b[out_b]), (a[out_a], b[rim_b])]


def _link_shard(bits: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("leaf", kind="stable")
        leaf, points = rows["leaf"].to_numpy(), rows["simhash"].to_numpy().view(np.uint64)
        first = np.flatnonzero(np.diff(leaf, prepend=leaf[0] - 1))
        sizes = np.diff(first, append=len(leaf))
        links = Links(len(points))
        small = np.repeat(sizes <= _DIRECT, sizes)
        for step in range(1, min(_DIRECT, int(sizes.max()))):  # leaves too small for a tree, all at once
            near = (leaf[step:] == leaf[:-step]) & small[step:]
            near &= np.bitwise_count(points[step:] ^ points[:-step]) <= bits
            at = np.flatnonzero(near)
            links.add(at, at + step)
        for at, size in zip(first[sizes > _DIRECT], sizes[sizes > _DIRECT]):
            own = Links(size)
            link_near(points[at:at + size], bits, own)
            links.add(np.arange(at, at + size), at + own.root)
        joined = np.flatnonzero(links.root != np.arange(len(points)))
        return pd.DataFrame({"a": points[joined].view(np.int64), "b": points[links.root[joined]].view(np.int64)})

    return link


def _leaves(bits: int, fingerprint_: Column) -> Column:
    """The leaf of each band's tree that holds a fingerprint."""
    edges = np.linspace(0, 64, bits + 2).astype(int)
    leaves = []
    for low, high in zip(edges, edges[1:]):
        band = ((1 << int(high - low)) - 1) << int(low)
        distances = []
        for level in range(LEVELS):
            vantage = xxhash.xxh64_intdigest(f"{low} {level}") & band
            signed = [x - (1 << 64) if x >> 63 else x for x in (vantage, band)]
            distances.append(F.bit_count(fingerprint_.bitwiseXOR(F.lit(signed[0])).bitwiseAND(F.lit(signed[1]))))
        leaves.append(F.xxhash64(F.lit(int(low)), *distances))
    return F.explode(F.array(*leaves))


def near_links(fingerprints: DataFrame, bits: int = 4) -> DataFrame:
    """``a, b``: links that join all distinct fingerprints (``simhash``) within ``bits`` bits
    of each other, directly or through others."""
    rows = fingerprints.select("simhash", _leaves(bits, F.col("simhash")).alias("leaf"))
    large = broadcast_if_small(rows.groupBy("leaf").count().where(F.col("count") > LEAF_ROWS)
                               .select("leaf", F.ceil(F.col("count") / LEAF_ROWS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("simhash"), parts)
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    cells = (rows.join(large, "leaf", "left").select("simhash", "leaf", part.alias("part"), other.alias("other"))
             .select("simhash", F.xxhash64("leaf", F.least("part", "other"), F.greatest("part", "other")).alias("leaf")))
    shards = max(1, -(-fingerprints.count() * (bits + 1) // SHARD_ROWS))
    return (cells.withColumn("shard", F.pmod("leaf", F.lit(shards))).groupBy("shard")
            .applyInPandas(_link_shard(bits), "a long, b long"))


def near_duplicates(docs: DataFrame, bits: int = 4, shingle: int = 4, key: str = "doc_id", text: str = "text"
                    ) -> DataFrame:
    """``key, simhash, component_id`` for every row of ``docs``, whose ``key`` must be unique:
    ``component_id`` is the smallest key in its group, its own if it stands alone. Texts
    without words share a fingerprint, and so a group. Equal fingerprints are compared once,
    however many texts have them."""
    prints = cut_lineage(with_fingerprint(docs.select(key, text), shingle, text, cleared=True))
    distinct = cut_lineage(prints.groupBy("simhash").agg(F.min(key).alias("first")))
    roots = connected_components(near_links(distinct, bits))
    stars = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = distinct.join(stars, distinct["simhash"] == stars["node"]).select("simhash", "first", "root")
    lowest = linked.groupBy("root").agg(F.min("first").alias("low"))
    groups = linked.join(lowest, "root").select(F.col("simhash").alias("_of"), "low")
    # written out first, so that Spark can split the join below where many texts share a fingerprint
    names = cut_lineage(distinct.join(groups, distinct["simhash"] == groups["_of"], "left").select(
        "simhash", F.coalesce("low", "first").alias("component_id")))
    return prints.join(names, "simhash").select(key, "simhash", "component_id")
