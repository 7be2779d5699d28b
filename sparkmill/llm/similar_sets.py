"""Near copies by the Jaccard similarity of their word n-grams, found by a prefix-filtered join.

If every text lists its n-grams rarest first, two similar texts share several near the start, in
their prefixes. Texts that share fewer with all others are similar to none. A prefix n-gram that several texts hold puts them all into the group of its
longest text. Groups are few, as the n-grams that near copies share mostly lead to the same
longest text. Within a group three filters come before a pair is compared in full:

- length: the shorter text must have enough n-grams;
- position: those shared in the prefix, with all after it, must be enough;
- suffix: so must they with what can match after the prefix, by counts of n-grams in 16 classes.

A pair that shares several groups is compared in the first one only, and not at all if links
found before join it already. Texts with equal n-grams are compared once, however many there
are. Groups too large for a task are cut into parts, and every pair of parts is a task's work.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.components import connected_components
from sparkmill.llm.text import LOWER, broadcast_if_small, mix, ragged, span_hashes, spans, text_blocks
from sparkmill.workspace import cut_lineage, run_dir

#: n-grams are numbers of 48 bits. While they are sorted, 10 bits above them tell the text and
#: 6 bits how frequent they are.
_GRAM_BITS, _LEVEL_BITS, _TEXTS = 48, 6, 1 << 10
_GRAM = np.uint64((1 << _GRAM_BITS) - 1)
#: Frequencies are counted in this many bins, sent in slices.
BINS, _SLICE = 1 << 22, 1 << 16
_PENDING = 1 << 22
#: n-grams from which a group is cut, into at most ``_PARTS`` parts while they fit a task. Every
#: text goes to as many tasks as its group has parts.
_CUT, _PARTS, _FIT = 1 << 19, 4, 1 << 22
_CLASSES = 16
#: Percent of a text's n-grams that it must share within the prefix. A higher value makes prefixes
#: longer, but leaves out more texts that share a few n-grams by chance.
SHARED = 10


def gram_sets(data: np.ndarray, offsets: np.ndarray, words: int, levels: np.ndarray | None = None
              ) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of at most ``_TEXTS`` texts, end to end, and how many each text has.
    They stand in the order of their ``levels``, then of their numbers."""
    starts, ends, first = spans(data, offsets)
    hashes = span_hashes(data, starts, ends, LOWER)
    n = np.diff(first)
    grams = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    at = ragged(first[:-1], grams)
    text = np.repeat(np.arange(len(n)), grams)
    length = np.minimum(n, words)[text]
    code = length.astype(np.uint64)
    for place in range(words):
        inside = place < length
        code = code * np.uint64(0x9E3779B97F4A7C15)
        code[inside] += hashes[at[inside] + place]
    code = mix(code) & _GRAM
    key = code | text.astype(np.uint64) << np.uint64(_GRAM_BITS + _LEVEL_BITS)
    if levels is not None:
        key |= levels[_bin(code)].astype(np.uint64) << np.uint64(_GRAM_BITS)
    key.sort()
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    key = key[new]
    return key & _GRAM, np.bincount((key >> np.uint64(_GRAM_BITS + _LEVEL_BITS)).astype(np.int64), minlength=len(n))


def _bin(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(_GRAM_BITS - BINS.bit_length() + 1)).astype(np.int64)


def _blocks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for rows, data, offsets in text_blocks(batch, text):
        for at in range(0, len(rows), _TEXTS):
            part = offsets[at:at + _TEXTS + 1]
            yield rows.slice(at, _TEXTS), data[part[0]:part[-1]], part - part[0]


def least_shared(n: np.ndarray) -> np.ndarray:
    """How many n-grams of its prefix a text of ``n`` must share with a similar one of no more."""
    return np.maximum(1, n * SHARED // 100)


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its ``n`` n-grams, the rarest ones, make up a text's prefix. If the rarest k that
    two similar texts share are followed by all others they share, they lie this early in both."""
    return n - -(-n * percent // 100) + least_shared(n)


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """For every text how many n-grams it has, with two checksums of them; and in further rows
    each task's counts of n-grams by bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, pending = np.zeros(BINS, np.uint32), []

        def add() -> None:
            if pending:
                np.add(counts, np.bincount(_bin(np.concatenate(pending)), minlength=BINS), out=counts, casting="unsafe")
                pending.clear()

        for batch in batches:
            for rows, data, offsets in _blocks(batch, "text"):
                grams, n = gram_sets(data, offsets, words)
                pending.append(grams)
                if sum(map(len, pending)) > _PENDING:
                    add()
                ends = np.cumsum(n)
                sums = []
                for salt in (1, 2):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(salt << 60)))])
                    sums.append(pa.array((total[ends] - total[ends - n]).view(np.int64)))
                none = pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n), *sums, *none], names=names)
        add()
        slices = [i for i in range(BINS // _SLICE) if counts[i * _SLICE:(i + 1) * _SLICE].any()]
        packed = [zlib.compress(counts[i * _SLICE:(i + 1) * _SLICE].tobytes(), 1) for i in slices]
        none = pa.nulls(len(slices), pa.int64())
        yield pa.RecordBatch.from_arrays([none] * 4 + [pa.array(slices, pa.int32()), pa.array(packed, pa.binary())], names=names)

    names = ["id", "n", "sum1", "sum2", "slice", "counts"]
    return docs.mapInArrow(run, "id long, n long, sum1 long, sum2 long, slice int, counts binary")


def _levels(counts: DataFrame) -> np.ndarray:
    """How frequent the n-grams of every bin are, on a logarithmic scale."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(x), np.uint32).astype(np.int64) for x in table.column("counts").to_pylist())
        level = np.minimum(2 * np.log2(total + 1), (1 << _LEVEL_BITS) - 1).astype(np.uint8)
        return pa.table({"slice": table.column("slice")[:1], "levels": pa.array([level.tobytes()], pa.binary())})

    out = np.zeros(BINS, np.uint8)
    for at, levels in counts.groupBy("slice").applyInArrow(add, "slice int, levels binary").collect():  # one byte a bin
        out[at * _SLICE:(at + 1) * _SLICE] = np.frombuffer(levels, np.uint8)
    return out


def _prefixes(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in _blocks(batch, "text"):
                grams, n = gram_sets(data, offsets, words, levels)
                most = np.where(n > 0, prefix_length(n, percent), 0)
                taken = grams[ragged(np.cumsum(n) - n, most)].astype(np.int64)
                text = np.repeat(np.arange(len(n)), most)
                yield pa.RecordBatch.from_arrays([pa.array(taken), rows.column("id").take(pa.array(text)), pa.array(n[text])],
                                                 names=["gram", "id", "n"])

    return docs.mapInArrow(run, "gram long, id long, n long")


def _with_sets(docs: DataFrame, words: int, levels: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in _blocks(batch, "text"):
                grams, n = gram_sets(data, offsets, words, levels)
                six = grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()  # 48 bits
                ends = 6 * np.cumsum(n)
                sets = pa.array([six[b - 6 * k:b] for b, k in zip(ends.tolist(), n.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("groups"), sets], names=["id", "groups", "grams"])

    return docs.mapInArrow(run, "id long, groups array<long>, grams binary")


def similar_pairs(sets: list[np.ndarray], parts: np.ndarray, earlier: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of one group, directly or through others. Sets are in
    the common order of their n-grams. If there are two ``parts``, only pairs across them are
    looked at; and none that share a number in ``earlier``."""
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    n, sets, parts = n[order], [sets[i] for i in order], parts[order]
    known = np.unique(np.concatenate(sets), return_inverse=True)[1]
    first = np.cumsum(n) - n
    ahead = prefix_length(n, percent)
    is_ahead = np.arange(len(known)) - np.repeat(first, n) < np.repeat(ahead, n)
    prefix, suffix = known[is_ahead], known[~is_ahead]
    ahead_at, after_at = (np.concatenate([[0], np.cumsum(k)]) for k in (ahead, n - ahead))
    text = np.repeat(np.arange(len(n)), n)
    classes = np.bincount(text * _CLASSES + known % _CLASSES, minlength=len(n) * _CLASSES).reshape(-1, _CLASSES)
    late = np.bincount(text[~is_ahead] * _CLASSES + suffix % _CLASSES, minlength=len(n) * _CLASSES).reshape(-1, _CLASSES)
    before = [set(earlier[i].tolist()) for i in order]
    across = parts.min() != parts.max()
    root, held, links = np.arange(len(n)), np.zeros(len(known) + 1, np.int64), []
    last = np.searchsorted(n, 100 * n // percent, "right")
    for x in range(len(n) - 1):
        low, high = x + 1, last[x]
        if low >= high:
            continue
        mine = known[first[x]:first[x] + n[x]]
        held[mine] = 1
        shared = np.concatenate([[0], np.cumsum(held[prefix[ahead_at[low]:ahead_at[high]]])])
        at = ahead_at[low:high + 1] - ahead_at[low]
        shared = shared[at[1:]] - shared[at[:-1]]
        need = -(-percent * (n[x] + n[low:high]) // (100 + percent))
        able = (shared > 0) & (shared + n[low:high] - ahead[low:high] >= need) & (root[low:high] != root[x])
        if across:
            able &= parts[low:high] != parts[x]
        y = np.flatnonzero(able)
        y = y[shared[y] + np.minimum(classes[x], late[low + y]).sum(1) >= need[y]]
        if before[x]:
            y = y[[before[x].isdisjoint(before[low + i]) for i in y]]
        if len(y):
            lengths = after_at[low + y + 1] - after_at[low + y]
            total = np.concatenate([[0], np.cumsum(held[suffix[ragged(after_at[low + y], lengths)]])])
            ends = np.cumsum(lengths)
            y = low + y[shared[y] + total[ends] - total[ends - lengths] >= need[y]]
            links += [(order[x], order[i]) for i in y]
            root[np.isin(root, root[y])] = root[x]
        held[mine] = 0
    return links


def _link_cells(percent: int):
    def link(cells: pa.Table) -> pa.RecordBatch:
        cell = cells.column("cell").to_numpy()
        edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
        ids, parts = cells.column("id").to_numpy(), cells.column("part").to_numpy()
        raw, earlier = cells.column("grams").to_pylist(), cells.column("earlier").to_pylist()
        found = []
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                sets = []
                for six in raw[a:b]:
                    wide = np.zeros((len(six) // 6, 8), np.uint8)
                    wide[:, :6] = np.frombuffer(six, np.uint8).reshape(-1, 6)
                    sets.append(wide.view("<u8")[:, 0])
                pairs = similar_pairs(sets, parts[a:b], [np.array(e, np.int64) for e in earlier[a:b]], percent)
                found += [(ids[a + x], ids[a + y]) for x, y in pairs]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells come one after the other; the last of a batch may go on in the next."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            cell = batch.column("cell")
            begun = pc.index(cell, cell[-1]).as_py()
            if begun or held and held[-1].column("cell")[-1] != cell[-1]:
                yield link(pa.Table.from_batches([*held, batch.slice(0, begun)]))
                held = []
            held.append(batch.slice(begun))
        if held:
            yield link(pa.Table.from_batches(held))

    return run


def similar_links(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``a, b``: links that join all similar texts of ``docs`` (``id, text``), directly or
    through others."""
    spark = docs.sparkSession
    path = run_dir(spark, "prefixes")
    _prefixes(docs, words, percent, levels).write.parquet(path)
    prefixes = spark.read.parquet(path)
    longest = F.max(F.col("n") * F.lit(1 << 32) + F.pmod(F.xxhash64("id"), F.lit(1 << 32)))
    shared = prefixes.groupBy("gram").agg(longest.alias("group"), F.count("*").alias("texts")).where("texts > 1")
    members = prefixes.join(shared.select("gram", "group"), "gram").groupBy("id").agg(
        F.max("n").alias("n"), F.count("*").alias("shared"), F.collect_set("group").alias("groups"))  # one for each prefix n-gram at most
    shortest = F.ceil(F.col("n") * percent / 100)  # of the texts that may be similar
    members = cut_lineage(members.where(F.col("shared") >= F.floor(shortest * SHARED / 100)).select("id", "n", F.explode("groups").alias("group")))
    alone = members.groupBy("group").agg(F.count("*").alias("texts")).where("texts = 1")
    members = cut_lineage(members.join(alone, "group", "left_anti").groupBy("id").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list("group")).alias("groups")))
    total = F.sum("n")
    parts = F.greatest(F.ceil(total / _FIT), F.least(F.lit(_PARTS), F.ceil(total / _CUT))).cast("int")
    large = broadcast_if_small(members.select("n", F.explode("groups").alias("group")).groupBy("group")
                               .agg(parts.alias("parts")).where("parts > 1"), 1_000_000)
    sets = _with_sets(docs.join(broadcast_if_small(members.select("id", "groups"), 1_000_000), "id"), words, levels)
    rows = (sets.select("id", "grams", "groups", F.posexplode("groups").alias("place", "group"))
            .select("id", "grams", "group", F.slice("groups", F.lit(1), F.col("place")).alias("earlier"))
            .join(large, "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    cell = F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("cell")
    return (rows.select(cell, "id", "part", "earlier", "grams").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_link_cells(percent), "a long, b long"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    Texts are compared as sets of word n-grams, A-Z made small; one of fewer words is a single
    n-gram. Two texts are linked if the n-grams they share are at least ``percent`` percent of
    all that either has. ``component_id`` is the smallest key that links reach, the row's own
    included. Texts without words, and null, have no n-grams and stand alone. ``key`` is a
    whole number and should be unique; rows that share one count as one document.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    made = cut_lineage(_summaries(docs, words))
    levels = _levels(made.where("slice IS NOT NULL"))
    texts = made.where("slice IS NULL").select("id", "n", "sum1", "sum2")
    same = ["n", "sum1", "sum2"]
    distinct = cut_lineage(texts.where("n > 0").groupBy(*same).agg(F.min("id").alias("first")))
    copies = texts.join(distinct, same, "left").where("first IS NULL OR id <> first").select("id")
    rest = docs.where("id IS NOT NULL").join(broadcast_if_small(copies), "id", "left_anti")
    roots = connected_components(similar_links(rest, words, percent, levels)).withColumnRenamed("node", "first")
    # written out first, so that Spark can split the join below where many texts are equal
    names = cut_lineage(distinct.join(roots, "first", "left").select(*same, F.coalesce("root", "first").alias("component")))
    return texts.join(names, same, "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                                                  F.coalesce("component", "id").alias("component_id"))
