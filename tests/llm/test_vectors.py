"""Hard negatives and clusters of whole-number vectors against plain versions. All vectors are
made up for these tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from sparkmill.llm import centroids, negatives
from sparkmill.llm.bit_planes import Shape, pack, unpack

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n: int, dimension: int = 64, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    middles = rng.normal(0, 0.2, (6, dimension))
    rows = [(i, (middles[i % 6] + rng.normal(0, 0.1, dimension)).astype(np.float32).tolist(), i % 5) for i in range(n)]
    odd = [None, [], [0.5] * (dimension - 1) + [None], [0.5] * (dimension - 1) + [math.nan], [math.inf] * dimension]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None), (n + 11, rows[3][1], 3)]


def whole(vector: list | None) -> list[int] | None:
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


def test_planes_hold_every_number():
    values = np.array([[-128, 127, 0, -1, 5, 6, 7, 8, 9], [1, 2, 3, 4, -5, -6, -7, -8, 100]])
    assert (unpack(pack(values, Shape(8, 2)))[:, :9] == values).all()


def test_scores_and_dot_products_are_exact():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-300, 300, (20, 64)), rng.integers(-300, 300, (30, 64))
    shape = Shape(10, 8)
    assert (negatives.scores(negatives.subset_sums(a), pack(b, shape)) == b @ a.T).all()
    words = [pack(x, shape).view(np.uint64) for x in (a, b)]
    assert (centroids.dot_products(*words) == a @ b.T).all()


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    able = [(i, w, label) for i, v, label in rows if label is not None and (w := whole(v)) is not None]
    found = set()
    for i, v, label in able:
        if i % every:
            continue
        score = {k: sum(x * y for x, y in zip(v, w)) for k, w, _ in able}
        order = sorted((k for k, _, _ in able if k != i), key=lambda k: (-score[k], k))
        labels = {k: x for k, _, x in able}
        for p in [k for k in order if labels[k] == label][:5]:
            hard = [k for k in order if labels[k] != label and 50 * score[p] <= 100 * score[k] <= 95 * score[p]][:3]
            found |= {(i, p, rank, k, score[p], score[k]) for rank, k in enumerate(hard, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    for name, value in (("CANDIDATES", 100), ("ANCHORS", 20), ("_BLOCK", 16)):  # many small parts
        monkeypatch.setattr(negatives, name, value)
    rows = vectors(600)
    table = spark.createDataFrame(rows + rows[:50], SCHEMA)  # repeated rows count once
    got = [tuple(r) for r in negatives.hard_negatives(table, "vec_id % 10 = 0").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, 10) and got


def test_hard_negatives_of_few_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.0], 2), (3, [0.9], 2), (4, [-1.0, 0.0], 1)]
    got = {tuple(r) for r in negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id = 0").collect()}
    assert got == {(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 3, 65536, 58880)}
    assert not negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id = 0").count()


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> dict[int, tuple]:
    kept = {i: w for i, v, _ in rows if v is not None and len(v) == 64 and (w := whole(v)) is not None}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    middles = [kept[i] for i in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(middles)), key=lambda c: (apart(v, middles[c]), c))
    for _ in range(rounds):
        groups = [[] for _ in middles]
        for v in kept.values():
            groups[nearest(v)].append(v)
        middles = [[sum(x) // len(g) for x in zip(*g)] if g else m for g, m in zip(groups, middles)]
    return {i: (c := nearest(v), apart(v, middles[c]), hashlib.sha256(",".join(map(str, middles[c])).encode()).hexdigest())
            for i, v in kept.items()}


@pytest.mark.parametrize("n", [0, 3, 400])
def test_clusters_equal_brute_force(spark, n):
    rows = vectors(400)[:n] if n < 400 else vectors(400)
    want = plain_clusters(rows, 12, 3)
    got = centroids.cluster(spark.createDataFrame(rows, SCHEMA), k=12, rounds=3).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in got} == want
    for row in got:
        assert row["inertia"] == sum(d for _, d, _ in want.values())
        assert row["cluster_inertia"] == sum(d for c, d, _ in want.values() if c == row["cluster"])


def test_components_too_large_for_exact_products_are_refused(spark):
    with pytest.raises(ValueError, match="too large"):
        centroids.cluster(spark.createDataFrame([(1, [1e30] * 64, 1)], SCHEMA))
