"""Reliability tables and WARP unseen top-k against brute force on small made-up inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sparkmill.operators import metrics
from sparkmill.plans import ratings


def test_reliability_matches_brute_force(spark):
    rnd = random.Random(4)
    rows = [(rnd.random(), float(rnd.random() < 0.4)) for _ in range(300)]
    rows += [(1.0, 1.0), (0.0, 0.0), (0.1, 1.0), (None, 1.0), (0.5, None)]
    df = spark.createDataFrame(rows, "probability double, label double")
    got = {r["bin"]: r for r in metrics.reliability(df).collect()}
    bins = {}
    for p, y in rows:
        if p is None or y is None:
            continue
        bins.setdefault(min(int(p * 10), 9), []).append((p, y))
    assert set(got) == set(bins)
    total = sum(len(v) for v in bins.values())
    ece = 0.0
    for b, vals in bins.items():
        mean_p = sum(p for p, _ in vals) / len(vals)
        rate = sum(y for _, y in vals) / len(vals)
        r = got[b]
        assert r["rows"] == len(vals)
        assert r["mean_probability"] == pytest.approx(mean_p)
        assert r["observed_rate"] == pytest.approx(rate)
        assert r["p_low"] == pytest.approx(b / 10) and r["p_high"] == pytest.approx((b + 1) / 10)
        assert r["p_low"] <= r["mean_probability"] <= r["p_high"]
        ece += len(vals) / total * abs(rate - mean_p)
    assert all(r["calibration_error"] == pytest.approx(ece) for r in got.values())


def test_warp_top_unseen_includes_bias(spark):
    # made-up factors: item 3 has the highest bias and wins for a user with zero factors
    users = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, -1.0])], "user_id long, factors array<double>")
    items = spark.createDataFrame([(1, [1.0, 0.0], 0.0), (2, [0.0, 1.0], 0.2), (3, [-1.0, 1.0], 0.5),
                                   (4, [2.0, 0.0], -0.1)], "item_id long, factors array<double>, bias double")
    seen = spark.createDataFrame([(2, 4)], "user_id long, item_id long")
    got = ratings.warp_top_unseen(users, items, seen, users.select("user_id"), k=2).collect()
    rows = {(r["user_id"], r["rank"]): (r["item_id"], r["score"]) for r in got}
    u = {1: np.array([0.0, 0.0]), 2: np.array([1.0, -1.0])}
    it = {1: (np.array([1.0, 0.0]), 0.0), 2: (np.array([0.0, 1.0]), 0.2), 3: (np.array([-1.0, 1.0]), 0.5),
          4: (np.array([2.0, 0.0]), -0.1)}
    for user, vec in u.items():
        scores = sorted(((-(vec @ f + b), i) for i, (f, b) in it.items() if (user, i) != (2, 4)))[:2]
        for rank, (neg, item) in enumerate(scores, start=1):
            assert rows[(user, rank)] == (item, pytest.approx(-neg))


def test_threshold_table_matches_brute_force(spark):
    rnd = random.Random(9)
    rows = [(rnd.random(), float(rnd.random() < 0.3)) for _ in range(200)]
    rows += [(0.5, 1.0), (0.5, 0.0), (None, 1.0), (0.9, None)]
    df = spark.createDataFrame(rows, "probability double, label double")
    cuts = [0.1, 0.5, 0.95, 1.0]
    got = {r["threshold"]: r for r in metrics.threshold_table(df, cuts).collect()}
    data = [(p, y) for p, y in rows if p is not None and y is not None]
    actual = sum(1 for _, y in data if y == 1.0)
    for t in cuts:
        pp = sum(1 for p, _ in data if p > t)
        tp = sum(1 for p, y in data if p > t and y == 1.0)
        r = got[t]
        assert (r["predicted_positive"], r["true_positive"], r["actual_positive"]) == (pp, tp, actual)
        prec = tp / pp if pp else None
        rec = tp / actual if actual else None
        assert r["precision"] == (pytest.approx(prec) if prec is not None else None)
        assert r["recall"] == pytest.approx(rec)
        if prec and rec:
            assert r["f1"] == pytest.approx(2 * prec * rec / (prec + rec))
        else:
            assert r["f1"] is None


def test_threshold_table_on_no_rows(spark):
    df = spark.createDataFrame([], "probability double, label double")
    rows = metrics.threshold_table(df, [0.5]).collect()
    assert [(r["threshold"], r["predicted_positive"], r["precision"]) for r in rows] == [(0.5, 0, None)]
