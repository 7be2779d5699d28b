"""Ratings, recommendations and word vectors: error bounds, invariants and exact recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkmill.plans import ratings as r
from sparkmill.sources.tables import read_movie_ratings


def test_distinct_raters_error_bound(spark, sf001):
    rated = read_movie_ratings(spark, sf001).where("rating IS NOT NULL")
    exact = {x["item_id"]: x["n"] for x in rated.groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {x["item_id"]: x["approx_raters"] for x in r.item_distinct_raters_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for item, n in exact.items():
        if n <= 100:
            assert got[item] == n
        assert abs(got[item] - n) <= 0.05 * n + 1


def test_upsert_in_pieces_equals_whole(spark, odd):
    feed = read_movie_ratings(spark, odd)
    a, b = feed.randomSplit([0.5, 0.5], seed=3)
    merged = r.latest_from_versions(r.upsert_versions(r.upsert_versions(None, b), a))
    whole = r.latest_ratings(feed)
    assert sorted(merged.collect()) == sorted(whole.collect())


def test_top_recommendations_invariants(spark, sf001):
    split, train, recs = r.top_recommendations(spark, sf001)
    rows = recs.collect()
    seen = {(x["user_id"], x["item_id"]) for x in train.collect()}
    assert not any((x["user_id"], x["item_id"]) in seen for x in rows)
    by_user = {}
    for x in rows:
        by_user.setdefault(x["user_id"], []).append(x)
    assert set(by_user) == {u for u, _ in seen}
    for lst in by_user.values():
        lst.sort(key=lambda x: x["rank"])
        assert [x["rank"] for x in lst] == list(range(1, len(lst) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(lst, lst[1:]))


def test_eval_model_beats_popularity(spark, sf001):
    rows = {x["method"]: x for x in r.recommendation_eval(spark, sf001).collect()}
    assert rows["model"]["users"] == rows["popularity"]["users"]
    assert rows["model"]["precision_at_10"] > rows["popularity"]["precision_at_10"]


def test_grid_cell_equals_default_model_eval(spark, sf001):
    grid = r.recommendation_grid(spark, sf001, ranks=(10,), reg_params=(0.01,)).collect()
    model = [x for x in r.recommendation_eval(spark, sf001).collect() if x["method"] == "model"][0]
    assert len(grid) == 1 and grid[0]["is_best"]
    assert grid[0]["users"] == model["users"]
    assert grid[0]["precision_at_10"] == pytest.approx(model["precision_at_10"])
    assert grid[0]["recall_at_10"] == pytest.approx(model["recall_at_10"])
