"""Overlapping audiences against brute force, and rating predictions. All likes and ratings are
made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import overlap
from sparkmill.operators.overlap import top_overlaps
from sparkmill.operators.rating_model import RatingModel, fit_ratings
from sparkmill.plans import ratings


def brute_force(likes: set[tuple[int, int]], k: int) -> set[tuple]:
    fans: dict[int, set[int]] = {}
    for user, item in likes:
        fans.setdefault(item, set()).add(user)
    out = set()
    for a, mine in fans.items():
        found = [(len(mine & other) / len(mine | other), b, len(mine & other)) for b, other in fans.items() if b != a and mine & other]
        for rank, (similarity, b, common) in enumerate(sorted(found, key=lambda x: (-x[0], x[1]))[:k], 1):
            out.add((a, rank, b, common, similarity))
    return out


@pytest.mark.parametrize("light, part", [(50, 500), (4, 7), (0, 3)])
def test_overlaps_equal_brute_force(spark, light, part):
    rng = random.Random(light)
    likes = {(user, min(int(rng.expovariate(0.06)), 90)) for user in range(150) for _ in range(rng.randrange(1, 12))}
    likes |= {(1000, item) for item in range(91)}  # one user likes everything
    rows = spark.createDataFrame([*likes, *list(likes)[:40], (None, 3), (5, None)], "user_id long, item_id long")
    assert {tuple(r) for r in top_overlaps(rows, 4, light_items=light, part_items=part).collect()} == brute_force(likes, 4)
    assert not top_overlaps(rows.limit(0)).count()


def test_pairs_that_cannot_rank_are_never_made(spark, monkeypatch):
    # many small groups, six movies that all of them like, and a user who likes everything
    likes = [(g * 20 + u, g * 20 + i) for g in range(30) for u in range(20) for i in range(12)]
    likes += [(u, 9000 + i) for u in range(600) for i in range(6)]
    likes += [(5000, i) for i in {i for _, i in likes}]
    made, counted = [], overlap._common
    monkeypatch.setattr(overlap, "_common", lambda rows, part: made.append(counted(rows, part)) or made[-1])
    table = spark.createDataFrame(likes, "user_id long, item_id long")
    assert {tuple(r) for r in overlap.top_overlaps(table, 5).collect()} == brute_force(set(likes), 5)
    assert made[1].count() and not made[1].where("a < 9000 AND b >= 9000").count()


def test_users_who_like_much_make_no_table_of_pairs(spark, monkeypatch):
    likes = {(u, i) for u in range(3) for i in range(u, 700, u + 1)}
    made, counted = [], overlap._common
    monkeypatch.setattr(overlap, "_common", lambda rows, search: made.append(counted(rows, search)) or made[-1])
    table = spark.createDataFrame([*likes], "user_id long, item_id long")
    assert {tuple(r) for r in overlap.top_overlaps(table, 3).collect()} == brute_force(likes, 3)
    assert max(pairs.count() for pairs in made) <= 3 * 700


def test_predictions_find_planted_tastes(spark):
    rng = random.Random(3)
    rate = lambda u, i: min(5.0, max(0.5, 3 + (1.2 if u % 2 == i % 2 else -1.2) + (0.5 if i < 10 else 0) + rng.gauss(0, 0.2)))
    rows = [(u, i, rate(u, i), rng.random() < 0.8) for u in range(80) for i in range(40)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, rating double, train boolean")
    model = fit_ratings(table.where("train").select("user_id", "item_id", "rating"))
    error = model.predict(table.where("NOT train")).agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    assert error < 0.5


def test_unknown_ids_get_what_is_known(spark, tmp_path):
    rows = [(u, i, 5.0 if i == 1 else 2.0) for u in range(10) for i in range(1, 4)]
    fit_ratings(spark.createDataFrame(rows, "user_id long, item_id long, rating double")).save(str(tmp_path / "model"))
    model = RatingModel.load(spark, str(tmp_path / "model"))
    pairs = spark.createDataFrame([(99, 99), (99, 1), (0, 99), (None, 2)], "user_id long, item_id long")
    got = {(r["user_id"], r["item_id"]): r["prediction"] for r in model.predict(pairs).collect()}
    assert got[99, 99] == pytest.approx(3.0) and got[99, 1] > 3.5 and got[None, 2] < 3
    assert len(got) == 4 and all(2 <= p <= 5 for p in got.values())


def test_no_ratings_give_no_prediction(spark):
    none = spark.createDataFrame([], "user_id long, item_id long, rating double")
    pair = spark.createDataFrame([(1, 2)], "user_id long, item_id long")
    assert fit_ratings(none).predict(pair).first()["prediction"] is None


def test_held_out_ratings_are_predicted_better_than_by_the_mean(spark, sf001):
    got = ratings.rating_prediction(spark, sf001).persist()
    latest = ratings.split_pairs(ratings.latest_ratings(ratings.read_movie_ratings(spark, sf001)))
    want = latest.where("split = 'test'").select("user_id", "item_id", "rating")
    assert not got.select(want.columns).exceptAll(want).count() and got.count() == want.count()
    mean = latest.where("split = 'train'").agg(F.avg("rating")).first()[0]
    error = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    ours, plain = got.agg(error(F.col("prediction")), error(F.lit(mean))).first()
    assert ours < 0.97 * plain
