"""Cluster numbers compared from a weighted sample."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from sparkmill.operators.clusters import clustering_costs, fit_centers, weighted_sample
from sparkmill.plans import census_models as cm


def vectors(spark, rows):
    return (spark.createDataFrame([(n, [float(v) for v in r]) for n, r in enumerate(rows)], "id long, x array<double>")
            .select("id", array_to_vector("x").alias("features")))


def test_weights_stand_for_all_points(spark):
    rng = np.random.default_rng(3)
    points = vectors(spark, np.concatenate([rng.normal(0, 1, (8000, 2)), [[500, 500]] * 3]))
    sample = weighted_sample(points, "id", size=1000)
    drawn, total, far = sample.agg(F.count("*"), F.sum("weight"),
                                   F.sum(F.when(vector_to_array("features")[0] > 400, F.col("weight")))).first()
    assert drawn < 1200 and abs(total - 8003) < 800
    assert far == pytest.approx(3)  # points that far away are always drawn
    assert weighted_sample(points, "id", size=20_000).where("weight <> 1").count() == 0


def test_costs_equal_brute_force(spark):
    rows = np.random.default_rng(4).integers(0, 9, (200, 3))
    centers = {2: [[1.0, 1, 1], [7, 7, 7]], 3: [[0.0, 0, 0], [4, 4, 4], [99, 99, 99]]}
    got = clustering_costs(vectors(spark, rows), centers)
    for k, own in centers.items():
        distance = ((rows[:, None] - np.array(own)[None]) ** 2).sum(2)
        sizes = np.bincount(distance.argmin(1), minlength=k)
        assert got[k] == (pytest.approx(distance.min(1).sum()), sizes.min())


def test_repeated_points_give_few_clusters(spark):
    points = vectors(spark, [[1, 2]] * 50)
    centers = fit_centers(weighted_sample(points, "id"), [3])
    assert clustering_costs(points, centers)[3][0] == 0


def test_elbow_costs_are_close_to_full_fits(spark, sf001):
    points = cm.kmeans_points(spark, sf001).persist()
    sample = weighted_sample(points, "record_id", size=3000)
    ks = [3, 5, 8]
    costs = clustering_costs(points, fit_centers(sample, ks))
    for k in ks:
        assert costs[k][0] <= 1.02 * cm.fit_kmeans(points, k=k).summary.trainingCost
        assert costs[k][1] > 0
    points.unpersist()
