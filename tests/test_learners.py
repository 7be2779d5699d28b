"""Models on any table, trained from CSV and applied from the command line."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sparkmill import jobs
from sparkmill.plans.learners import train_model
from sparkmill.sources.files import export_table


def _loans(spark, n=400):
    """Made-up loans: those of at most 50 in the north are repaid; some values are missing."""
    amount = (F.col("loan_id") * 37 % 100).cast("int")
    region = F.when(F.col("loan_id") % 3 == 0, "south").otherwise("north")
    return spark.range(n).withColumnRenamed("id", "loan_id").select(
        "loan_id", F.when(F.col("loan_id") % 50 != 7, amount).alias("amount"),
        F.when(F.col("loan_id") % 50 != 8, region).alias("region"),
        F.when((amount <= 50) & (region == "north"), "yes").otherwise("no").alias("paid"))


def test_train_and_score_csv_from_the_command_line(spark, tmp_path, capsys):
    source = export_table(_loans(spark), str(tmp_path / "loans.csv"), "csv")
    model, scores = str(tmp_path / "out"), str(tmp_path / "scores")
    jobs.main(["train", "--input", source, "--kind", "tree", "--label", "paid", "--key", "loan_id",
               "--categories", "region", "--numbers", "amount", "--settings", '{"maxDepth": 3}', "--output", model])
    assert json.loads(capsys.readouterr().out)["accuracy"] > 0.9
    unlabelled = export_table(_loans(spark).drop("paid"), str(tmp_path / "new.csv"), "csv")
    jobs.main(["score", "--input", unlabelled, "--model", model, "--output", scores])
    scored = spark.read.parquet(scores)
    assert scored.columns == ["loan_id", "amount", "region", "predicted"] and scored.count() == 400
    wrong = scored.join(_loans(spark).select("loan_id", "paid"), "loan_id").where("paid <> predicted").count()
    assert wrong < 20


def test_regressor_and_unknown_kind(spark, tmp_path):
    table = _loans(spark).withColumn("rate", F.coalesce("amount", F.lit(0)) * 2.0 + 1)
    report = train_model(table.where("amount is not null"), os.path.join(tmp_path, "linear"), "linear", "rate", "loan_id",
                         [], ["amount"])
    assert report["rmse"] == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError, match="unknown kind"):
        train_model(table, os.path.join(tmp_path, "none"), "oracle", "rate", "loan_id", [], ["amount"])
