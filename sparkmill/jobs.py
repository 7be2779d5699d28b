r"""Command-line entry for the batch and streaming jobs.

    python -m sparkmill.jobs train-income --input census.parquet --output out/ --seed 100
    python -m sparkmill.jobs ingest-census --input census.parquet --output out/
    python -m sparkmill.jobs score-census --input census.parquet --model out/ --output scores/
    python -m sparkmill.jobs ingest-prices --input metro_prices.parquet --output out/
    python -m sparkmill.jobs search-posts --input posts.parquet --lexicon opinion_lexicon.parquet --output out/
    python -m sparkmill.jobs train --input loans.csv --kind tree --label paid --key loan_id \
        --categories region,purpose --numbers amount,rate --settings '{"maxDepth": 3}' --output model/
    python -m sparkmill.jobs score --input new_loans.csv --model model/ --output scores/
    python -m sparkmill.jobs import-csv --input people.csv --columns "id long, age int" --key id --output people/
    python -m sparkmill.jobs stream-census --landing in/ --model out/ --output scores/ --checkpoint ck/

Inputs that end in .csv are read as CSV with a header, others as Parquet.
Output folders must not exist yet; the session comes from the environment
(``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import json
import os

from pyspark.sql import SparkSession

from sparkmill.sources.files import export_table, read_input


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkmill.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("train-income", help="fit, report and save the census income model")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--seed", type=int, default=100)
    p = sub.add_parser("ingest-census", help="clean census responses and quarantine invalid ones")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("score-census", help="score clean census responses with a saved model")
    p.add_argument("--input", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("ingest-prices", help="clean the population and price export")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("search-posts", help="search posts for a term and score their sentiment")
    p.add_argument("--input", required=True)
    p.add_argument("--lexicon", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--term", default="deeplearning")
    p = sub.add_parser("train", help="fit and save a classifier or regressor on any table")
    for name in ("input", "output", "kind", "label", "key"):
        p.add_argument(f"--{name}", required=True)
    p.add_argument("--categories", default="", help="text columns, separated by commas")
    p.add_argument("--numbers", default="", help="numeric columns, separated by commas")
    p.add_argument("--settings", default="{}", help="settings of the learner as JSON")
    p = sub.add_parser("score", help="score a table with a saved model")
    for name in ("input", "model", "output"):
        p.add_argument(f"--{name}", required=True)
    p = sub.add_parser("import-csv", help="import a CSV file against declared columns and refuse damaged records")
    for name in ("input", "output", "key"):
        p.add_argument(f"--{name}", required=True)
    p.add_argument("--columns", required=True, help='names and types, such as "id long, age int"')
    p = sub.add_parser("stream-census", help="score census deliveries as they arrive")
    p.add_argument("--landing", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when idle")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sparkmill-{args.job}").getOrCreate()
    if args.job == "train-income":
        from sparkmill.plans.census_models import train_income_model

        print(json.dumps(train_income_model(spark, args.input, args.output, args.seed), default=float))
    elif args.job == "ingest-census":
        from sparkmill.plans.census import ingest_census

        print(json.dumps(ingest_census(spark, args.input, args.output)))
    elif args.job == "score-census":
        from sparkmill.plans.census import clean_census
        from sparkmill.plans.census_models import batch_score
        from sparkmill.sources.tables import CENSUS_SCHEMA

        clean = clean_census(read_input(spark, args.input, CENSUS_SCHEMA), keep=("source_file",))
        print(batch_score(spark, clean, args.model, args.output))
    elif args.job == "ingest-prices":
        from sparkmill.plans.prices import ingest_prices

        print(json.dumps(ingest_prices(spark, args.input, args.output)))
    elif args.job == "search-posts":
        from sparkmill.plans.posts import search_and_score
        from sparkmill.sources.tables import OPINION_LEXICON_SCHEMA

        lexicon = read_input(spark, args.lexicon, OPINION_LEXICON_SCHEMA)
        print(search_and_score(spark, args.input, lexicon, args.output, args.term))
    elif args.job == "train":
        from sparkmill.plans.learners import train_model

        columns = [[c for c in names.split(",") if c] for names in (args.categories, args.numbers)]
        print(json.dumps(train_model(read_input(spark, args.input), args.output, args.kind, args.label, args.key,
                                     *columns, **json.loads(args.settings))))
    elif args.job == "score":
        from sparkmill.plans.learners import score_table

        print(export_table(score_table(read_input(spark, args.input), args.model), args.output))
    elif args.job == "import-csv":
        from pyspark.sql import functions as F
        from pyspark.sql.types import StructType

        from sparkmill.sources.csv_import import import_csv

        records = import_csv(spark, args.input, StructType.fromDDL(args.columns), args.key, args.output)
        print(json.dumps(records.agg(F.count("*").alias("records"), F.count("reason").alias("refused")).first().asDict()))
    elif args.job == "stream-census":
        from sparkmill.streaming.jobs import score_census_stream

        queries = score_census_stream(spark, args.landing, args.model, args.output,
                                      os.path.join(args.output + "_quarantine"), args.checkpoint,
                                      available_now=not args.continuous)
        if args.continuous:
            spark.streams.awaitAnyTermination()
        print(json.dumps([q.name or q.id for q in queries], default=str))


if __name__ == "__main__":
    main()
