"""Import of CSV exports against declared columns: good records become typed rows, damaged ones
are refused with a reason instead of turning into nulls."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_QUOTED = '"([^"]|"")*"'


def _reason(schema: StructType) -> Column:
    """Why a record was refused: its number of fields, or the first field that isn't of its type."""
    raw = F.col("_record")
    # separators inside quotes don't part fields
    fields = F.length(F.regexp_replace(F.regexp_replace(raw, _QUOTED, ""), "[^,]", "")) + 1
    texts = F.from_csv(raw, ", ".join(f"`{i}` string" for i in range(len(schema))), {"escape": '"', "multiLine": "true"})
    wrong = [F.when((F.coalesce(texts[str(i)], F.lit("")) != "") & F.col(f"`{f.name}`").isNull(), F.lit(f"bad {f.name}"))
             for i, f in enumerate(schema)]
    return (F.when(raw.isNull(), None).when(fields < len(schema), "too few fields").when(fields > len(schema), "too many fields")
            .otherwise(F.coalesce(*wrong, F.lit("bad record"))))


def read_checked_csv(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """One row per record of a CSV file, or folder of files, whose header names the columns of
    ``schema``.

    Adds ``reason``, null for good records, and ``record``, the text of a refused one as received.
    Refused records keep only ``key``. Quoted text may hold separators, quotes (doubled) and line
    breaks. Blanks and case stay as they are; empty text is null.
    """
    whole = StructType([StructField(f.name, f.dataType) for f in schema] + [StructField("_record", StringType())])
    # all columns are parsed even if few are used, or else damage in the others would go unseen
    rows = (spark.read.schema(whole).option("header", True).option("multiLine", True).option("escape", '"')
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_record").option("columnPruning", False).csv(path))
    rows = rows.withColumn("reason", _reason(schema))

    def value(f: StructField) -> Column:
        got = F.nullif(F.col(f"`{f.name}`"), F.lit("")) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        return (got if f.name == key else F.when(F.col("reason").isNull(), got)).alias(f.name)

    return rows.select(*[value(f) for f in schema], "reason", F.col("_record").alias("record"))


def import_csv(spark: SparkSession, path: str, schema: StructType, key: str, out_dir: str) -> DataFrame:
    """Job: write good records to ``out_dir/rows`` as a typed table and refused ones, as received and
    with their reason, to ``out_dir/refused``. Returns all records with their reasons."""
    folder = os.path.join(out_dir, "checked")
    read_checked_csv(spark, path, schema, key).write.parquet(folder)
    checked = spark.read.parquet(folder)
    checked.where("reason IS NULL").drop("reason", "record").write.parquet(os.path.join(out_dir, "rows"))
    checked.where("reason IS NOT NULL").select(key, "reason", "record").write.parquet(os.path.join(out_dir, "refused"))
    return checked.drop("record")
