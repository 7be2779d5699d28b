"""Generic file sources and sinks: CSV, text lines, named views and exports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with a header row.

    Pass ``schema`` in production: inference costs an extra pass over the
    file and can change types from one delivery to the next.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        # without enforceSchema a header that does not fit the schema is an error
        return reader.option("enforceSchema", False).schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as one row per line, in a ``value`` column."""
    return spark.read.text(path)


def read_input(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a job's input: CSV with a header when the path ends in ``.csv``, text lines when it
    ends in ``.txt``, else Parquet. A CSV header must name the columns of ``schema`` in order."""
    if path.endswith(".txt"):
        return read_text(spark, path)
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def read_newest(spark: SparkSession, path: str, column: str) -> tuple[DataFrame | None, int]:
    """The rows under the highest number of partition ``column`` and that number; (None, -1) if
    nothing has been written to ``path``."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None, -1
        raise
    newest = rows.agg({column: "max"}).first()[0]
    return rows.where(rows[column] == newest).drop(column), newest


def register_table(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` as a temporary view and return the table read back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize(df: DataFrame) -> DataFrame:
    """Cache ``df`` and force it once, for reuse across several model fits.

    Callers release it with ``unpersist()`` when the fits are done.
    """
    df = df.persist()
    df.count()
    return df


def flatten_vectors(df: DataFrame) -> DataFrame:
    """Turn every ML vector column into ``array<double>`` so that any writer accepts it."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, VectorUDT):
            cols.append(vector_to_array(df[field.name]).alias(field.name))
        else:
            cols.append(df[field.name])
    return df.select(*cols)


def export_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: list[str] | tuple[str, ...] = ()) -> str:
    """Write scored rows to ``path`` (which must not exist yet) and return the path.

    Vectors are flattened to arrays first. CSV cannot hold arrays, so array
    columns are written as JSON text there.
    """
    from pyspark.sql import functions as F

    out = flatten_vectors(df)
    if fmt == "csv":
        out = out.select(*[
            F.to_json(out[f.name]).alias(f.name) if isinstance(f.dataType, T.ArrayType) else out[f.name]
            for f in out.schema.fields
        ])
    writer = out.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
