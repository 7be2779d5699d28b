"""Where jobs put the files they make: models, scored tables, checkpoints.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir``, so every executor and a restarted driver can read
what was written. Each run takes a fresh sub-folder, so a run never
overwrites or deletes anything it did not make itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir``, or else from the folder already set on
    the SparkContext. On a local master with neither, a fresh folder under the
    system temp directory is taken and set on the context, which is what tests
    and single-machine runs need. On a cluster the folder must be configured,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running this job")
    folder = tempfile.mkdtemp(prefix="sparkmill-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty-to-be folder for one run of job ``name`` (not created yet)."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared folder so later stages and retries start from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_report(spark: SparkSession, name: str, report: dict, folder: str | None = None) -> str:
    """Log a job's report (metrics, model sizes) and write it as one JSON line.

    The report goes to ``folder`` or to a new run folder in the shared
    checkpoint folder; the path is returned.
    """
    import json
    import logging

    text = json.dumps(report, default=float, sort_keys=True)
    logging.getLogger("sparkmill").info("%s: %s", name, text)
    path = folder or os.path.join(run_dir(spark, name), "report")
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return path
