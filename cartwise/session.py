"""Shared working folders for jobs that write.

Jobs that persist tables, checkpoints or commit logs put them under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared by
all executors.  Every run takes a fresh sub-folder, so a run never deletes or
overwrites anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (one machine, as
    in tests), a fresh local folder is made and registered as the checkpoint
    folder.  On a cluster an absent setting is an error: a machine-local
    folder would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cartwise-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to ``path``, a new folder of this run, and read them back.

    ``partition_by`` names columns whose values get folders of their own.

    Steps that follow start from the written table, so nothing is computed
    twice and a lost executor costs only its own tasks.  The step's shuffle
    files go as soon as the table is written.
    """
    spark = rows.sparkSession
    before = spark.conf.get(_REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        rows.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)
    finally:
        spark.conf.set(_REMOVE_SHUFFLE_FILES, before)
    return spark.read.schema(rows.schema).parquet(path)
