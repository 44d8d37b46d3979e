"""Run folders published by commit markers.

A job that replaces a set of outputs writes them into a fresh run folder and
then writes one small commit marker.  Readers take the latest committed run.
A run that fails midway leaves no marker, so readers never see a mix of old
and new outputs, and nothing earlier is deleted or overwritten: replacing
means publishing a newer run.  Old runs can be expired by a retention job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_RUNS = "runs"


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


class Run:
    """One run's output folder under ``root``, visible to readers once committed."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.path = f"{self.root}/{_RUNS}/{self.run_id}"

    def path_for(self, *parts: str) -> str:
        """Location of one output of this run."""
        return "/".join([self.path, *parts])

    def commit(self) -> None:
        """Publish this run: write its commit marker."""
        marker = self.spark.createDataFrame([(self.run_id,)], "run_id string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{_COMMITS}/{self.run_id}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The id of the latest committed run under ``root``, or None."""
    try:
        markers = spark.read.schema("run_id string").json(f"{root.rstrip('/')}/{_COMMITS}/*")
    except AnalysisException:
        return None
    row = markers.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def latest_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Location of one output of the latest committed run; raises when none exists."""
    run_id = latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return Run(spark, root, run_id).path_for(*parts)


def latest_committed(spark: SparkSession, parent: str) -> str | None:
    """The last sub-folder of ``parent``, by name, whose Spark write committed; None without one.

    Spark writes a folder's ``_SUCCESS`` file only when the whole write has
    committed.  Listings hide that file, but reading it by its explicit path
    tells whether it exists, so a folder left by an interrupted write is
    skipped.  Folders are tried from the newest on, and the first that is
    committed ends the search.
    """
    try:
        files = spark.read.format("binaryFile").load(f"{parent.rstrip('/')}/*/part-*")
    except AnalysisException:
        return None
    folders = files.select(F.regexp_extract("path", r"^(.*)/[^/]+$", 1).alias("folder")).distinct()
    newest = None
    while True:
        older = folders if newest is None else folders.where(F.col("folder") < newest)
        newest = older.agg(F.max("folder")).first()[0]
        if newest is None:
            return None
        try:
            spark.read.text(f"{newest}/_SUCCESS")
        except AnalysisException:
            continue
        return newest
