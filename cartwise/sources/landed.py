"""Taking in only what has landed since the last run.

A job that keeps something per input row (a copy, a count, a profile) stores it
in parts: each run adds a part made from the files that earlier runs have not
seen.  A manifest in the run folder lists every input file with its size, its
time of change and the part that holds its rows.  It is published with the run,
so a run that fails leaves no trace and the next one takes its files again.

If a file that was taken in has since changed or vanished, for example because
the landing folder was compacted, the parts of its table no longer match.  The
table is then taken in whole again, so nothing counts twice or is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import stored
from cartwise.sources.lake import Run, latest_run
from cartwise.sources.tables import read_table, table_path

_MANIFEST = "_files"
_FILE = ["table_name", "path", "modified", "length"]


@dataclass(frozen=True)
class Landed:
    """What a run finds of one table.

    ``rows`` are those of the files not taken in yet, None without any.
    ``parts`` are the ids of all runs whose parts make up the table, this run's
    among them if there are new files.
    """

    rows: DataFrame | None
    parts: list[str]


def _listing(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One row per file of a table.  Only names are listed; no content is read."""
    files = spark.read.format("binaryFile").load(table_path(root, table))
    return files.select(F.lit(table).alias("table_name"), "path", F.col("modificationTime").alias("modified"), "length")


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest of the latest published run under ``root``, or None."""
    last = latest_run(spark, root)
    if last is None:
        return None
    try:
        return spark.read.parquet(Run(spark, root, last).path_for(_MANIFEST))
    except AnalysisException:
        return None


def take_in(run: Run, source_root: str, tables: tuple[str, ...]) -> dict[str, Landed]:
    """Compare the files of ``tables`` with the last manifest under the run's root and write the new one.

    The driver receives the names of the new files and of the parts, which are
    far fewer than the file names that Spark lists there for any read.
    """
    spark = run.spark
    listing = None
    for table in tables:
        files = _listing(spark, source_root, table)
        listing = files if listing is None else listing.unionByName(files)
    # Written before it is compared, so a file that lands meanwhile waits for the next run.
    listing = stored(listing, run.path_for("_listing"))
    before = _manifest(spark, run.root)
    if before is None:
        manifest = listing.withColumn("part", F.lit(run.run_id))
    else:
        outdated = [r[0] for r in before.join(listing, _FILE, "left_anti").select("table_name").distinct().collect()]
        valid = before.where(~F.col("table_name").isin(outdated))
        manifest = listing.join(valid, _FILE, "left").withColumn("part", F.coalesce("part", F.lit(run.run_id)))
    manifest = stored(manifest, run.path_for(_MANIFEST))
    parts = {t: [] for t in tables}
    for row in manifest.select("table_name", "part").distinct().orderBy("part").collect():
        parts[row["table_name"]].append(row["part"])
    new = {t: [] for t in tables}
    for row in manifest.where(F.col("part") == run.run_id).select("table_name", "path").collect():
        new[row["table_name"]].append(row["path"])
    return {t: Landed(_rows(spark, source_root, t, new[t]), parts[t]) for t in tables}


def _rows(spark: SparkSession, root: str, table: str, files: list[str]) -> DataFrame | None:
    """The rows of the new files, under the table's own schema; the other files stay closed."""
    if not files:
        return None
    # With the base path, folders such as day=2026-03-01 between it and a file still give columns.
    reader = spark.read.schema(read_table(spark, root, table).schema).option("basePath", root)
    return reader.parquet(*files)


def part_paths(run: Run, parts: list[str], *name: str) -> list[str]:
    """Where the named output of each part lies."""
    return [Run(run.spark, run.root, part).path_for(*name) for part in parts]
