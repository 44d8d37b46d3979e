"""Reports as named catalog tables, queryable with SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent, with its tables stored under ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Save each DataFrame as ``database.name``, replacing a table of that name.

    Every call stores its tables in a new folder under ``location``, so files
    that another application left there never stand in the way.  Returns one
    row per table with its row count, read back by name with SQL.
    """
    folder = f"{location.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").option("path", f"{folder}/{name}").saveAsTable(f"`{database}`.`{name}`")
    counts = [
        spark.sql(f"SELECT count(*) AS row_count FROM `{database}`.`{name}`").select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
