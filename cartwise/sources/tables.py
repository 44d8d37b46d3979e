"""Reading the raw tables.

The six raw tables live under one location, one Parquet dataset per table
named ``<table>.parquet``.  The location may be any Hadoop-compatible URI.
Reads are lazy: nothing is scanned until an action, so filters and column
selections placed later reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartwise import schemas


def table_path(root: str, table: str) -> str:
    """Location of one raw table under ``root``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Lazily read one raw table; raises ``AnalysisException`` when absent."""
    return spark.read.parquet(table_path(root, table))


def try_read_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The raw table, or None when it cannot be read (absent or not a table)."""
    try:
        return read_table(spark, root, table)
    except AnalysisException:
        return None
