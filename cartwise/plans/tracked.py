"""Reports over stored summaries that each run extends with newly landed rows only.

The summary of a row set is small and merges with others.  A run summarises the
files that landed since the last one, stores that as its own part and reports
from the parts of all runs (see ``cartwise.sources.landed``).  Run a job again
with the same state folder to extend what is there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators import feeds, trends
from cartwise.plans.inputs import Inputs
from cartwise.session import work_root
from cartwise.sources.lake import Run
from cartwise.sources.landed import part_paths, take_in

LINE_TABLES = (schemas.LINES_PRIOR, schemas.LINES_TRAIN)


def extended_summaries(
    spark: SparkSession, root: str, state_root: str, tables: tuple[str, ...], summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarise what has landed in ``tables`` since the last run; return the summaries of all runs.

    ``table_name`` says which table a summary belongs to.
    """
    run = Run(spark, state_root)
    paths = []
    for table, landed in take_in(run, root, tables).items():
        if landed.rows is not None:
            summary = summarise(landed.rows).withColumn("table_name", F.lit(table))
            summary.write.mode("errorifexists").parquet(run.path_for("summaries", table))
        paths += part_paths(run, landed.parts, "summaries", table)
    run.commit()
    return spark.read.parquet(*paths)


def trending_products(spark: SparkSession, root: str, state_root: str, k: int = 20) -> DataFrame:
    """Each week's products that sold most above their usual level."""
    weekly = extended_summaries(spark, root, state_root, LINE_TABLES, trends.weekly_demand)
    return trends.trending_products(weekly, Inputs(spark, root).products, k)


def daily_feed_profile(spark: SparkSession, root: str, state_root: str) -> DataFrame:
    """Rows, NULLs and different values to date for every column of the landed tables, by day."""
    tables = (schemas.ORDERS, *LINE_TABLES)
    return feeds.running_profile(extended_summaries(spark, root, state_root, tables, feeds.day_profile))


# Jobs over a table location, with state in the session's work area.

def trending_products_at(spark: SparkSession, root: str) -> DataFrame:
    """Trending products of the lines under ``root``."""
    return trending_products(spark, root, f"{work_root(spark)}/weekly_demand")


def daily_feed_profile_at(spark: SparkSession, root: str) -> DataFrame:
    """Daily profile of the orders and lines under ``root``."""
    return daily_feed_profile(spark, root, f"{work_root(spark)}/feed_profile")
