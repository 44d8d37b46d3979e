"""Dealing a corpus into shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked there.  The
rank divided by the source's size spreads every source evenly over [0, 1), so
sorting by it interleaves the sources in proportion, and cutting that order
into equal stretches gives each shard the corpus's own mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.ranks import with_place
from cartwise.session import new_run_dir

SHARDS = 24
SEED = 23


def interleaved_shards(spark: SparkSession, rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with the ``shard`` each goes to and its ``slot`` there, both from 0.

    ``rows`` has a column ``source``; NULL is a source of its own.  Shards
    differ by one row at most.  Equal rows are interchangeable, so the same
    rows always give the same table.  Columns named shard or slot are replaced.
    """
    folder = new_run_dir(spark, "shards")
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    mixed = F.xxhash64(F.lit(seed), *columns)
    rows.select(F.struct(*columns).alias("row"), F.col("source"), mixed.alias("shuffled")).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    n = stored.count()

    even = (F.col("shuffled").bitwiseAND(2**52 - 1)) / F.lit(2.0**52)
    ranked = with_place(stored, n, even, ["shuffled", "row"], ["source"], "rank")
    sizes = stored.groupBy("source").agg(F.count("*").alias("source_rows")).withColumnRenamed("source", "ranked_source")
    ranked = ranked.join(sizes, F.col("source").eqNullSafe(F.col("ranked_source"))).select(
        "row", "source", "shuffled", ((F.col("rank") + 0.5) / F.col("source_rows")).alias("fraction"))
    placed = with_place(ranked, n, F.col("fraction"), ["source", "shuffled", "row"], [], "place")
    return placed.withColumn("shard", F.expr(f"int(place * {shards} div {max(n, 1)})")).select(
        *(F.col("row").getField(c).alias(c) for c in columns), "shard",
        F.expr(f"place - (bigint(shard) * {n} + {shards - 1}) div {shards}").alias("slot"))
