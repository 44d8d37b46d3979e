"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import new_run_dir, stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is its smallest node.

    Each round hangs every node's neighbours below the smallest of them, first
    the larger neighbours and then the smaller ones, until the table is a set
    of stars.  Every round is written to the shared work folder, so no round is
    computed twice and a lost executor costs only its own tasks.  Nodes are
    BIGINT; links with a NULL end and links from a node to itself are ignored.
    An empty table gives an empty result.
    """
    folder = new_run_dir(spark, "components")
    larger_first = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(larger_first.distinct(), f"{folder}/0")
    state, step = None, 0
    while (now := _state(edges)) != state:
        state, step = now, step + 1
        both = edges.union(edges.select("b", "a"))
        edges = stored(_hung(_hung(both, larger=True), larger=False), f"{folder}/{step}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _hung(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or else all) neighbours ``b`` of each ``a`` below the smallest of them."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
    joined = edges.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
    below = joined.where("b <> top").select(F.col("b").alias("a"), F.col("top").alias("b"))
    return below.union(least.select("a", "top")).where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the links: equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
