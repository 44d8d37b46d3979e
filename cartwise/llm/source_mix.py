"""Mixing of sources to target weights by balanced sampling.

Every source gets a share of the mix by its weight.  A source that must give
more than it holds is taken whole, up to twice; the fractional rest is a sample
in which each document has the same chance.  The cube method draws it: chances
move, three documents at a time, along a direction that leaves the expected
words and the expected number of documents unchanged, until they are 0 or 1.
Samples then match both totals closely, where plain random draws would not.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import new_run_dir

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
# Documents whose chances one task moves together.
BLOCK = 20_000
# Documents left for the landing: every way to settle them is tried.
LANDING = 12


def source_targets(sizes: Sequence[float], weights: Iterable[float], share: float = MIX_SHARE, most: float = MAX_REPEATS) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    No source gives more than ``most`` times its size; what it cannot give is
    dealt again among the others.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(list(weights), float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = share * sizes.sum()
    while open_.any():
        dealt = np.where(open_, left * weights / weights[open_].sum(), 0)
        full = open_ & (dealt > most * sizes)
        if not full.any():
            targets[open_] = dealt[open_]
            break
        targets[full] = most * sizes[full]
        left, open_ = left - targets[full].sum(), open_ & ~full
    return targets.tolist()


def moved_chances(chances: list[float], sizes: list[float], draw: random.Random, land: bool) -> list[float]:
    """Move the chances of documents to 0 or 1, keeping expected words and count.

    At most two chances stay between.  ``land`` settles all: it holds back the
    last few documents and takes those that bring the words nearest to what
    was expected.
    """
    chances = list(chances)
    active: list[int] = []

    def move(direction: Sequence[float]) -> None:
        up = down = float("inf")
        for k, d in zip(active, direction):
            if d:
                room, back = (1 - chances[k], chances[k]) if d > 0 else (chances[k], 1 - chances[k])
                up, down = min(up, room / abs(d)), min(down, back / abs(d))
        step = up if draw.random() * (up + down) < down else -down
        for k, d in zip(active, direction):
            moved = chances[k] + step * d
            chances[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active[:] = [k for k in active if 0 < chances[k] < 1]

    for k, chance in enumerate(chances[:-LANDING] if land else chances):
        if 0 < chance < 1:
            active.append(k)
        while len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            move((b - c, c - a, a - b) if a != b or b != c else (1, -1, 0))
    if land:
        last = [k for k, chance in enumerate(chances) if 0 < chance < 1]
        ways = np.array(list(itertools.product((0.0, 1.0), repeat=len(last))))
        off = np.abs((ways - [chances[k] for k in last]) @ np.array([sizes[k] for k in last], float))
        for k, chance in zip(last, ways[off.argmin()].tolist()):
            chances[k] = chance
    return chances


def balanced_copies(spark: SparkSession, units: DataFrame) -> DataFrame:
    """How often the mix takes each document: ``units`` with source_size, target and copies.

    ``units`` holds (id, source, size); ids need not be unique, and NULL is a
    source of its own, last in order.  Sources are dealt WEIGHTS in code point
    order.  Copies are whole numbers from 0 to MAX_REPEATS; the same units give
    the same copies.  One row per source passes through the driver.
    """
    folder = new_run_dir(spark, "source-mix")
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source")).collect()
    weights = (WEIGHTS[k % len(WEIGHTS)] for k in range(len(totals)))
    targets = source_targets([t["source_size"] for t in totals], weights)
    # From an Arrow table, since a list of rows would start more Python workers on every executor.
    plan = spark.createDataFrame(pa.table({
        "of_source": pa.array([t["source"] for t in totals], pa.string()),
        "source_size": pa.array([t["source_size"] for t in totals], pa.int64()),
        "target": pa.array(targets, pa.float64())}))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    pending = units.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of_source"))).select(
        "id", "source", "size", "source_size", "target", F.floor(times).alias("whole"),
        (times - F.floor(times)).alias("chance"), F.xxhash64(F.lit(SEED), "id", "size").alias("place"))
    n, before, settled, level = units.count(), float("inf"), [], 0
    while True:
        # Of many small sources a block holds too few documents each to move their chances.
        # A source then has two open documents per earlier block at most and is settled whole.
        blocks = max(1, round(n / BLOCK)) if 2 * n <= before else 1
        block = F.expr(f"pmod(xxhash64(place, {level}), {blocks})").alias("block")
        pending.groupBy("source", block).applyInPandas(_settle(blocks == 1), pending.schema).write.parquet(f"{folder}/{level}")
        moved = spark.read.parquet(f"{folder}/{level}")
        settled.append(moved.where("chance in (0, 1)"))
        if blocks == 1:
            break
        # Each block leaves two open chances at most.
        pending, level = moved.where("chance not in (0, 1)"), level + 1
        n, before = pending.count(), n
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out.select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("bigint").alias("copies"))


def mixed_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` (with text and source) as the mix takes them: each row 0 to MAX_REPEATS times."""
    path = f"{new_run_dir(spark, 'mixed-documents')}/numbered"
    # Written once, so that every row keeps its number.
    documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")).write.parquet(path)
    numbered = spark.read.parquet(path)
    copies = balanced_copies(spark, numbered.select("id", "row.source", word_count("row.text").alias("size")))
    taken = numbered.join(copies.where("copies > 0").select("id", F.col("copies").cast("int")), "id")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def word_count(text: str) -> Column:
    """Stretches between ASCII white space in a text column; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _settle(land: bool):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "size"], kind="stable")
        draw = random.Random(int(rows["place"].iloc[0]))
        rows["chance"] = moved_chances(rows["chance"].tolist(), rows["size"].tolist(), draw, land)
        return rows
    return settle
