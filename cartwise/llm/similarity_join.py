"""Exact similarity join of documents by their word shingles, in the metric space of Jaccard distance.

A document's set holds its distinct runs of five words.  Two documents link
when their sets share THRESHOLD_PERCENT of what they hold together, which is to
say that their distance is at most RADIUS.  No link is missed.

Pivots tell documents apart only where distances differ, and nearly all pairs
of texts have nothing in common: they are all one apart.  So the space is first
cut where no link can cross:

1. Equal sets become one.  Sets that share too few of their first shingles with
   any other set cannot link and are done.
2. Of the others, those that share one of their rarest shingles may link; what
   hangs together in this way is a region.  Links never leave a region.

Inside a region, the distances to a few pivot documents do the work:

3. A region too big for one task picks pivots.  Every set belongs to the cell of
   its nearest pivot and is linked with the pivots in reach.  Sets that are not
   yet in the region's main group visit each cell whose members can be in reach
   by the triangle inequality.
4. A region, or a cell with its visitors, is joined by pivots again: a set in
   reach of a pivot is in its group, and only sets outside the largest group
   need to become pivots themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.near_duplicates import shingles, text_key
from cartwise.llm.slices import in_slices, in_small_batches
from cartwise.session import new_run_dir, stored

THRESHOLD_PERCENT = 80
RADIUS = 1 - THRESHOLD_PERCENT / 100
# Sets are first compared by so many shingles more than one common one needs, per hundred of their own.
MORE_PERCENT = 6
# Shingles that one task holds at once; regions above this are cut into cells.
TOGETHER = 2**21
PIVOTS = 16

_SETS = "node bigint, shingles array<bigint>"


def similar_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row per row of (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the own one
    included.  Rows without words are linked with nothing.  A NULL ``doc_id``
    never names a group that has another id.  Repeated rows are copies of each
    other.  An empty table gives an empty result.
    """
    folder = new_run_dir(spark, "similarity-join")

    def step(rows: DataFrame, name: str) -> DataFrame:
        return stored(rows, f"{folder}/{name}")

    keyed = in_small_batches(documents).select("doc_id", "text", text_key().alias("text_key"))
    rows = step(keyed.mapInArrow(
        _first_shingles, "doc_id bigint, text_key binary, set_key binary, size bigint, first array<bigint>"), "rows")
    nodes = step(rows.where("size > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("first").alias("first"),
        F.min(F.struct("text_key", "doc_id")).alias("one")).withColumn("node", F.monotonically_increasing_id()), "nodes")

    able = _with_company(step, nodes)
    wanted = step(nodes.join(able, "node", "left_semi").select("node", "one"), "able")
    # Of several copies of a text only one is read; a repeated row still brings its set twice.
    same = (F.col("text_key") == F.col("one.text_key")) & F.col("doc_id").eqNullSafe(F.col("one.doc_id"))
    sets = step(keyed.join(wanted, same).select("node", "text").mapInArrow(_as_sets, _SETS).dropDuplicates(["node"]), "sets")
    regions = connected_components(spark, step(_rare_company(step, sets), "company"))
    placed = step(sets.join(regions.select("node", F.col("component").alias("region")), "node"), "regions")
    links = _joined(spark, step, placed)

    groups = nodes.select("set_key", "node", "first_id").join(connected_components(spark, links), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(named, "component").select("set_key", "component_id")
    return rows.select("doc_id", "set_key", F.col("size").alias("n_shingles")).join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def least_common(size: np.ndarray | Column) -> np.ndarray | Column:
    """Shingles that a set of this size shares with each set it links with, at least."""
    return (THRESHOLD_PERCENT * size + 99 - (THRESHOLD_PERCENT * size + 99) % 100) / 100


def _first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each text's set and keep the first of its shingles, in the order of their hashes.

    Sets that link have ``least_common`` shingles in common, so they meet
    several times among the shingles kept here.
    """
    for batch in in_slices(batches):
        own = [shingles(text.as_py()) for text in batch["text"]]
        first = [s[:len(s) - int(least_common(len(s))) + MORE_PERCENT * len(s) // 100 + 1].view(np.int64) for s in own]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array([hashlib.md5(s).digest() for s in own]),
             pa.array([len(s) for s in own], pa.int64()), pa.array(first, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "set_key", "size", "first"])


def _with_company(step: Callable, nodes: DataFrame) -> DataFrame:
    """The nodes that share as many of their first shingles with others as each link asks for."""
    first = nodes.select("node", "size", F.explode("first").alias("shingle"))
    # Stored before the join, so that a shingle of very many sets can be dealt to several tasks.
    often = step(first.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle"), "first-often")
    # The smallest set that this one can link with asks for the fewest.
    needed = F.floor(MORE_PERCENT * least_common(F.col("size")) / 100) + 1
    return first.join(often, "shingle").groupBy("node", "size").agg(F.count("*").alias("n")).where(F.col("n") >= needed).select("node")


def _as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        own = [shingles(text.as_py()).view(np.int64) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(own, pa.list_(pa.int64()))], ["node", "shingles"])


def _rare_company(step: Callable, sets: DataFrame) -> DataFrame:
    """(a, b): links each set with one that shares a rare shingle, for every set that does.

    All sets order their shingles from rare to common.  Two sets that link
    share one among the first ``size - least_common + 1`` of each.
    """
    every = sets.select("node", F.size("shingles").cast("bigint").alias("size"), F.explode("shingles").alias("shingle"))
    often = step(every.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "often")
    shared = every.join(often, "shingle").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    # Shingles of one set only come first in the order.
    places = F.greatest(F.size("shared") - least_common(F.col("size")) + 1, F.lit(0)).cast("int")
    rare = step(shared.select("node", F.explode(F.slice("shared", F.lit(1), places)).alias("one")).select("node", "one.shingle"), "rare")
    tops = step(rare.groupBy("shingle").agg(F.min("node").alias("top"), F.count("*").alias("n")).where("n > 1"), "tops")
    return rare.join(tops, "shingle").where("node <> top").select(F.col("node").alias("a"), F.col("top").alias("b")).distinct()


def _joined(spark: SparkSession, step: Callable, placed: DataFrame) -> DataFrame:
    """(a, b): links that connect all sets of (node, shingles, region) that hang together by links."""
    weight = F.sum(F.size("shingles")).alias("weight")
    large = step(placed.groupBy("region").agg(weight).where(F.col("weight") > TOGETHER), "large")
    whole = placed.join(large, "region", "left_anti").select(
        "node", "shingles", F.col("node").alias("known"), F.array("region").alias("place"))
    links = step(_in_places(whole, _links, "a bigint, b bigint"), "links")
    if large.isEmpty():
        return links

    crowds = placed.join(large, "region").withColumn("block", _dealt("node", F.col("weight")))
    # One pivot from each of PIVOTS random parts of a region.
    pivots = crowds.groupBy("region", F.pmod(F.xxhash64("node"), F.lit(PIVOTS)).alias("part")).agg(
        F.min_by("node", F.xxhash64("node", F.lit(1))).alias("node")).select("region", "node")
    pivots = pivots.join(placed.select("node", "shingles"), "node").join(crowds.select("region", "block").distinct(), "region")
    to_measure = crowds.select("node", "shingles", F.lit(0).cast("bigint").alias("known"), F.array("region", "block").alias("place")).union(
        pivots.select("node", "shingles", F.lit(1).cast("bigint"), F.array("region", "block")))
    cells = step(_in_places(to_measure, _cells, "region bigint, node bigint, cell bigint, home boolean, linked boolean"), "cells")
    to_pivots = cells.where("linked").select(F.col("node").alias("a"), F.col("cell").alias("b"))

    groups = cells.where("home").select("region", "node").join(connected_components(spark, to_pivots), "node", "left").select(
        "region", "node", F.coalesce("component", "node").alias("known"))
    groups = step(groups, "groups")
    main = groups.groupBy("region", "known").agg(F.count("*").alias("n")).groupBy("region").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    visitors = cells.where("not home").join(groups.join(main, "region").where("known <> main").select("node"), "node", "left_semi")
    # Whoever is in the main group stays at home; cells that nobody visits only hold links known already
    # or links between their own open sets, which visit their own cell too.
    open_at_home = cells.where("home").join(groups.join(main, "region").where("known <> main").select("node"), "node", "left_semi")
    guests = visitors.union(open_at_home).select("region", "cell", "node")
    sized = placed.select("node", "shingles").join(groups.select("node", "known"), "node")
    hosts = _blocks(cells.where("home").select("region", "cell", "node"), sized, "host")
    guests = _blocks(guests, sized, "guest")
    meetings = hosts.select("region", "cell", "host").distinct().join(guests.select("region", "cell", "guest").distinct(), ["region", "cell"])
    place = F.array("region", "cell", "host", "guest").alias("place")
    met = hosts.join(meetings, ["region", "cell", "host"]).select("node", "shingles", "known", place).union(
        guests.join(meetings, ["region", "cell", "guest"]).select("node", "shingles", "known", place))
    across = step(_in_places(met, _links, "a bigint, b bigint"), "links-across")
    return links.union(to_pivots).union(across)


def _dealt(node: str, weight: Column) -> Column:
    """The part of a group that a node falls in, so that each part holds about TOGETHER shingles."""
    return F.pmod(F.xxhash64(node, F.lit(2)), F.ceil(weight / TOGETHER)).cast("bigint")


def _blocks(members: DataFrame, sized: DataFrame, name: str) -> DataFrame:
    """Members of cells with their sets, each cell dealt into blocks numbered in column ``name``."""
    rows = members.join(sized, "node")
    weights = rows.groupBy("region", "cell").agg(F.sum(F.size("shingles")).alias("weight"))
    return rows.join(weights, ["region", "cell"]).withColumn(name, _dealt("node", F.col("weight"))).drop("weight")


def _in_places(sets: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to the sets (node, shingles, known) of each place, all at once."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting = None, []
        for batch in in_slices(batches):
            places = batch["place"].to_pylist()
            cuts = [0, *(k for k in range(1, len(places)) if places[k] != places[k - 1]), len(places)]
            for start, end in zip(cuts, cuts[1:]):
                if places[start] != place and waiting:
                    yield function(place, Sets(waiting))
                    waiting = []
                place = places[start]
                waiting.append(batch.slice(start, end - start))
        if waiting:
            yield function(place, Sets(waiting))

    return sets.repartition("place").sortWithinPartitions("place").mapInArrow(apply, schema)


class Sets:
    """The sets of one place, ready to be compared with one of them at a time."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        self.nodes, self.known = table["node"].to_numpy(), table["known"].to_numpy()
        self.sizes = np.concatenate([b["shingles"].value_lengths().to_numpy() for b in batches]).astype(np.int64)
        every = np.concatenate([b["shingles"].flatten().to_numpy() for b in batches])
        _, self._shingles, times = np.unique(every, return_inverse=True, return_counts=True)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._marks = np.zeros(len(times), np.int64)
        #: How common a set's shingles are here: the middle of a crowd of copies has the most common ones.
        self.common = np.add.reduceat(times[self._shingles], self._starts) / self.sizes

    def shared_with(self, k: int) -> np.ndarray:
        """Shingles that each set shares with set ``k``."""
        own = self._shingles[self._starts[k]:self._starts[k] + self.sizes[k]]
        self._marks[own] = 1
        shared = np.add.reduceat(self._marks[self._shingles], self._starts)
        self._marks[own] = 0
        return shared


def _links(place: list[int], sets: Sets) -> pa.RecordBatch:
    """Connect the sets of one place that hang together; ``known`` names groups that already do."""
    _, group = np.unique(sets.known, return_inverse=True)
    waiting = np.ones(len(group), bool)
    while True:
        sizes = np.bincount(group[waiting], minlength=len(group))
        if np.count_nonzero(sizes) < 2:
            break
        # Pairs within the largest group need no look; all others meet a pivot.
        outside = waiting & (group != sizes.argmax()) if (sizes > 1).any() else waiting
        pivot = int(np.where(outside, sets.common, -1).argmax())
        waiting[pivot] = False
        shared = sets.shared_with(pivot)
        near = 100 * shared >= THRESHOLD_PERCENT * (sets.sizes + sets.sizes[pivot] - shared)
        group[np.isin(group, group[near])] = group[pivot]
    top = np.full(len(group), np.iinfo(np.int64).max)
    np.minimum.at(top, group, sets.nodes)
    top = top[group]
    other = top != sets.nodes
    return pa.RecordBatch.from_arrays([pa.array(sets.nodes[other]), pa.array(top[other])], ["a", "b"])


def _cells(place: list[int], sets: Sets) -> pa.RecordBatch:
    """The cell of each set's nearest pivot, and the other cells whose sets may be in reach."""
    pivots, members = np.flatnonzero(sets.known == 1), np.flatnonzero(sets.known == 0)
    pivots = pivots[np.argsort(sets.nodes[pivots])]
    shared = np.stack([sets.shared_with(int(k))[members] for k in pivots], 1)
    union = sets.sizes[members][:, None] + sets.sizes[pivots][None, :] - shared
    distance = 1 - shared / union
    home = distance.argmin(1)[:, None] == np.arange(len(pivots))[None, :]
    linked = 100 * shared >= THRESHOLD_PERCENT * union
    # A set in reach that lives with another pivot is nearer to that one; 1e-9 makes up for rounding.
    reached = distance <= distance.min(1)[:, None] + 2 * RADIUS + 1e-9
    row, column = np.nonzero(home | linked | reached)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(row), place[0])), pa.array(sets.nodes[members][row]), pa.array(sets.nodes[pivots][column]),
         pa.array(home[row, column]), pa.array(linked[row, column])], ["region", "node", "cell", "home", "linked"])
