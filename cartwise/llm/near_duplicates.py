"""Near-duplicate documents by the likeness of their word shingles.

A document's set holds its distinct runs of five words.  Two documents are
linked when their sets' Jaccard similarity reaches the threshold; linked
documents form groups.

1. Each text gets a sketch: per register the smallest hash of its set, kept as
   a truncated logarithm.  Registers of a union are the larger of each pair,
   and two registers agree about as often as the sets' similarity.
2. Texts that agree in all registers of a band are candidates.  Members of a
   large band bucket first meet only the few texts that share most buckets
   with others: the middle of a crowd of copies.
3. The likelihood of the agreeing, larger and smaller registers estimates a
   candidate pair's similarity; pairs far below the threshold are dropped.
4. The rest is confirmed on the full sets of the whole texts.
5. Where a large bucket still holds several groups, its members meet again by
   their rarest shingles.  Two sets that reach the threshold always share one
   of those, so no link between the groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.slices import in_slices, in_small_batches
from cartwise.llm.word_hashes import distinct, run_hashes, word_hashes
from cartwise.session import new_run_dir, stored

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75

BANDS = 32
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
# Register scale: base of the logarithm and rate of the exponential hashes.
LOG_BASE = 1.001
RATE = 20.0
# Pairs estimated this far below the threshold are six standard errors away.
ESTIMATE_MARGIN = 0.25
# Buckets up to this size compare all their members.  Members of larger ones
# first meet this many of the most connected texts of their buckets.
SMALL_BUCKET = 16
CENTRES = 8
# Members compared with one copy of a centre's text.
MEMBERS_PER_CENTRE = 64
# Counters that tell common shingles from rare ones, filled from one text in so many.
COUNTERS = 2**18
TEXTS_PER_COUNTED = 8
# Texts are looked up among those whose key falls on a wanted one of so many marks.
MARKS = 2**16

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """The distinct 5-word runs of a text, as sorted hashes; a shorter text is one run.

    Letters A-Z are lower-cased first.  NULL and texts without words have none.
    """
    words = word_hashes((text or "").encode().lower())
    return distinct(run_hashes(words, min(SHINGLE_WORDS, max(len(words), 1))))


def registers(shingle_hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: one 16-bit register per hash function."""
    values = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    least = np.array([(values * m).min() for m in _MULTIPLIERS])
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(1 - np.log(exponential) / np.log(LOG_BASE), 0, 2**16 - 1).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of register rows, given the set sizes."""
    larger, smaller = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    most = np.minimum(share_a / share_b, share_b / share_a)
    similarity = most * np.linspace(0, 1, 101)[None, :]

    def differs(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (LOG_BASE - 1) / LOG_BASE) / np.log(LOG_BASE), 1e-12, 1)

    only_a, only_b = differs(share_a - share_b * similarity), differs(share_b - share_a * similarity)
    equal = np.clip(1 - only_a - only_b, 1e-12, 1)
    likelihood = larger * np.log(only_a) + smaller * np.log(only_b) + (REGISTERS - larger - smaller) * np.log(equal)
    return np.take_along_axis(similarity, likelihood.argmax(1)[:, None], 1)[:, 0]


def near_duplicate_groups(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, component, component_id, kept): one row per row of ``documents``.

    Only the columns ``doc_id`` and ``text`` are read.  ``component_id`` is the
    smallest ``doc_id`` of the group and ``kept`` marks that document.  Rows
    without words are linked with nothing.  A NULL ``doc_id`` never names a
    group that has another id, and alone it stays NULL and kept.  ``text_key``
    identifies the text and ``component`` the group; it is NULL without words.
    """
    folder = new_run_dir(spark, "near-duplicates")
    keyed = in_small_batches(documents).select("doc_id", "text", text_key().alias("text_key"))
    rows = stored(keyed.mapInArrow(
        _sketched, "doc_id bigint, text_key binary, n_shingles bigint, registers binary"), f"{folder}/rows")

    texts = stored(
        rows.where("n_shingles > 0").groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers"))
        .withColumn("node", F.monotonically_increasing_id()), f"{folder}/texts")

    buckets = stored(_shared_buckets(texts), f"{folder}/buckets")
    pairs = stored(_likely_pairs(texts, buckets), f"{folder}/pairs")
    links = stored(_confirmed(keyed, texts, pairs), f"{folder}/links")
    members = connected_components(spark, links)

    crowds = stored(_divided_crowds(texts, buckets, members), f"{folder}/crowds")
    if not crowds.isEmpty():
        sets = stored(_texts_of(keyed, texts, crowds).select("node", "component", "text").mapInArrow(
            _as_sets, "node bigint, component bigint, shingles binary"), f"{folder}/sets")
        rare = stored(_rare_shingles(spark, sets), f"{folder}/rare")
        across = stored(_pairs_across(rare), f"{folder}/pairs-across")
        more = stored(_confirmed(keyed, texts, across), f"{folder}/links-across")
        members = connected_components(spark, members.toDF("a", "b").union(more))

    grouped = texts.select("text_key", "node", "first_id").join(members, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(named, "component").select("text_key", "component", "component_id")
    return rows.drop("registers").join(named, "text_key", "left").select(
        "doc_id", "text_key", "n_shingles", "component",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay: one of each group, the one with the smallest ``doc_id``.

    Where several rows share that id, NULL ids last, one of them stays.  Rows
    without words belong to no group and all stay.
    """
    groups = near_duplicate_groups(spark, documents).where(F.col("component").isNotNull())
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"))
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"), worded.alias("worded"))
    same = (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("worded"))
    chosen = rows.where("worded").join(first, same, "left_semi").withColumn("copy", copy).where("copy = 1")
    return chosen.select("row.*").union(rows.where("not worded").select("row.*"))


def text_key() -> Column:
    """A 128-bit name of the text."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sizes, sketches = [], []
        for text in batch["text"]:
            own = shingles(text.as_py())
            sizes.append(len(own))
            sketches.append(registers(own).tobytes() if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "registers"])


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """(node, bucket, members): the band buckets that hold several texts."""
    width = 2 * BAND_REGISTERS
    keys = F.array(*(F.xxhash64(F.lit(k), F.substring("registers", k * width + 1, width)) for k in range(BANDS)))
    banded = texts.select("node", F.explode(keys).alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return banded.join(sizes, "bucket").select("node", "bucket", "members")


def _likely_pairs(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """(centre, member): pairs of text nodes worth comparing in full, each once."""
    # How many texts each text meets over all bands: the original of a crowd of copies meets most.
    met = shared.groupBy("node").agg(F.sum("members").alias("met"))
    ranked = shared.join(met, "node").select("bucket", "members", F.struct("met", "node").alias("rank"))

    small = (ranked.where(F.col("members") <= SMALL_BUCKET).groupBy("bucket")
             .agg(F.sort_array(F.collect_list("rank"), asc=False).alias("ranks")))
    within = small.select(F.posexplode("ranks").alias("at", "centre"), "ranks").select(
        "centre", F.explode(F.slice("ranks", F.col("at") + 2, SMALL_BUCKET)).alias("member"))
    large = ranked.where(F.col("members") > SMALL_BUCKET)
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("rank")))
    centres = (large.withColumn("place", place).where(F.col("place") <= CENTRES)
               .groupBy("bucket").agg(F.collect_list("rank").alias("centres")))
    # The most connected centres of all its buckets draw a text into its crowd.
    met_centres = large.join(centres, "bucket").groupBy(F.col("rank").alias("member")).agg(
        F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("centres"))), asc=False), 1, CENTRES).alias("centres"))
    across = met_centres.select(F.explode(F.filter("centres", lambda c: c > F.col("member"))).alias("centre"), "member")
    pairs = within.union(across).select(
        F.col("centre.node").alias("centre"), F.col("member.node").alias("member")).distinct()

    sketch = texts.select("node", "size", "registers")
    return (pairs.join(sketch.toDF("centre", "size_a", "registers_a"), "centre")
            .join(sketch.toDF("member", "size_b", "registers_b"), "member")
            .mapInArrow(_likely, "centre bigint, member bigint"))


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose estimated similarity is near or above the threshold."""
    for batch in in_slices(batches):
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b"))
        near = estimated_similarity(a, b, batch["size_a"].to_numpy(), batch["size_b"].to_numpy())
        keep = pa.array(near >= THRESHOLD_PERCENT / 100 - ESTIMATE_MARGIN)
        yield batch.select(["centre", "member"]).filter(keep)


def _confirmed(keyed: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b): the pairs whose full sets reach the threshold.

    A centre's text travels once per block of members, so a centre with very
    many members is compared in many tasks.
    """
    blocks = pairs.groupBy("centre").agg(F.ceil(F.count("*") / MEMBERS_PER_CENTRE).alias("blocks"))
    members = pairs.join(blocks, "centre").select(
        "centre", F.expr("pmod(xxhash64(member), blocks)").alias("block"), F.col("member").alias("node"))
    centres = members.select("centre", "block").distinct().withColumn("node", F.col("centre"))
    return (_texts_of(keyed, texts, members.union(centres))
            .select("centre", "block", (F.col("node") != F.col("centre")).alias("is_member"), "node", "text")
            .repartition("centre", "block")
            .sortWithinPartitions("centre", "block", "is_member", "node")
            .mapInArrow(_linked, "a bigint, b bigint"))


def _texts_of(keyed: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted``, which have a ``node``, with that node's text."""
    wanted = wanted.join(texts.select("node", F.col("text_key").alias("key"), "first_id"), "node")
    # Most texts have no wanted mark and need not be moved.
    marks = wanted.select(_mark("key").alias("mark")).distinct()
    near = keyed.join(F.broadcast(marks), _mark("text_key") == F.col("mark"), "left_semi")
    # Of several copies of a text only the one with the first id is read.
    return near.join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))


def _mark(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARKS))


def _divided_crowds(texts: DataFrame, shared: DataFrame, members: DataFrame) -> DataFrame:
    """(node, component): the texts of large buckets whose members are not all in one group."""
    large = shared.where(F.col("members") > SMALL_BUCKET).join(members, "node", "left").select(
        "node", "bucket", F.coalesce("component", "node").alias("component"))
    divided = large.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return large.join(divided, "bucket").select("node", "component").distinct()


def _as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        last, kept, sets = None, [], []
        for k, (node, text) in enumerate(zip(batch["node"].to_pylist(), batch["text"])):
            if node != last:
                last = node
                kept.append(k)
                sets.append(shingles(text.as_py()).tobytes())
        rows = batch.take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([rows["node"], rows["component"], pa.array(sets, pa.binary())], ["node", "component", "shingles"])


def _counters(shingle_hashes: np.ndarray) -> np.ndarray:
    return (shingle_hashes % np.uint64(COUNTERS)).astype(np.int64)


def _rare_shingles(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """(shingle, node, component, size, place): the rarest shingles of each set, enough to meet every similar set.

    All sets are sorted by one order.  Any order finds the same links; one with
    the common shingles last makes the fewest pairs, and counts of a sample in
    a table of fixed size are enough for that.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            own = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.uint64)
            counters, counts = np.unique(_counters(own), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(counters), pa.array(counts)], ["counter", "n"])

    sample = sets.where(F.pmod(F.xxhash64("node"), F.lit(TEXTS_PER_COUNTED)) == 0).select("shingles")
    found = sample.mapInArrow(counted, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    shared_counts = spark.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = [[np.zeros(0, np.int64)] for _ in range(5)]
            for node, component, own in zip(*(batch[c].to_pylist() for c in ("node", "component", "shingles"))):
                own = np.frombuffer(own, np.uint64)
                size = len(own)
                length = size - -(-THRESHOLD_PERCENT * size // 100) + 1
                first = own[np.lexsort((own, shared_counts.value[_counters(own)]))[:length]].view(np.int64)
                for column, values in zip(columns, (first, node, component, size, np.arange(length))):
                    column.append(np.broadcast_to(values, length))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in columns], ["shingle", "node", "component", "size", "place"])

    return sets.mapInArrow(rarest, "shingle bigint, node bigint, component bigint, size bigint, place bigint")


def _pairs_across(rare: DataFrame) -> DataFrame:
    """(centre, member): all pairs of different groups that can reach the threshold.

    From the first common shingle on, both sets must have room for the overlap
    that the threshold asks for.  The smaller set therefore offers fewer of its
    shingles.  Most texts with a common shingle are in one group, which is not
    compared with itself.
    """
    parts = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("parts"))
    rare = rare.join(main.where("parts > 1"), "shingle").select(
        "shingle", (F.col("component") == F.col("most.component")).alias("main"), F.struct("size", "node").alias("set"), "component", "place")
    need, whole = THRESHOLD_PERCENT, 100 + THRESHOLD_PERCENT
    smaller = rare.where(whole * (F.col("set.size") - F.col("place")) >= 2 * need * F.col("set.size"))
    a, b = smaller.alias("a"), rare.alias("b")

    def room(side: str) -> Column:
        return whole * (F.col(f"{side}.set.size") - F.col(f"{side}.place")) >= need * (F.col("a.set.size") + F.col("b.set.size"))

    able = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.set") < F.col("b.set")) & (
        F.col("a.component") != F.col("b.component")) & room("a") & room("b")
    pairs = a.where("not main").join(b, able).union(a.where("main").join(b.where("not main"), able))
    return pairs.select(F.col("b.set.node").alias("centre"), F.col("a.set.node").alias("member")).distinct()


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each member with the centre's text, which comes before its members."""
    centre, centre_set, last = None, None, None
    for batch in in_slices(batches):
        links = []
        for node, own_centre, text in zip(*(batch[c].to_pylist() for c in ("node", "centre", "text"))):
            if node == own_centre:
                if centre != node:
                    centre, centre_set = node, shingles(text)
            elif (centre, node) != last:
                last = centre, node
                own = shingles(text)
                shared = len(np.intersect1d(centre_set, own, assume_unique=True))
                if 100 * shared >= THRESHOLD_PERCENT * (len(centre_set) + len(own) - shared):
                    links.append(last)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
