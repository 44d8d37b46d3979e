"""Removal of long passages that occur more than once in a corpus.

A byte goes when a string of REPEAT_BYTES bytes that covers it also starts
anywhere else, in the same document or another.

Comparing every suffix with every other would move the corpus many times.
Each string of that length therefore names an anchor, its 32-byte piece with
the smallest hash; equal strings have equal anchors at equal places.  Only the
surroundings of anchors that occur more than once are compared: they are
sorted as suffixes to the right of the anchor and as reversed prefixes to its
left, and the common lengths of neighbours tell which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.slices import by_slices, in_slices, in_small_batches
from cartwise.llm.suffix_order import sorted_within_groups
from cartwise.llm.word_hashes import mixed, powers, prefix_hashes
from cartwise.session import new_run_dir, stored

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
# Strings of a very long text are taken in stretches of this many starts.
STRETCH = 1 << 22
# Surroundings sorted together; more only where one anchor has more.  Sorting
# takes about 20 kB of memory for each.
SORTED_TOGETHER = 5_000
# Anchors with more different surroundings than this have their strings counted
# one by one instead.
CROWD = 20_000

# What names a text: no two rows share both unless they are copies.
_TEXT = ["doc_id", "text_hash"]
_TEXT_TYPES = "doc_id bigint, text_hash bigint"
_PLACE = np.uint64((1 << 24) - 1)


def anchored_runs(data: bytes) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings that share an anchor.

    Per run: its first ``start``, its ``count`` of strings, the ``lead`` from
    that start to the anchor, the ``anchor``'s hash and the ``segment`` hash
    of all bytes the run covers.
    """
    parts = [_stretch(data[k:k + STRETCH + REPEAT_BYTES - 1], k) for k in range(0, max(len(data) - REPEAT_BYTES + 1, 1), STRETCH)]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def _stretch(data: bytes, offset: int) -> dict[str, np.ndarray]:
    n = len(data) - REPEAT_BYTES + 1
    if n < 1:
        return dict.fromkeys(("start", "count", "lead", "anchor", "segment"), np.zeros(0, np.int64))
    sums, inverse = prefix_hashes(data), powers(len(data))[1]
    pieces = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * inverse[:len(data) - ANCHOR_BYTES + 1])
    # The place in the low bits makes the first of equal pieces the smallest.
    least = (pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64)
    span, width = REPEAT_BYTES - ANCHOR_BYTES + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width:span - width + n])
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    count = np.diff(np.r_[start, n])
    at = (least[start] & _PLACE).astype(np.int64)
    covered = mixed((sums[start + count + REPEAT_BYTES - 1] - sums[start]) * inverse[start])
    shape = mixed((count * REPEAT_BYTES + at - start).astype(np.uint64))
    return {"start": start + offset, "count": count, "lead": at - start,
            "anchor": pieces[at].view(np.int64), "segment": (covered ^ shape).view(np.int64)}


def without_repeats(spark: SparkSession, documents: DataFrame, as_text: bool = False) -> DataFrame:
    """``documents`` with four more columns that tell what is left of each text.

    ``kept`` holds the remaining bytes of the UTF-8 text, ``n_bytes`` the size
    of the text, ``n_removed`` the bytes removed and ``n_spans`` the separate
    stretches they formed.  NULL counts as an empty text.  Repeated rows are
    copies of each other, so both lose their text if it is long enough.
    Columns of these names in the input are replaced.

    With ``as_text``, ``kept`` is text, as ``readable`` makes it.  It is decoded
    where it is cut, so a task needs one Python worker instead of two.
    """
    folder = new_run_dir(spark, "repeated-spans")
    keyed = in_small_batches(documents).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    run = f"{_TEXT_TYPES}, start bigint, count bigint, lead bigint, anchor bigint, segment bigint"
    runs = stored(keyed.mapInArrow(_runs, run), f"{folder}/runs")

    # Stored before the join, so that Spark can deal an anchor of very many runs to several tasks.
    anchors = stored(runs.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("segment") == F.max("segment")).alias("uniform")).where("n > 1").drop("n"), f"{folder}/anchors")
    shared = stored(runs.join(anchors, "anchor"), f"{folder}/shared")
    mixed_runs = shared.where("not uniform")
    segments = mixed_runs.groupBy("anchor", "segment").agg(
        F.count("*").alias("copies"), F.min(F.struct(*_TEXT, "start", "count", "lead")).alias("one"))
    segments = stored(segments, f"{folder}/segments")
    copied = mixed_runs.join(segments.where("copies > 1"), ["anchor", "segment"], "left_semi")

    surroundings = stored(_surroundings(keyed, segments), f"{folder}/surroundings")
    compared = (surroundings.where("not crowded").repartition("anchor").sortWithinPartitions("anchor", "segment")
                .mapInArrow(_repeated, f"{_TEXT_TYPES}, start bigint, count bigint"))

    span = [*_TEXT, "start", "count"]
    spans = (shared.where("uniform").select(span).union(copied.select(span)).union(compared)
             .union(_counted(surroundings.where("crowded")))
             .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
             .agg(F.collect_list(F.struct("start", "count")).alias("spans")))
    left = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")).join(
        spans, _same_text(), "left")
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    kind = "string" if as_text else "binary"
    cut = F.arrow_udf(by_slices(_cut_text if as_text else _cut), f"kept {kind}, n_bytes bigint, n_removed bigint, n_spans bigint")
    return left.select("row", cut("row.text", "spans").alias("cut")).select(
        *(F.col("row").getField(c).alias(c) for c in documents.columns if c not in added),
        *(F.col("cut").getField(c).alias(c) for c in added))


def _same_text() -> Column:
    """Whether ``doc_id`` and ``text_hash`` are those that ``id`` and ``hash`` name."""
    return F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))


def readable(kept: str) -> Column:
    """The remaining bytes as text; characters of which only a part remained are left out."""
    return F.arrow_udf(by_slices(_decoded), "string")(kept)


def _decoded(column: pa.Array) -> pa.Array:
    return pa.array([None if b is None else b.decode("utf-8", "ignore") for b in column.to_pylist()], pa.string())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = [anchored_runs((text.as_py() or "").encode()) for text in batch["text"]]
        rows = pa.array(np.repeat(np.arange(len(found)), [len(f["start"]) for f in found]))
        own = {name: pa.array(np.concatenate([f[name] for f in found])) for name in found[0]}
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(rows), "text_hash": batch["text_hash"].take(rows)} | own)


def _surroundings(keyed: DataFrame, segments: DataFrame) -> DataFrame:
    """One text's bytes for each different segment, and whether its anchor has a crowd of them."""
    crowds = segments.groupBy("anchor").agg((F.count("*") > CROWD).alias("crowded"))
    wanted = segments.join(crowds, "anchor").select(
        "anchor", "segment", "copies", "crowded", F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("hash"),
        "one.start", "one.count", "one.lead")
    content = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("count") + REPEAT_BYTES - 1)
    return keyed.join(wanted, _same_text()).select(
        "anchor", "segment", "copies", "crowded", *_TEXT, "start", "count", "lead", content.alias("content"))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare surroundings that arrive sorted by anchor, many whole anchors at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) < SORTED_TOGETHER:
            continue
        rows = pa.Table.from_batches(waiting)
        anchors = rows["anchor"].to_numpy()
        whole = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
        if whole:
            yield from _compared(rows[:whole])
        waiting = rows[whole:].to_batches()
    if waiting:
        yield from _compared(pa.Table.from_batches(waiting))


def _compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The runs of strings that occur again within their anchor's surroundings."""
    anchors, segments, copies, start, count, lead = (
        rows[c].to_numpy() for c in ("anchor", "segment", "copies", "start", "count", "lead"))
    # A repeated row of the input brings its surroundings twice.
    again = np.r_[False, (anchors[1:] == anchors[:-1]) & (segments[1:] == segments[:-1])]
    contents = rows["content"].to_pylist()
    groups = np.cumsum(np.r_[0, anchors[1:] != anchors[:-1]])
    right_order, right_common = sorted_within_groups([c[k:] for c, k in zip(contents, lead)], groups)
    left_order, left_common = sorted_within_groups([c[:k][::-1] for c, k in zip(contents, lead)], groups)
    # Strings start 0 to ``lead`` bytes before the anchor; repeated[k, row] is about the one k bytes before.
    repeated = np.zeros((int(lead.max()) + 2, len(contents)), bool)
    right, left = np.empty(len(contents), np.int64), np.empty(len(contents), np.int64)
    for k in range(len(repeated) - 1):
        here = np.flatnonzero((lead - count < k) & (k <= lead) & ~again)
        right[right_order] = np.cumsum(right_common < REPEAT_BYTES - k)
        left[left_order] = np.cumsum(left_common < k)
        _, same, times = np.unique(right[here] * len(contents) + left[here], return_inverse=True, return_counts=True)
        repeated[k + 1, here] = (times[same] > 1) & (copies[here] == 1)
    # Turn each row's marks into runs; a run's first string is farthest before the anchor.
    row, near = np.nonzero((repeated[1:] & ~repeated[:-1]).T)
    _, far = np.nonzero((repeated & ~np.vstack([repeated[1:], np.zeros((1, len(contents)), bool)])).T)
    far = far - 1
    yield pa.RecordBatch.from_pydict({
        **{name: rows[name].combine_chunks().take(pa.array(row)) for name in _TEXT},
        "start": pa.array(start[row] + lead[row] - far), "count": pa.array(far - near + 1)})


def _counted(surroundings: DataFrame) -> DataFrame:
    """The repeated strings among the surroundings of crowded anchors, counted over all tasks."""
    strings = surroundings.dropDuplicates(["anchor", "segment"]).select(
        *_TEXT, "copies", "content", "start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("count") - 1)).alias("at")).select(
        *_TEXT, "copies", (F.col("start") + F.col("at")).alias("start"),
        F.unhex(F.md5(F.substring("content", F.col("at") + 1, F.lit(REPEAT_BYTES)))).alias("string"))
    often = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1")
    return strings.where("copies = 1").join(often, "string", "left_semi").select(
        *_TEXT, "start", F.lit(1).cast("bigint").alias("count"))


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the bytes covered by each span's strings."""
    kept, sizes, removed, stretches = [], [], [], []
    for one, own in zip(text, spans):
        data = (one.as_py() or "").encode()
        covered = np.zeros(len(data) + 1, np.int64)
        if own.is_valid:
            start, count = (own.values.field(name).to_numpy() for name in ("start", "count"))
            np.add.at(covered, start, 1)
            np.add.at(covered, start + count + REPEAT_BYTES - 1, -1)
        gone = np.cumsum(covered)[:-1] > 0
        kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
        sizes.append(len(data))
        removed.append(int(gone.sum()))
        stretches.append(int((gone & ~np.r_[False, gone[:-1]]).sum()))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, stretches))],
        ["kept", "n_bytes", "n_removed", "n_spans"])


def _cut_text(text: pa.Array, spans: pa.Array) -> pa.Array:
    kept, *counts = _cut(text, spans).flatten()
    return pa.StructArray.from_arrays([_decoded(kept), *counts], ["kept", "n_bytes", "n_removed", "n_spans"])
