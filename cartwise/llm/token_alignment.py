"""Alignment of two tokenizers over a corpus: which ids of one stand where ids of the other do.

Both tokenizers cut the same bytes.  Where both end a token, the text falls
into groups; inside a group, tokens whose bytes overlap are linked.  For every
linked pair of ids the corpus tells in how many documents it occurs, which
shows what an id of one vocabulary usually means in the other.

1. Each text is encoded once with both tokenizers; the ids are stored.
2. Each task counts the pairs of its documents.  The distinct pairs get a
   minimal perfect hash, so that counts are plain vectors without keys, which
   are added up in a tree of tasks.
3. The stored ids are aligned again and each link looks up its pair's count.

The number of distinct pairs depends on the vocabularies, not on the corpus.
Should there be more than PAIRS_TOGETHER, the last two steps run once per part
of the first vocabulary, so what is broadcast stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.perfect_hash import PerfectHash
from cartwise.llm.slices import in_slices, in_small_batches
from cartwise.llm.token_ids import ID, shared_piece_ids, shared_token_ids
from cartwise.llm.word_hashes import distinct
from cartwise.session import new_run_dir, stored

PAIRS_TOGETHER = 2_000_000
# Count vectors that one task adds up.
FAN_IN = 16
# Pairs that a task gathers before it adds up equal ones.
_GATHERED = 2_000_000

_STORED_ID = np.dtype("<u2")
_ENCODED = "doc_id bigint, row bigint, a binary, b binary"
_ALIGNED = "doc_id bigint, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"


@dataclass
class Alignment:
    """The groups and links of several texts, one after another; ``a`` and ``b`` are their ids."""

    a: np.ndarray
    b: np.ndarray
    #: Tokens of each side before the end of each text, and before the end of each group.
    text_ends: tuple[np.ndarray, np.ndarray]
    a_ends: np.ndarray
    b_ends: np.ndarray
    #: One pair of ids per link, as ``a << 16 | b``, and each link's text.
    links: np.ndarray
    link_texts: np.ndarray

    def n_groups(self) -> np.ndarray:
        """Groups of each text."""
        return np.diff(np.searchsorted(self.a_ends, self.text_ends[0], side="right"), prepend=0)

    def groups(self, names: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2,b3``: the ids of each text's groups; ``names`` comes from ``id_names``."""
        n_a, n_b = len(self.a), len(self.b)
        a_last, b_last = np.zeros(n_a, np.int64), np.zeros(n_b, np.int64)
        a_last[self.a_ends - 1] = b_last[self.b_ends - 1] = 1
        written = np.empty(n_a + n_b, object)
        # A group's own tokens of the first kind come before those of the second.
        written[np.arange(n_a) + np.r_[0, self.b_ends][np.cumsum(a_last) - a_last]] = names[a_last, self.a]
        written[np.arange(n_b) + np.r_[self.a_ends, 0][np.cumsum(b_last) - b_last]] = names[2 * b_last, self.b]
        written, ends = written.tolist(), (self.text_ends[0] + self.text_ends[1]).tolist()
        return ["".join(written[start:end])[:-1] for start, end in zip([0, *ends], ends)]


def id_names() -> np.ndarray:
    """Every 16-bit id in decimals, followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(2**16)] for mark in ",|;"], object)


def aligned(a: list[np.ndarray], b: list[np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Align the two id sequences of each text, which stand for the same bytes; sizes are bytes per id."""
    text_ends = tuple(np.cumsum([len(ids) for ids in side]) for side in (a, b))
    a, b = np.concatenate(a), np.concatenate(b)
    a_at, b_at = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    ends = distinct(np.concatenate([a_at, b_at]))
    # Each stretch between two neighbouring ends lies in one token of each side.
    in_a, in_b = np.searchsorted(a_at, ends), np.searchsorted(b_at, ends)
    both = (a_at[in_a] == ends) & (b_at[in_b] == ends)
    links = a[in_a].astype(np.int64) << 16 | b[in_b]
    return Alignment(a, b, text_ends, in_a[both] + 1, in_b[both] + 1, links, np.searchsorted(text_ends[0], in_a, side="right"))


def aligned_tokens(spark: SparkSession, documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of each text of (doc_id, text) align, one row per row of ``documents``.

    ``byte_level`` and ``pieces`` are the tokenizer files.  Both see the text
    after a space.  Returns doc_id, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``groups`` (the ids of each group as text), ``n_best`` (links
    whose pair is in as many documents as any pair of the same first id) and
    ``count_sum`` (documents with the link's pair, added up over the links).
    A NULL or empty text, or one that a tokenizer does not give back byte for
    byte, has no tokens: zeros and an empty ``groups``.  Repeated rows count as
    documents of their own.  An empty table gives an empty result.
    """
    folder = new_run_dir(spark, "token-alignment")
    numbered = in_small_batches(documents).select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    ids = stored(numbered.mapInArrow(_encoded(byte_level, pieces), _ENCODED), f"{folder}/ids")
    align = _aligner(byte_level, pieces)
    pairs = stored(ids.mapInArrow(_pair_counts(align), "pair bigint, n bigint"), f"{folder}/pairs")

    parts = max(1, -(-pairs.select("pair").distinct().count() // PAIRS_TOGETHER))
    looked_up = None
    for part in range(parts):
        counts = PairCounts.of(spark, pairs.where(_part(F.col("pair"), parts) == part))
        shared = spark.sparkContext.broadcast(counts)
        found = ids.mapInArrow(_looked_up(align, shared, part, parts), f"{_ALIGNED}, n_best bigint, count_sum bigint")
        if parts > 1:
            found = stored(found, f"{folder}/part-{part}")
        looked_up = found if looked_up is None else looked_up.union(found)
    if parts > 1:
        first = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
        looked_up = looked_up.groupBy("row").agg(
            *(F.max(c).alias(c) for c in first), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return looked_up.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")


class PairCounts:
    """In how many documents each pair of ids is linked; the counts lie in the order of a perfect hash."""

    def __init__(self, numbering: PerfectHash, counts: np.ndarray):
        self._numbering, self._counts = numbering, counts
        first = (numbering.keys >> np.uint64(16)).astype(np.int64)
        highest = np.zeros(2**16, np.int64)
        np.maximum.at(highest, first, counts)
        self._best = counts == highest[first]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether no pair of the same first id has a higher one."""
        numbers = self._numbering.numbers(pairs)
        return self._counts[numbers], self._best[numbers]

    @staticmethod
    def of(spark: SparkSession, pairs: DataFrame) -> PairCounts:
        """Add up the partial counts (pair, n) of all tasks."""
        numbering = PerfectHash(pairs.select("pair").distinct().toArrow()["pair"].to_numpy())
        shared = spark.sparkContext.broadcast(numbering)

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(shared.value.keys), np.int64)
            for batch in batches:
                np.add.at(counts, shared.value.numbers(batch["pair"].to_numpy()), batch["n"].to_numpy())
            yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

        vectors = pairs.mapInArrow(counted, "counts binary")
        tasks = pairs.rdd.getNumPartitions()
        while tasks > 1:
            tasks = -(-tasks // FAN_IN)
            vectors = vectors.repartition(tasks).mapInArrow(_summed, "counts binary")
        total = sum((np.frombuffer(v, np.int64) for v in vectors.toArrow()["counts"].to_pylist()), np.zeros(len(numbering.keys), np.int64))
        return PairCounts(numbering, total)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for counts in batch["counts"]:
            own = np.frombuffer(counts.as_buffer(), np.int64)
            total = own.copy() if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})


def _part(pair: Column, parts: int) -> Column:
    return F.shiftright(pair, 16) % parts


def _encoded(byte_level: str, pieces: str):
    """Store both id sequences of each text, or none if a tokenizer does not give back its bytes."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = shared_token_ids(byte_level, spaced=True), shared_piece_ids(pieces)
        for batch in in_slices(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            # Byte-level tokens always give back the bytes of a text.
            b = [ids if text else None for text, ids in zip(texts, second.encode_exactly(texts))]
            a = first.encode([f" {text}" for text in texts])
            found = [pa.array([b"" if whole is None else np.frombuffer(ids, ID).astype(_STORED_ID).tobytes()
                               for ids, whole in zip(side, b)], pa.binary()) for side in (a, b)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], *found], ["doc_id", "row", "a", "b"])
    return encode


def _aligner(byte_level: str, pieces: str) -> Callable[[], Callable[[pa.RecordBatch], Alignment]]:
    """Makes, inside a task, the function that aligns the stored ids of a batch."""
    def make() -> Callable[[pa.RecordBatch], Alignment]:
        sizes = []
        for encoder in (shared_token_ids(byte_level, spaced=True), shared_piece_ids(pieces)):
            own = np.zeros(2**16, np.int64)
            own[list(encoder.pieces)] = [len(piece) for piece in encoder.pieces.values()]
            sizes.append(own)

        def align(batch: pa.RecordBatch) -> Alignment:
            return aligned(*([np.frombuffer(ids, _STORED_ID) for ids in batch[side].to_pylist()] for side in "ab"), *sizes)
        return align
    return make


def _pair_counts(make_aligner: Callable):
    """Count, over the documents of a task, in how many each pair is linked."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, pairs, times, waiting = make_aligner(), np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            own, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            every, which = np.unique(np.r_[pairs, own], return_inverse=True)
            return every, np.bincount(which, np.r_[times, n], len(every)).astype(np.int64)

        for batch in in_slices(batches):
            found = align(batch)
            waiting.append(distinct(found.link_texts << 32 | found.links) & 0xFFFFFFFF)
            if sum(map(len, waiting)) > _GATHERED:
                pairs, times = merged()
                waiting = []
        pairs, times = merged()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])
    return count


def _looked_up(make_aligner: Callable, shared, part: int, parts: int):
    """Align again and look up the counts of the links whose first id is in this part."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, names = make_aligner(), id_names()
        for batch in in_slices(batches):
            found, n = align(batch), len(batch)
            here = (found.links >> 16) % parts == part
            counts, best = shared.value.look_up(found.links[here])
            at = found.link_texts[here]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "row": batch["row"],
                "n_a": np.diff(found.text_ends[0], prepend=0), "n_b": np.diff(found.text_ends[1], prepend=0),
                "n_groups": found.n_groups(), "n_links": np.bincount(found.link_texts, minlength=n),
                "groups": pa.array(found.groups(names) if part == 0 else [None] * n, pa.string()),
                "n_best": np.bincount(at[best], minlength=n), "count_sum": np.bincount(at, counts, n).astype(np.int64)})
    return look_up
