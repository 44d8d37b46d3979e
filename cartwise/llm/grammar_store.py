"""Token ids stored as grammars: pairs of ids that occur often are written once.

A shard's ids are read over and over; each time its most frequent pairs are
replaced by new symbols, which may themselves join pairs later.  The shard
keeps the rules (symbol to pair), how many ids each symbol stands for, and
what is left of the sequence.  Every document is a stretch of symbols of its
own, so one document, or any position in it, is decoded without the rest.

A store is a Parquet table with one row per shard.  Spark commits it as a
whole, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.slices import in_small_batches
from cartwise.llm.token_ids import ID, shared_token_ids

END_ID = 1
SHARD_TOKENS = 2_000_000
TEXTS_TOGETHER = 500

# Symbols are 16-bit: ids below FIRST_RULE, rules from there on.
FIRST_RULE = 49_408
MAX_RULES = 2**16 - FIRST_RULE
# Pairs replaced in one reading, and how often a pair must occur to be worth a rule.
RULES_PER_READING = 2_000
MIN_TIMES = 16
MIN_GAIN = 0.01
# The most ids that one symbol stands for.
MAX_LENGTH = 1024

_SLOTS = 1 << 20


def _places(chosen: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The place of each pair among the ``chosen`` ones, or their number for any other pair."""
    def slots(values: np.ndarray) -> np.ndarray:
        return values * np.uint32(0x9E3779B1) >> np.uint32(12)

    own, order = slots(chosen), np.arange(len(chosen), dtype=np.int16)
    table = np.full(_SLOTS, -1, np.int16)
    table[own] = order
    place = table[slots(pairs)]
    place = np.where((place >= 0) & (chosen[place] == pairs), place, np.int16(len(chosen)))
    # Of chosen pairs that share a slot only one is in the table.
    for k in np.flatnonzero(table[own] != order):
        place[pairs == chosen[k]] = k
    return place


@dataclass
class Grammar:
    """A compressed sequence: ``rules`` is an (n, 2) array of symbols, rule k making symbol FIRST_RULE + k."""

    rules: np.ndarray
    symbols: np.ndarray

    def lengths(self) -> np.ndarray:
        """How many ids each symbol stands for."""
        lengths = np.ones(FIRST_RULE + len(self.rules), np.int64)
        for k, (left, right) in enumerate(self.rules.tolist(), FIRST_RULE):
            lengths[k] = lengths[left] + lengths[right]
        return lengths


def compressed(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs until little is gained; no symbol reaches past an END_ID."""
    sequence = ids.astype(np.uint32)
    rules = np.zeros((0, 2), np.int64)
    # Symbols that end with END_ID never start a pair.
    closed = np.zeros(2**16, bool)
    closed[END_ID] = True
    lengths = np.ones(2**16, np.int64)
    while len(sequence) > 1 and len(rules) < MAX_RULES:
        pairs = (sequence[:-1] << 16) | sequence[1:]
        found, times = np.unique(pairs, return_counts=True)
        often = np.flatnonzero(times >= MIN_TIMES)
        found, times = found[often], times[often]
        times[closed[found >> 16] | (lengths[found >> 16] + lengths[found & 0xFFFF] > MAX_LENGTH)] = 0
        chosen = np.argsort(-times, kind="stable")[:min(RULES_PER_READING, MAX_RULES - len(rules))]
        chosen = chosen[times[chosen] >= MIN_TIMES]
        if not len(chosen):
            break
        rank = np.full(len(sequence) + 1, len(chosen), np.int32)
        rank[1:-1] = _places(found[chosen], pairs)
        # Of overlapping pairs the more frequent is replaced, of equal ones the first.
        taken = np.flatnonzero((rank[1:-1] < len(chosen)) & (rank[1:-1] < rank[:-2]) & (rank[1:-1] <= rank[2:]))
        sequence[taken] = FIRST_RULE + len(rules) + rank[taken + 1]
        added = np.stack([found[chosen] >> 16, found[chosen] & 0xFFFF], 1)
        new = FIRST_RULE + len(rules) + np.arange(len(chosen))
        closed[new], lengths[new] = closed[added[:, 1]], lengths[added].sum(1)
        rules = np.concatenate([rules, added])
        before, sequence = len(sequence), np.delete(sequence, taken + 1)
        if before - len(sequence) < MIN_GAIN * before:
            break
    return Grammar(rules.astype("<u2"), sequence.astype("<u2"))


class Decoder:
    """Gives back ids from symbols of one grammar."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray):
        self.lengths = np.concatenate([np.ones(FIRST_RULE, np.int64), lengths])
        expansions = [np.array([k], ID) for k in range(FIRST_RULE)]
        for left, right in rules.tolist():
            expansions.append(np.concatenate([expansions[left], expansions[right]]))
        self._ids = np.concatenate(expansions)
        self._starts = np.cumsum(self.lengths) - self.lengths

    def ids(self, symbols: np.ndarray) -> np.ndarray:
        """All ids that ``symbols`` stand for."""
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        return self._ids[np.repeat(self._starts[symbols] - ends + lengths, lengths) + np.arange(lengths.sum())]

    def ids_from(self, symbols: np.ndarray, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` on, decoding only the symbols that hold them."""
        ends = np.cumsum(self.lengths[symbols])
        first, last = np.searchsorted(ends, [start, start + count - 1], side="right")
        skipped = start - int(ends[first - 1] if first else 0)
        return self.ids(symbols[first:last + 1])[skipped:skipped + count]


_SHARD = ("part bigint, n_tokens bigint, doc_ids array<bigint>, doc_symbols array<bigint>, "
          "rules binary, lengths binary, symbols binary")


def write_store(documents: DataFrame, tokenizer: str, path: str) -> None:
    """Encode the texts of (doc_id, text) and write them in ascending doc_id order to ``path``.

    Every document ends with END_ID, so a NULL or empty text is one id.  NULL
    doc_ids come first; documents with the same doc_id follow each other in
    the order of their texts.
    """
    ordered = in_small_batches(documents).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(_shards(tokenizer), _SHARD)
    # Partitions are in doc_id order, and so are the shards within each.
    shards.withColumn("part", F.shiftleft(F.spark_partition_id().cast("bigint"), 33) + F.col("part")).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a store.

    ``ids`` are little-endian 32-bit and ``start`` counts the ids of all
    documents before.
    """
    shards = spark.read.parquet(path)
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    starts = shards.select("part", "n_tokens").withColumn("before", before).drop("n_tokens")
    return shards.join(starts, "part").mapInArrow(_documents, "doc_id bigint, start bigint, ids binary")


def _shards(tokenizer: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_token_ids(tokenizer, spaced=False), np.array([END_ID], ID).tobytes()
        doc_ids, data, size, part = [], [], 0, 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                some = batch.slice(at, TEXTS_TOGETHER)
                new = [ids + end for ids in encoder.encode([t or "" for t in some["text"].to_pylist()])]
                doc_ids += some["doc_id"].to_pylist()
                data += new
                size += sum(map(len, new)) // ID.itemsize
                if size >= SHARD_TOKENS:
                    yield _shard(part, doc_ids, data)
                    doc_ids, data, size, part = [], [], 0, part + 1
        if doc_ids:
            yield _shard(part, doc_ids, data)
    return encode


def _shard(part: int, doc_ids: list[int], data: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(data), ID)
    grammar = compressed(ids)
    lengths = grammar.lengths()
    # A document's last id ends a symbol, so its end is found among the symbols' ends.
    ends = np.cumsum([len(d) // ID.itemsize for d in data])
    symbol_ends = np.searchsorted(np.cumsum(lengths[grammar.symbols]), ends) + 1
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int64()),
        "n_tokens": pa.array([len(ids)], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "doc_symbols": pa.array([np.diff(symbol_ends, prepend=0)], pa.list_(pa.int64())),
        "rules": pa.array([grammar.rules.tobytes()], pa.binary()),
        "lengths": pa.array([lengths[FIRST_RULE:].astype("<u4").tobytes()], pa.binary()),
        "symbols": pa.array([grammar.symbols.tobytes()], pa.binary()),
    })


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            decoder = Decoder(np.frombuffer(row["rules"], "<u2").reshape(-1, 2), np.frombuffer(row["lengths"], ID))
            symbols, ends = np.frombuffer(row["symbols"], "<u2"), np.cumsum(row["doc_symbols"])
            start = row["before"]
            for k in range(0, len(ends), TEXTS_TOGETHER):
                # The texts are decoded together; each one's last symbol tells where its ids end.
                first, last = ends[k - 1] if k else 0, ends[k:k + TEXTS_TOGETHER]
                own = symbols[first:last[-1]]
                stops = np.cumsum(decoder.lengths[own])[last - first - 1]
                starts, data = np.r_[0, stops[:-1]], decoder.ids(own).tobytes()
                bounds = zip((ID.itemsize * starts).tolist(), (ID.itemsize * stops).tolist())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"][k:k + len(last)], pa.int64()),
                    "start": pa.array(start + starts, pa.int64()),
                    "ids": pa.array([data[a:b] for a, b in bounds], pa.binary())})
                start += int(stops[-1])
