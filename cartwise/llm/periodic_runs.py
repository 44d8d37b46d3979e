"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words in which words ``period`` apart are equal, at least
MIN_WORDS long and MIN_REPEATS periods long, that no neighbouring word extends.

Shifted by its period, a run meets itself on a diagonal of matching words that
is at least ``(MIN_REPEATS - 1) * period`` long, so every stretch of that many
words in it occurs again one period later.  Such stretches, for a class of
periods at a time, are the seeds: neighbouring occurrences in one document name
a start and a lag, and the match is extended from there in both directions.  A
table keeps how far each lag is covered already, so a run is extended once and
not from every seed that it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.slices import by_slices, in_small_batches

MIN_WORDS = 6
MIN_REPEATS = 4
# The shortest seed: no run overlaps itself, one period on, in fewer words than this.
SEED_WORDS = 4

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_REPETITION = f"n_words bigint, runs {_RUNS}, collapsed string"


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of word numbers, by start and period."""
    runs: list[tuple[int, int, int]] = []
    covered: dict[int, int] = {}
    # names[i] numbers the seed of ``width`` words at i; -1 where it occurs only once.
    names, width = _repeated_only(words), 1
    while width <= len(words) and (names >= 0).any():
        if width >= SEED_WORDS:
            # A seed no shorter than the period next occurs exactly one period later.
            at = np.flatnonzero(names >= 0)
            at = at[np.argsort(names[at], kind="stable")]
            first, lag = at[:-1], np.diff(at)
            seeds = (names[first] == names[at[1:]]) & (lag <= width) & ((lag > width // 2) | (width == SEED_WORDS))
            for start, period in _diagonals(first[seeds], lag[seeds]):
                if start < covered.get(period, 0):
                    continue
                low, high = _extended(words, start, period, width)
                covered[period] = high - period
                if high - low >= max(MIN_WORDS, MIN_REPEATS * period):
                    runs.append((low, high - low, period))
        longer = np.full(max(len(names) - width, 0), -1, np.int64)
        both = np.flatnonzero((names[:-width] >= 0) & (names[width:] >= 0))
        if len(both):
            _, longer[both] = np.unique(names[both] * len(words) + names[both + width], return_inverse=True)
        names, width = _repeated_only(longer), 2 * width
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repeated_only(names: np.ndarray) -> np.ndarray:
    """``names`` with -1 in place of those that occur once."""
    known = names >= 0
    if not known.any():
        return names
    times = np.bincount(names[known])
    return np.where(known & (times[np.where(known, names, 0)] > 1), names, -1)


def _diagonals(start: np.ndarray, lag: np.ndarray) -> list[tuple[int, int]]:
    """The first of each stretch of neighbouring seeds with one lag, in order of place."""
    order = np.lexsort((start, lag))
    start, lag = start[order], lag[order]
    new = np.r_[True, (np.diff(start) != 1) | (np.diff(lag) != 0)] if len(start) else np.zeros(0, bool)
    return sorted(zip(start[new].tolist(), lag[new].tolist()))


def _extended(words: np.ndarray, start: int, period: int, width: int) -> tuple[int, int]:
    """The ends of the stretch around words ``start`` to ``start + period + width`` that keeps the period."""
    low, high, step = start, start + period + width, 64
    while high < len(words):
        part = words[high:high + step]
        differs = np.flatnonzero(part != words[high - period:high - period + len(part)])
        high += int(differs[0]) if len(differs) else len(part)
        if len(differs):
            break
        step *= 2
    step = 64
    while low > 0:
        part = words[max(low - step, 0):low]
        differs = np.flatnonzero(part != words[low + period - len(part):low + period])
        low -= len(part) - 1 - int(differs[-1]) if len(differs) else len(part)
        if len(differs):
            break
        step *= 2
    return low, high


def repetition(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """The number of words of a text, its runs, and its words without the repeats.

    Words are the stretches between ASCII white space; NULL has none.  A word
    is left out when it lies in a run after that run's first period.
    """
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    sequence = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = periodic_runs(sequence)
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return len(sequence), runs, b" ".join(words).decode()


def with_repetition(documents: DataFrame) -> DataFrame:
    """``documents`` with one more column ``repetition`` (replaced if present).

    It is a struct of ``n_words``, ``runs`` (start word, length and period of
    each, ordered by start and period) and ``collapsed``, the words without
    repeats joined by single spaces.  NULL and blank texts have no words, no
    runs and an empty ``collapsed``.  Rows are judged one by one, so repeated
    rows get the same result and an empty table gives none.
    """
    return in_small_batches(documents).withColumn("repetition", F.arrow_udf(by_slices(_repetitions), _REPETITION).asNondeterministic()("text"))


def _repetitions(texts: pa.Array) -> pa.Array:
    found = [repetition(text.as_py()) for text in texts]
    ends = np.cumsum([0, *(len(runs) for _, runs, _ in found)])
    flat = np.array([run for _, runs, _ in found for run in runs], np.int64).reshape(-1, 3)
    runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array([n for n, _, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
         pa.array([collapsed for _, _, collapsed in found], pa.string())],
        ["n_words", "runs", "collapsed"])
