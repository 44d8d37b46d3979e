"""Fingerprints that tell which paragraphs differ between two versions of a text.

A text is a set of paragraphs, long ones cut further at words that their own
hash selects, so an edit changes few of them.  Each paragraph's digest is added
to three cells of a small table.  Subtracting two tables cancels what the
versions share.  A cell left with one digest gives it away; taking that digest
out of its other cells uncovers the next one, until the tables are empty and
every differing digest is known.  If that gets stuck the table was too small,
and a larger one is made.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.slices import by_slices
from cartwise.llm.word_hashes import mixed, word_hashes

# A paragraph ends after a word whose hash is divisible by this: 8 words on average.
CUT = 8
# Cells of a fingerprint, and how many times larger the next table is when one was too small.
CELLS = 12
GROWTH = 4
_CHECK = np.uint64(0xD6E8FEB86659FD93)
_CELL = np.dtype([("count", "<i4"), ("total", "<u8"), ("check", "<u8")])
_SEEDS = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def paragraph_digests(text: str | None) -> np.ndarray:
    """One digest per different paragraph of a text; NULL and blank texts have none.

    Paragraphs that occur again are numbered, so each occurrence has its own
    digest.  Words are hashed over the whole text; white space does not count.
    """
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    ends = np.flatnonzero(np.r_[words[:-1] % np.uint64(CUT) == 0, True]) + 1
    starts = np.r_[0, ends[:-1]]
    place = np.arange(len(words)) - np.repeat(starts, ends - starts)
    digests = mixed(np.add.reduceat(mixed(words + place.astype(np.uint64) * _CHECK), starts))
    order = np.argsort(digests, kind="stable")
    first = np.r_[True, digests[order][1:] != digests[order][:-1]]
    at = np.arange(len(order))
    occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
    return mixed(digests[order] + occurrence.astype(np.uint64) * _SEEDS[0])


class Sketches:
    """One table of cells per text: how many digests fell into each cell, their sum and their check sum."""

    def __init__(self, digests: list[np.ndarray], cells: int):
        self.cells = cells
        self.count, self.total, self.check = (np.zeros(len(digests) * cells, t) for t in (np.int64, np.uint64, np.uint64))
        self._add(np.repeat(np.arange(len(digests)), list(map(len, digests))), np.concatenate(digests or [np.zeros(0, np.uint64)]), 1)

    def _add(self, rows: np.ndarray, digests: np.ndarray, times: np.ndarray | int) -> None:
        signed = np.broadcast_to(np.asarray(times, np.int64), rows.shape)
        third = self.cells // len(_SEEDS)
        for k, seed in enumerate(_SEEDS):
            at = rows * self.cells + k * third + (mixed(digests ^ seed) % np.uint64(third)).astype(np.int64)
            np.add.at(self.count, at, signed)
            np.add.at(self.total, at, digests * signed.view(np.uint64))
            np.add.at(self.check, at, mixed(digests ^ _CHECK) * signed.view(np.uint64))

    def names(self) -> list[str]:
        """The tables as text."""
        cells = np.zeros((len(self.count) // self.cells, self.cells), _CELL)
        for name in _CELL.names:
            cells[name] = getattr(self, name).reshape(cells.shape)
        return [base64.b64encode(row.tobytes()).decode() for row in cells]

    @classmethod
    def named(cls, names: list[str]) -> Sketches:
        """The tables that ``names`` wrote as text."""
        cells = np.frombuffer(b"".join(map(base64.b64decode, names)), _CELL)
        out = cls([], len(cells) // max(len(names), 1))
        out.count, out.total, out.check = cells["count"].astype(np.int64), cells["total"].copy(), cells["check"].copy()
        return out

    def subtract(self, other: Sketches) -> None:
        """Leave in each table what differs from the other's table of the same row."""
        self.count -= other.count
        self.total -= other.total
        self.check -= other.check

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Take out digests one after another: how many differ per row, and whether all were found."""
        n = len(self.count) // self.cells
        found = np.zeros(n, np.int64)
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[single]
            digests = self.total[single] * sign.view(np.uint64)
            pure = self.check[single] * sign.view(np.uint64) == mixed(digests ^ _CHECK)
            rows, digests, sign = single[pure] // self.cells, digests[pure], sign[pure]
            if not len(rows):
                break
            # A digest alone in several of its cells is taken out once.
            order = np.lexsort((digests, rows))
            once = order[np.r_[True, (np.diff(rows[order]) != 0) | (digests[order][1:] != digests[order][:-1])]]
            np.add.at(found, rows[once], 1)
            self._add(rows[once], digests[once], -sign[once])
        left = (self.count != 0) | (self.total != 0)
        return found, ~left.reshape(n, self.cells).any(1)


def fingerprints(digests: list[np.ndarray]) -> list[str]:
    """The fingerprint of each text, given its paragraphs."""
    return Sketches(digests, CELLS).names()


def likeness(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Share of both texts' paragraphs that the other has too, from 0 to 1; two blank texts are alike.

    Pairs whose difference is too large for their tables try again with
    larger tables.
    """
    sizes = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64)
    different, open_, cells = np.zeros(len(a), np.int64), np.arange(len(a)), CELLS
    while len(open_):
        sketches = Sketches([a[k] for k in open_], cells)
        sketches.subtract(Sketches([b[k] for k in open_], cells))
        found, whole = sketches.peel()
        different[open_[whole]] = found[whole]
        open_, cells = open_[~whole], GROWTH * cells
    return 1 - different / np.maximum(sizes, 1)


def compared_versions(rows: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """``rows`` with a column ``versions`` (replaced if present) about the text column ``text``.

    It holds the ``fingerprint`` of the text and, for each of the other text
    columns, ``<column>_fingerprint`` and ``near_<column>``, the share of
    paragraphs that both have in common.  NULL counts as an empty text.
    """
    names = ["fingerprint", *(f"{v}_fingerprint" for v in versions)]
    nearness = [f"near_{v}" for v in versions]

    def compare(*columns: pa.Array) -> pa.Array:
        digests = [[paragraph_digests(t) for t in c.to_pylist()] for c in columns]
        found = [*map(fingerprints, digests), *(likeness(digests[0], other) for other in digests[1:])]
        types = [pa.string()] * len(names) + [pa.float64()] * len(nearness)
        return pa.StructArray.from_arrays([pa.array(f, t) for f, t in zip(found, types)], names + nearness)

    result = ", ".join([*(f"{n} string" for n in names), *(f"{n} double" for n in nearness)])
    return rows.withColumn("versions", F.arrow_udf(by_slices(compare), result)(text, *versions))
