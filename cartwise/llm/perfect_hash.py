"""A minimal perfect hash: gives each key of a fixed set a number of its own, without gaps.

Keys fall on the places of a level; a key alone on its place stays there, the
others go on to the next, smaller level.  A key's number is the count of taken
places before its own.  The keys themselves are kept in that order, so a key
from outside the set is noticed.
"""

from __future__ import annotations

import numpy as np

from cartwise.llm.word_hashes import mixed

_PLACES_PER_KEY = 1.5
_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """Numbers 0 to n - 1 for ``n`` distinct 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        left = keys.astype(np.uint64)
        self._sizes: list[int] = []
        taken = [np.zeros(0, bool)]
        while len(left):
            size = int(_PLACES_PER_KEY * len(left)) + 1
            place = self._place(left, len(self._sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            self._sizes.append(size)
            taken.append(alone)
            left = left[~alone[place]]
        self._taken = np.concatenate(taken)
        self._numbers = (np.cumsum(self._taken) - 1).astype(np.int32)
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._found(keys.astype(np.uint64))] = keys

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that is not in the set raises ``KeyError``."""
        keys = keys.astype(np.uint64)
        found = self._found(keys)
        if not (found >= 0).all() or not (self.keys[found] == keys).all():
            raise KeyError("unknown key")
        return found

    def _found(self, keys: np.ndarray) -> np.ndarray:
        found, open_, offset = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self._sizes):
            place = offset + self._place(keys[open_], level, size)
            here = self._taken[place]
            found[open_[here]] = self._numbers[place[here]]
            open_, offset = open_[~here], offset + size
        return found

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64((level + 1) * _STEP % 2**64)) % np.uint64(size)).astype(np.int64)
