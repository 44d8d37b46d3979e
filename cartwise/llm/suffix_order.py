"""Sorting many short byte strings by hash comparison.

Two strings are compared by their longest common prefix, which a binary
search over prefix hashes finds in a logarithmic number of steps.  All
comparisons of a merge step run at once as array operations.
"""

from __future__ import annotations

import numpy as np

from cartwise.llm.word_hashes import powers, prefix_hashes

# Pairs whose bytes are compared at once.
VERIFIED_TOGETHER = 1_000


class HashedStrings:
    """Strings held in one buffer, with prefix hashes over the whole of it."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        data = b"".join(strings)
        self._bytes = np.frombuffer(data + b"\0", np.uint8)
        self._sums = prefix_hashes(data)
        self._powers = powers(len(data) + 1)[0]

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each pair of strings, by their hashes."""
        low, high = np.zeros(len(x), np.int64), np.minimum(self.lengths[x], self.lengths[y])
        a, b = self.starts[x], self.starts[y]
        first, second = np.minimum(a, b), np.maximum(a, b)
        shift = self._powers[second - first]
        base = self._sums[first] * shift - self._sums[second]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._sums[first + middle] * shift - self._sums[second + middle] == base
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether each string x sorts before y; a prefix sorts first."""
        common = self.common(x, y)
        x_ends, y_ends = common == self.lengths[x], common == self.lengths[y]
        less = self._bytes[self.starts[x] + common] < self._bytes[self.starts[y] + common]
        return ~y_ends & (x_ends | less)

    def verified(self, x: np.ndarray, y: np.ndarray, common: np.ndarray) -> bool:
        """Whether the bytes themselves agree over each pair's common prefix."""
        return all(self._agree(x[k:k + VERIFIED_TOGETHER], y[k:k + VERIFIED_TOGETHER], common[k:k + VERIFIED_TOGETHER])
                   for k in range(0, len(x), VERIFIED_TOGETHER))

    def _agree(self, x: np.ndarray, y: np.ndarray, common: np.ndarray) -> bool:
        offsets = np.arange(common.sum()) - np.repeat(np.cumsum(common) - common, common)
        a = self._bytes[np.repeat(self.starts[x], common) + offsets]
        return bool((a == self._bytes[np.repeat(self.starts[y], common) + offsets]).all())


def sorted_within_groups(strings: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings inside each group, and each one's common prefix with the one before.

    ``groups`` holds non-decreasing group numbers; the first string of a group
    has no one before it and gets -1.  Runs of sorted strings are merged in
    pairs: a binary search gives every string its place in the other run.  The
    common prefixes found are checked byte by byte; should a hash collision
    ever show, the strings are sorted by plain comparison.
    """
    n = len(strings)
    hashed = HashedStrings(strings)
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[first, n])
    begin, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    order = np.arange(n)
    width = 1
    while n and width < sizes.max():
        at = np.flatnonzero(size > width)
        inside = at - begin[at]
        run = inside // width
        pair = begin[at] + run // 2 * 2 * width
        end = begin[at] + size[at]
        is_left = run % 2 == 0
        low = np.where(is_left, np.minimum(pair + width, end), pair)
        high = np.where(is_left, np.minimum(pair + 2 * width, end), np.minimum(pair + width, end))
        other = low.copy()
        own = order[at]
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            x, y = order[middle], own[active]
            # Of equal strings the left run's come first.
            left = is_left[active]
            ahead = hashed.before(np.where(left, x, y), np.where(left, y, x)) == left
            low[active] = np.where(ahead, middle + 1, low[active])
            high[active] = np.where(ahead, high[active], middle)
        merged = order.copy()
        merged[pair + inside % width + low - other] = own
        order, width = merged, 2 * width
    common = np.full(n, -1, np.int64)
    later = np.flatnonzero(np.arange(n) != begin)
    common[later] = hashed.common(order[later - 1], order[later])
    if not hashed.verified(order[later - 1], order[later], common[later]):
        order = np.array(sorted(range(n), key=lambda k: (groups[k], strings[k])))
        for k in later:
            a, b = strings[order[k - 1]], strings[order[k]]
            common[k] = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return order, common
