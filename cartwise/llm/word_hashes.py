"""64-bit hashes of the words of a text and of runs of words, as arrays.

Words are the stretches between ASCII white space.  One pass of prefix sums
over the bytes gives every word's polynomial hash, so the cost per byte is a
few array operations and no Python object is made per word.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_RUN_STEP = np.uint64(0x94D049BB133111EB)

_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, max(n, 1 << 16)), [[_BASE], [_INVERSE]], np.uint64)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers[:, :n]


def prefix_hashes(data: bytes) -> np.ndarray:
    """``h`` with ``h[j] - h[i]`` equal for equal bytes i..j up to a power of the base."""
    values = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the hashes over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of the UTF-8 text ``data``, in order."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = prefix_hashes(data)
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` neighbouring words; none if there are fewer words."""
    n = len(words) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, length):
        out = out * _RUN_STEP + words[k:k + n]
    return mixed(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; for whole numbers several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])]
