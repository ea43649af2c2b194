"""Small numpy helpers for lists of different lengths held in flat arrays."""

from __future__ import annotations

import numpy as np


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each i the numbers starts[i], starts[i] + 1, ... (counts[i] of them), in one array."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at_once: int = 1 << 20) -> np.ndarray:
    """data[starts[i]:starts[i] + lengths[i]] for each i, one after the other.

    Places are listed for about `at_once` values at a time, as they take more room than the values."""
    ends = np.cumsum(lengths, dtype=np.int64)
    found, row = np.empty(int(ends[-1]) if len(ends) else 0, data.dtype), 0
    while row < len(ends):
        done = int(ends[row - 1]) if row else 0
        upto = max(row + 1, int(np.searchsorted(ends, done + at_once, "right")))
        found[done : int(ends[upto - 1])] = data[spread(starts[row:upto], lengths[row:upto])]
        row = upto
    return found


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values[bounds[i]:bounds[i + 1]] for each i, empty ranges included."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct `values`; they are sorted in place."""
    values.sort()
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
