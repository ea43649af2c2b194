"""Word shingles of texts as 64-bit hashes, computed on whole columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from usagelens.llm.arrays import distinct

SLICE_BYTES = 1 << 19
CHUNK_BYTES = 1 << 21

_random = np.random.default_rng(11)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# One random number for each byte of a word; A-Z share those of a-z and white space is 0.
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[[32, 9, 10, 11, 12, 13]] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the multiplier and of its inverse, as many as a slice has needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, m, np.uint64)]))
                for m in (MULTIPLIER, INVERSE)
            )
        return self.up[:n], self.down[:n]


POWERS = Powers()


def word_hashes(data: np.ndarray, bounds: np.ndarray, byte_values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts data[bounds[i]:bounds[i + 1]], and where each text's words begin.

    Bytes whose value is 0 separate words.
    Long data are read in slices that end at white space or at the end of a text."""
    starts, hashes, at = [], [], int(bounds[0])
    last = int(bounds[-1])
    while at < last:
        end = min(at + SLICE_BYTES, last)
        while end < last:
            spaces = np.flatnonzero(byte_values[data[at:end]] == 0)
            cut = max(int(spaces[-1]) + 1 if len(spaces) else 0, int(bounds[np.searchsorted(bounds, end, "right") - 1]) - at)
            if cut > 0:
                end = at + cut
                break
            end = min(2 * end - at, last)
        values = byte_values[data[at:end]]
        full = values != 0
        begins = full.copy()
        begins[1:] &= ~full[:-1]
        inner = bounds[(bounds > at) & (bounds < end)] - at
        begins[inner] = full[inner]
        begin = np.flatnonzero(begins)
        if len(begin):
            up, down = POWERS.first(end - at)
            hashes.append(mixed(np.add.reduceat(values * up, begin) * down[begin]))
            starts.append(begin + at)
        at = end
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def hashed_chunks(texts: pa.StringArray, byte_values: np.ndarray = BYTE_VALUES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of runs of texts of bounded size, each with where its texts' words begin."""
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield word_hashes(data, offsets[at : end + 1], byte_values)
        at = end


def shingle_sets(texts: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes.

    Words are cut at white space and A-Z count as a-z.  A text with fewer
    than `words` words has its whole sequence as one shingle, a text without
    words has none."""
    for hashes, begin in hashed_chunks(texts):
        whole = max(0, len(hashes) - words + 1)
        sums = np.zeros(whole, np.uint64)
        for i in range(words):
            sums += hashes[i : i + whole] * PLACES[i]
        sums = mixed(sums)
        for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
            if b - a >= words:
                yield distinct(sums[a : b - words + 1])
            elif b > a:
                yield mixed((hashes[a:b] * PLACES[: b - a]).sum(keepdims=True) + PLACES[-1] * np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles, the same for every order of its members."""
    return int(mixed(mixed(shingles ^ PLACES[-2]).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))
