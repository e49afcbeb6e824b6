"""Hashes of words and word windows, shared by the operators that compare texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Texts whose words are held in memory at once.
SLICE = 500

_BASE = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    """64-bit hash of each word met, emptied when it holds ``limit`` words."""

    limit = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of every word, in order."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values that makes all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; empty if there are fewer words.

    A window's value is a polynomial of its word hashes. Windows of 1, 2, 4, ... words
    are doubled and joined, so the work grows with the logarithm of the width.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    joined, done, part, size, left = None, 0, hashes, 1, width
    while left:
        if left & 1:
            if joined is None:
                joined = part
            else:
                n = len(hashes) - done - size + 1
                joined = joined[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + part[done:done + n]
            done += size
        left >>= 1
        if left:
            n = len(part) - size
            part = part[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:size + n]
            size *= 2
    return mixed(joined[:count])


def text_slices(batches: Iterator[pa.Array]) -> Iterator[list[bytes | str | None]]:
    """The texts of Arrow batches (UTF-8 if they are binary), ``SLICE`` at a time. Word hashes held for them go at the end."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE).to_pylist()
    _hashes.clear()


def list_array(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow array with one list for each NumPy array."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows))


class WordTable(dict):
    """A row of numbers for each word met, computed for many new words at once.

    ``describe`` turns a list of words into an array of rows. The table starts afresh before
    a batch that finds it with over ``limit`` words.
    """

    def __init__(self, describe, limit: int = 300_000):
        self.describe, self.limit = describe, limit
        self.new: list = []
        self.rows = describe([])

    def __missing__(self, word) -> int:
        self.new.append(word)
        code = self[word] = len(self)
        return code

    def codes(self, words: list) -> np.ndarray:
        """The number of each word's row in ``rows``."""
        if len(self) > self.limit:
            self.clear()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            made = self.describe(self.new)
            first = len(self) - len(made)
            if len(self) > len(self.rows):
                grown = np.zeros((2 * len(self), made.shape[1]), made.dtype)
                grown[:first] = self.rows[:first]
                self.rows = grown
            self.rows[first:len(self)] = made
            self.new = []
        return found
