"""Hashes of words and of runs of words, computed over whole columns inside tasks.

A word is a run of bytes without ASCII white space; texts come as UTF-8 bytes, so other scripts' spaces
stay inside words. A word's hash is a polynomial over random values of its bytes, modulo 2**64."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTES = np.random.default_rng(5).integers(0, 2 ** 64, 256, np.uint64)
_LOWER = _BYTES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Chunk(NamedTuple):
    """Consecutive rows of a column: their words' hashes and where each row's words start (and end)."""

    rows: range
    hashes: np.ndarray
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows)), self.counts())

    def place_of_word(self) -> np.ndarray:
        """The number of each word within its row, from 0."""
        return np.arange(len(self.hashes)) - np.repeat(self.starts[:-1], self.counts())


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Each value scrambled, so that its low bits depend on all bits; seeds give independent scramblings."""
    x = values + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= _MIX1
    x ^= x >> np.uint64(27)
    x *= _MIX2
    x ^= x >> np.uint64(31)
    return x


def _word_hashes(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of adjoining texts, and the number of words before each of ``bounds``."""
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    letters = np.flatnonzero(inside)
    if not len(letters):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    firsts = np.flatnonzero(begins[letters])
    sizes = np.diff(np.append(firsts, len(letters)))
    powers = np.multiply.accumulate(np.full(int(sizes.max()), _FACTOR))
    terms = values[data[letters]] * powers[np.arange(len(letters)) - np.repeat(firsts, sizes)]
    return mix(np.add.reduceat(terms, firsts)), np.searchsorted(letters[firsts], bounds)


def hashed_words(column: pa.Array, lower: bool = False) -> Iterator[Chunk]:
    """The words of a column of UTF-8 bytes, some rows at a time; a null text has no words. ``lower``
    makes no difference between A-Z and a-z."""
    column = column.fill_null(b"").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        part = bounds[row:end + 1]
        hashes, starts = _word_hashes(data[part[0]:part[-1]], part - part[0], _LOWER if lower else _BYTES)
        yield Chunk(range(row, end), hashes, starts)
        row = end


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    run = hashes[:n].copy()
    for j in range(1, size):
        run *= _FACTOR
        run += hashes[j:j + n]
    return mix(run)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Sorted distinct hashes of the runs of ``size`` words of each text, lower-cased, some rows at a time:
    the rows, all hashes, and the number of each row. A shorter text is one run as a whole."""
    for rows, hashes, starts in hashed_words(column, lower=True):
        runs, sets = windows(hashes, size), []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if b - a < size:
                sets.append(mix(windows(hashes[a:b], b - a), b - a) if b > a else hashes[:0])
                continue
            found = np.sort(runs[a:b - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        yield rows, np.concatenate(sets), np.array([len(s) for s in sets])


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's bigint."""
    return np.asarray(values, np.uint64).view(np.int64)
