"""Hashes of words and of runs of words for whole Arrow text columns, without a Python object per word.

A run's hash is a polynomial in its elements modulo 2**64, taken from prefix sums and then mixed, so all words of
a column, and any runs of them, are hashed by a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
PIECE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
# In UTF-8 the accented letters of Latin-1 have this first byte, and capitals a second byte below this one.
LATIN_LEAD, LATIN_LOWER = 0xC3, 0x9F
# Letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# Anything but white space.
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


@dataclass
class Words:
    """Word hashes of a column; words of text ``n`` are those from ``bounds[n]`` to ``bounds[n + 1]``.

    ``begins`` and ``ends`` are byte positions in ``data``, the texts joined; ``text_bounds`` are theirs.
    """

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text, or one longer text, to bound a task's memory."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, int(ends[at]) + most_bytes, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def hash_words(texts: pa.StringArray, word_bytes: np.ndarray = LETTERS, latin: bool = True) -> Words:
    """Hash the words of every text.  A word is a run of bytes marked in ``word_bytes``.

    Case is ignored for A-Z and, with ``latin``, for the accented letters of Latin-1.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    data, offsets = whole[offsets[0]:offsets[-1]], offsets - offsets[0]
    size = len(data)
    inside = np.zeros(size + 1, bool)
    inside[:size] = word_bytes[data]
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | first[1:]
    end[:-1] &= ~inside[1:] | first[1:]
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    hashes = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        # Whole words only: at least one, and as many as fit into a piece.
        stop = max(at + 1, int(np.searchsorted(ends, begins[at] + PIECE_BYTES, "right")))
        low = begins[at]
        piece = data[low:ends[stop - 1]]
        values = _LOWER[piece]
        if latin:
            values[1:][(piece[:-1] == LATIN_LEAD) & (piece[1:] < LATIN_LOWER)] += np.uint64(32)
        hashes[at:stop] = hash_runs(values + np.uint64(1), begins[at:stop] - low, ends[at:stop] - low)
        at = stop
    return Words(hashes, begins, ends, np.searchsorted(begins, offsets), data, offsets)


def hash_runs(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[begin:end]``, equal for equal runs wherever they stand."""
    power, inverse = _powers(1 << max(10, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(words: Words, n: int, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of text ``n``; a shorter text has one run of all its words."""
    hashes = words.hashes[words.bounds[n]:words.bounds[n + 1]]
    if not len(hashes):
        return hashes
    begins = np.arange(max(1, len(hashes) - width + 1))
    return hash_runs(hashes, begins, np.minimum(begins + width, len(hashes)))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def table(base: int) -> np.ndarray:
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return table(BASE), table(pow(BASE, -1, 1 << 64))
