"""Minimal perfect hashes of terms: each of n known terms has its own number below n, found without a search.

A term falls into one cell of a first table.  Cells that only one term fell into are marked; the other terms try the
next, smaller table, and so on.  A term's number is the count of marked cells before its own.  The terms themselves
are kept in that order, so a lookup is verified and an unknown term is recognised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmill.llm.word_hash import BASE, hash_runs, mix

# Cells for each term that is still without a number.
CELLS_PER_TERM = 2
# Terms that share all 64 bits of their hash never part; after this many tables the rest is searched for by itself.
MOST_TABLES = 40
TERMS_AT_ONCE = 1 << 14


@dataclass
class PerfectHash:
    """``terms`` in the order of their numbers, with the packed cells of each table."""

    terms: pa.StringArray
    tables: list[tuple[int, bytes]]

    def __post_init__(self) -> None:
        self.cells = []
        for size, packed in self.tables:
            marked = np.unpackbits(np.frombuffer(packed, np.uint8), count=size).astype(bool)
            self.cells.append((marked, np.cumsum(marked, dtype=np.int32)))

    def __reduce__(self):
        return PerfectHash, (self.terms, self.tables)

    def numbers(self, terms: pa.StringArray, hashes: np.ndarray) -> np.ndarray:
        """Each term's number, -1 for terms that are not among the known ones."""
        found, open_, begin = np.full(len(terms), -1), np.arange(len(terms)), 0
        for level, (marked, before) in enumerate(self.cells):
            cell = _cells(hashes[open_], level, len(marked))
            hit = marked[cell]
            found[open_[hit]] = begin + before[cell[hit]] - 1
            open_, begin = open_[~hit], begin + int(before[-1])
        if begin < len(self.terms) and len(open_):
            rest = pc.index_in(terms.take(pa.array(open_)), self.terms.slice(begin))
            found[open_] = pc.fill_null(pc.add(rest, begin), -1).to_numpy(zero_copy_only=False)
        asked = np.flatnonzero(found >= 0)
        same = pc.equal(terms.take(pa.array(asked)), self.terms.take(pa.array(found[asked])))
        found[asked[~same.to_numpy(zero_copy_only=False)]] = -1
        return found


def build(terms: pa.StringArray, hashes: np.ndarray) -> PerfectHash:
    """A perfect hash of distinct terms."""
    left, order, tables = np.arange(len(terms)), [], []
    while len(left) and len(tables) < MOST_TABLES:
        size = CELLS_PER_TERM * len(left) + 1
        cell = _cells(hashes[left], len(tables), size)
        alone = np.bincount(cell, minlength=size) == 1
        tables.append((size, np.packbits(alone).tobytes()))
        hit = alone[cell]
        order.append(left[hit][np.argsort(cell[hit])])
        left = left[~hit]
    return PerfectHash(terms.take(pa.array(np.concatenate([*order, left]).astype(np.int64))), tables)


def hash_terms(terms: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each term."""
    found = [np.empty(0, np.uint64)]
    for at in range(0, len(terms), TERMS_AT_ONCE):
        piece = terms.slice(at, TERMS_AT_ONCE)
        bounds = np.frombuffer(piece.buffers()[1], np.int32)[piece.offset:piece.offset + len(piece) + 1].astype(np.int64)
        data = np.frombuffer(piece.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        found.append(hash_runs(data.astype(np.uint64) + np.uint64(1), bounds[:-1] - bounds[0], bounds[1:] - bounds[0]))
    return np.concatenate(found)


def _cells(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64((level + 1) * BASE % 2 ** 64)) % np.uint64(size)).astype(np.int64)
