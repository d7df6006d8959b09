"""Vectorized word and hash arithmetic over the UTF-8 bytes of Arrow string columns.

Columns are cut into slices of a few megabytes at row borders, so the working arrays stay small
whatever the batch holds; one very long text is a slice of its own.  White space is the six ASCII
characters 0x20 and 0x09-0x0D, which never occur inside a multi-byte character.

A span's hash is a polynomial over random 64-bit byte codes, taken from running sums: it depends on
the span's bytes only, not on where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a column: their bytes and the rows' borders in them."""

    first: int
    last: int
    data: np.ndarray
    borders: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's bytes, in runs of whole rows of about ``limit`` bytes; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + limit, "right")) - 1)
        yield Slice(first, last, data[borders[first] : borders[last]], borders[first : last + 1] - borders[first])
        first = last


class Words(NamedTuple):
    """Starts and ends of words in a slice, and each word's row within the slice."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(data: np.ndarray, borders: np.ndarray) -> Words:
    """Maximal runs of bytes other than white space; none crosses a row border."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[borders] = True
    starts = np.flatnonzero(word & (edge[:-1] | np.append(True, ~word[:-1])))
    ends = np.flatnonzero(word & (edge[1:] | np.append(~word[1:], True))) + 1
    return Words(starts, ends, np.searchsorted(borders, starts, "right") - 1)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        x = np.full(length + 1, base, np.uint64)
        x[0] = 1
        both.append(np.multiply.accumulate(x))
    return both[0], both[1]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions up to ``length``."""
    return _powers(max(1 << 21, 1 << int(length).bit_length()))


def running(data: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """Running sums from which ``span_hash`` takes the hash of any span."""
    return running_codes(codes[data])


def running_codes(codes: np.ndarray) -> np.ndarray:
    """Running sums over 64-bit codes, one for each member of any sequence."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(data: np.ndarray, borders: np.ndarray, width: int, codes: np.ndarray = CODES) -> tuple[np.ndarray, np.ndarray]:
    """63-bit hashes of each run of ``width`` words, and where each row's hashes begin.

    A row with fewer words has one hash, of all its words; a row without words has none.
    """
    w = words(data, borders)
    rows = len(borders) - 1
    counts = np.bincount(w.rows, minlength=rows)
    sums = running(data, codes)
    each = span_hash(sums, w.starts, w.ends)
    ends = np.cumsum(counts)
    total = np.zeros(len(each), np.uint64)
    inside = ends[w.rows] - np.arange(len(each))  # words from here to the row's end
    for k in range(width):
        part = np.append(each[k:], np.zeros(min(k, len(each)), np.uint64)) * np.uint64(2 * k + 3) ** np.uint64(5)
        total += np.where(inside > k, part, np.uint64(k + 1))
    keep = (inside >= width) | (counts[w.rows] < width) & (inside == counts[w.rows])
    found = np.bincount(w.rows[keep], minlength=rows)
    return mix(total[keep]) >> np.uint64(1), np.append(0, np.cumsum(found))
