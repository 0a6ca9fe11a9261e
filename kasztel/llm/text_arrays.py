"""Whole texts of an Arrow batch as numpy arrays: bytes, words and hashes.

A batch is walked in slices of some hundred kilobytes, so the arrays of one task stay
small whatever the batch holds; only a text longer than a slice gets a larger
one of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17

#: Spaces between words: blank and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: A-Z to a-z; every other byte stays as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: One random 64-bit value for each byte value.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes and where each text starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=2)
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, modulo 2^64."""
    size = max(1 << 18, 1 << int(n).bit_length())
    forward, inverse = _powers_up_to(size)
    return forward[:n], inverse[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHash:
    """Hashes of any byte ranges of ``data``, from one pass over it."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        forward, self._inverse = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * forward[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


class Words(NamedTuple):
    """Words of a slice: byte ranges, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(part: TextSlice) -> Words:
    """Find the runs of bytes that are no spaces; none crosses two texts."""
    solid = ~IS_SPACE[part.data]
    if not len(solid):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(part.offsets), np.int64))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = part.offsets[:-1][part.offsets[:-1] < len(solid)]
    begins[inner] = solid[inner]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    closing = part.offsets[1:][part.offsets[1:] > 0] - 1
    ends[closing] = solid[closing]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, part.offsets))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each run of ``n`` neighbouring word hashes; out[i] covers i to i+n-1."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total *= _BASE
        total += hashes[k : k + len(total)]
    return mixed(total)
