"""Word and byte hashing over Arrow text columns, whole columns at a time.

A text column is one long byte buffer with offsets. Splitting it into words and
hashing words or windows are then a few NumPy passes over the buffer, with no
Python object per word. Texts are taken in slices of about a quarter megabyte, so the
work arrays stay small however many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
#: A byte that no UTF-8 text holds.
_SEPARATOR = 0xFF


def _classes(separators: list[tuple[int, int]], lower: bool) -> np.ndarray:
    """A table from byte to the byte kept in a word, or to ``_SEPARATOR``."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    for first, last in separators:
        table[first:last + 1] = _SEPARATOR
    return table


#: Words are runs of anything but ASCII white space (0x20, 0x09 to 0x0D).
SPACED = _classes([(0x20, 0x20), (0x09, 0x0D)], lower=False)
SPACED_LOWER = _classes([(0x20, 0x20), (0x09, 0x0D)], lower=True)
#: Words are runs of ASCII letters, digits and everything outside ASCII.
ALPHANUMERIC_LOWER = _classes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)], lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random value for each byte, and for each place in a window of words.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
PLACE_VALUES = mix(np.arange(1001, 1101, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)

_powers: list[np.ndarray] = []


def _powers_of(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers[:] = [_powers_of(_BASE & _MASK, size), _powers_of(pow(_BASE, -1, 1 << 64), size)]
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a buffer, with a leading 0; see ``range_hashes``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end): equal content gives equal hashes wherever it stands."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


class Texts(NamedTuple):
    """A slice of consecutive texts: their rows, bytes and bounds within the bytes."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of whole texts of about ``limit`` bytes; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield Texts(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


class Words(NamedTuple):
    """The words of a slice: hashes, byte bounds, and for each text its range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(texts: Texts, table: np.ndarray) -> Words:
    """Split a slice of texts into words by a byte table; words never cross texts."""
    kept = table[texts.data]
    inside = np.zeros(len(kept) + 2, bool)
    inside[1:-1] = kept != _SEPARATOR
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = texts.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(kept))]
    crossing = cuts[inside[cuts] & inside[cuts + 1]]
    begins[crossing] = True
    stops[crossing] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    values = BYTE_VALUES[kept]
    hashes = range_hashes(prefix_hashes(values), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.bounds))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on (none for the last ``width - 1``)."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k:k + n] * PLACE_VALUES[k]
    return mix(total)


def owners(bounds: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the text it belongs to, given the texts' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(np.minimum(bounds, n)))


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Mark the places that the ranges [start, start + width) cover."""
    stops = np.minimum(starts + width, n)
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1))[:n] > 0
