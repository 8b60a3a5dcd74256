"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

Texts reach Python in Arrow batches. A batch is cut into slices that fit the
processor's cache, so memory stays bounded whatever the batch holds; one very long
text is a slice of its own. Within a slice every step is one pass over an array:
there is no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 128 << 10
SLICE_ROWS = 1 << 16
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

# Word separators: space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

IS_DIGIT = np.zeros(256, dtype=bool)
IS_DIGIT[ord("0") : ord("9") + 1] = True
IS_WORD = IS_DIGIT.copy()
IS_WORD[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True

_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


class Slice(NamedTuple):
    """Some rows of a batch: ``data`` holds their bytes, row i from ``offsets[i]`` to ``offsets[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in order: byte range, row within the slice, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The UTF-8 bytes of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, n)
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats the hash table of ``numpy.unique`` by far on large arrays."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``n`` of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        have = np.ones(size, dtype=np.uint64)
        done, factor = 1, base
        while done < size:
            take = min(done, size - done)
            have[done : done + take] = have[:take] * np.uint64(factor)
            done, factor = done + take, factor * factor & _MASK
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have


def spans(part: Slice, solid: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of ``solid`` bytes; by default those that are not separators."""
    solid = ~IS_SPACE[part.data] if solid is None else solid
    n = len(solid)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = part.offsets[:-1]
    edges = edges[edges < n]
    begins[edges] = solid[edges]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    inner = edges[edges > 0] - 1
    ends[inner] = solid[inner]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(part.offsets, start, side="right") - 1


def running_sums(data: np.ndarray, lower: bool = True) -> np.ndarray:
    """Sums from which :func:`range_hashes` gets any byte range; ``lower`` folds A-Z to a-z."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * powers(_BASE, n)[:n], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte range."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def all_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The same hash for the ``size`` bytes from every position on."""
    n = len(sums) - size
    return mix((sums[size:] - sums[:n]) * powers(_INVERSE, len(sums))[:n])


def words(part: Slice, solid: np.ndarray | None = None) -> Words:
    """The words of a slice, hashed with A-Z folded to a-z."""
    start, end, row = spans(part, solid)
    return Words(start, end, row, range_hashes(running_sums(part.data), start, end))


def bare(part: Slice) -> np.ndarray:
    """True for letters, digits and bytes beyond ASCII; ``.`` and ``,`` count between digits."""
    data = part.data
    solid = IS_WORD[data]
    if len(data) > 2:
        inner = (data[1:-1] == ord(".")) | (data[1:-1] == ord(","))
        solid[1:-1] |= inner & IS_DIGIT[data[:-2]] & IS_DIGIT[data[2:]]
    return solid


def small_latin(data: np.ndarray) -> np.ndarray:
    """Accented capitals of western languages (byte C3, then 80 to 9E) in their small form."""
    capital = np.flatnonzero((data[1:] - np.uint8(0x80) <= 0x1E) & (data[:-1] == 0xC3)) + 1
    if len(capital):
        data = data.copy()
        data[capital] += np.uint8(0x20)
    return data


def text_words(text: str) -> tuple[Slice, Words]:
    """Bare words of one text."""
    part = next(slices(pa.array([text])))
    return part, words(part, bare(part))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words in one text, and the index of its first word."""
    n = len(found.row) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + found.hash[k : k + n]
    inside = np.flatnonzero(found.row[:n] == found.row[size - 1 : size - 1 + n])
    return mix(total[inside]), inside
