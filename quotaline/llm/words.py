"""Words, word hashes and shingles of Arrow text columns, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are read whole, in slices of half a
megabyte, so memory is bounded by the slice or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_HASH_SPAN = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Texts(NamedTuple):
    """Consecutive rows of a text column: their UTF-8 bytes and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in text order: row within the slice, byte range and 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's rows in slices of about ``size`` bytes; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, body = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def lowered(texts: Texts) -> Texts:
    """The slice with A-Z in lower case; other letters stay as they are."""
    return texts._replace(data=_LOWER[texts.data])


def mixed(key: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit keys, so that every output bit depends on all input bits."""
    key = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return key ^ (key >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int, inverse: bool) -> np.ndarray:
    base = pow(_MULTIPLIER, -1, 1 << 64) if inverse else _MULTIPLIER
    out = np.full(length, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges from one running sum per span of bytes."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + _HASH_SPAN, "right")))
        length = int(end[j - 1] - base)
        size = max(_HASH_SPAN, length) + 1
        total = np.zeros(length + 1, np.uint64)
        np.cumsum((data[base : end[j - 1]].astype(np.uint64) + np.uint64(1)) * _powers(size, False)[:length], out=total[1:])
        out[i:j] = (total[end[i:j] - base] - total[start[i:j] - base]) * _powers(size, True)[start[i:j] - base]
        i = j
    return mixed(out)


def words(texts: Texts, in_word: np.ndarray = _IN_WORD) -> Words:
    """All words of the slice with hashes of their bytes; ``in_word`` tells for each byte value whether it belongs to one."""
    inside = in_word[texts.data]
    border = np.zeros(len(inside) + 1, bool)
    border[texts.offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | border[1:-1]
    closes[:-1] &= ~inside[1:] | border[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(row, start, end, byte_hashes(texts.data, start, end))


def shingles(found: Words, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct ``width``-word shingle, sorted by row and hash.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    counts = np.bincount(found.row, minlength=rows)
    first = np.cumsum(counts) - counts
    place = np.arange(len(found.row)) - first[found.row]
    begins = (place + width <= counts[found.row]) | (place == 0)
    at = np.flatnonzero(begins)
    key = np.zeros(len(at), np.uint64)
    row = found.row[at]
    padded = np.concatenate([found.key, np.zeros(width, np.uint64)])
    for step in range(width):
        present = place[at] + step < counts[row]
        key = key * np.uint64(_MULTIPLIER) + np.where(present, padded[at + step], np.uint64(0))
    key = mixed(key)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[fresh], key[fresh]
