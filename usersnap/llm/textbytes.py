"""Texts as UTF-8 bytes, and their words, in numpy.

Arrow hands a string column to Python as one byte buffer. Splitting and hashing
words on that buffer costs a few nanoseconds a byte and makes no Python string.
Work goes in blocks of about `BLOCK` bytes, so memory follows the longest text
and not the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def part_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to hashes of those parts of `data`."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * power[: len(data)], out=total[1:])
    return lambda start, end: mix((total[end] - total[start]) * inverse[start] + np.asarray(end - start).astype(np.uint64))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the n + 1 offsets of its rows; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    n, skip = len(column), column.offset
    _, offsets, data = column.buffers()
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[skip : skip + n + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows of at most `limit` bytes together, or of one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class Words(NamedTuple):
    """Words of a block of rows: bytes other than ASCII white space, in runs."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: The words of row i are those from rows[i] to rows[i + 1].
    rows: np.ndarray


def _pieces(data: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Cut a long text where it has white space, so that no word is cut."""
    while end - start > BLOCK:
        gaps = np.flatnonzero(SPACE[data[start : start + BLOCK]])
        if len(gaps):
            cut = start + int(gaps[-1]) + 1
        else:
            cut = start + BLOCK
            while cut < end and not SPACE[data[cut]]:
                cut += 1
        yield start, cut
        start = cut
    yield start, end


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, breaks: np.ndarray | None = None) -> Words:
    """Find and hash the words of rows that lie end to end in `data`.

    `lower` hashes A-Z as a-z. `breaks` marks bytes of `data` that start a word
    whatever comes before. Equal words have equal hashes; the positions count
    bytes from the start of `data`.
    """
    ranges = [(int(offsets[0]), int(offsets[-1]))]
    if ranges[0][1] - ranges[0][0] > BLOCK:
        ranges = list(_pieces(data, *ranges[0])) if len(offsets) == 2 else [(int(a), int(b)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    letter = _LETTER[LOWER] if lower else _LETTER
    hashes, starts, ends = [], [], []
    for a, b in ranges:
        part = data[a:b]
        n = len(part)
        if n == 0:
            continue
        inside = ~SPACE[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > a) & (offsets < b)] - a
        if breaks is not None:
            edges = np.concatenate([edges, np.flatnonzero(breaks[a + 1 : b]) + 1])
        first[edges] |= inside[edges]
        last[edges - 1] |= inside[edges - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _power_tables(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(letter[part] * power[:n], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)))
        starts.append(s + a)
        ends.append(e + a)
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets).astype(np.int64))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of `size` consecutive words for each row, and the rows' offsets.

    A row of fewer words gives its whole sequence as one; a row without words
    gives none. The hashes of a row are in ascending order.
    """
    n = len(found.rows) - 1
    counts = np.diff(found.rows)
    row = np.repeat(np.arange(n), counts)
    at = np.arange(len(row)) - found.rows[row]
    full = counts[row] >= size
    key = np.zeros(len(row), np.uint64)
    for k in range(size):
        ahead = np.zeros(len(row), np.uint64)
        ahead[: max(0, len(row) - k)] = found.hash[k:]
        inside = at + k < counts[row]
        key = np.where(inside, mix(key * _STEP + ahead + np.uint64(1)), key)
    use = np.where(full, at <= counts[row] - size, at == 0)
    row, key = row[use], key[use]
    ends = np.searchsorted(row, np.arange(n + 1))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        key[a:b].sort()
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    row, key = row[new], key[new]
    return key, np.searchsorted(row, np.arange(n + 1)).astype(np.int64)
