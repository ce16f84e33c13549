"""Burrows-Wheeler transform of many short strings at once, built column by column.

All strings grow from their last symbol to their first: each round puts one more
symbol in front of every string. The sorted order of all suffixes so far is only
known by two columns, which every round reads and writes from end to end: the
transform (which symbol stands before each suffix) and the common prefixes of
neighbours. The transform is kept sorted by (symbol, place). Then an entry's rank
is the place of the suffix that its symbol starts, so no suffixes are compared.
"""

from __future__ import annotations

import numpy as np

_PLACE = np.int64((1 << 32) - 1)


def _least(column: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest value of column[low + 1 : high + 1] for each pair."""
    width = high - low
    level = np.frexp(width.astype(np.float64))[1] - 1
    out = np.empty(len(low), column.dtype)
    table = column
    for k in range(int(level.max(initial=0)) + 1):
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(table[low[here] + 1], table[high[here] + 1 - (1 << k)])
        table = np.minimum(table[: -(1 << k)], table[1 << k :]) if len(table) > 1 << k else table[:0]
    return out


def common_prefixes(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of strings that lie end to end in `symbols` (integers below 2**31).

    `ends` has the end of each string; none is empty, nor longer than 255 symbols. Returns the place
    of the suffix that starts at each symbol, and how many symbols the suffix at each place has in
    common with the one before it.
    """
    m = len(ends)
    size = np.diff(ends, prepend=0)
    string = np.argsort(symbols[ends - 1], kind="stable")
    transform = (symbols[ends[string] - 1].astype(np.int64) << 32) | string
    waiting = np.arange(m)
    common = np.zeros(m, np.uint8)
    done = 0
    while len(waiting):
        done += 1
        first, place = transform >> 32, transform & _PLACE
        new = np.zeros(len(transform), bool)
        new[waiting] = True
        old = m + np.flatnonzero(~new)
        grown = np.zeros(m + len(transform), np.uint8)
        grown[old] = common[m:]
        near = np.union1d(waiting, waiting + 1)
        near = near[(near > 0) & (near < len(transform))]
        near_same = near[first[near] == first[near - 1]]
        grown[m + near] = 0
        grown[m + near_same] = 1 + np.minimum(_least(common, place[near_same - 1], place[near_same]), 254)
        # Suffixes that were there before have moved on by the new ones in front of them.
        transform = (first << 32) | np.concatenate([np.arange(m), old])[place]
        common = grown

        on = size[string] > done
        string, place = string[on], m + waiting[on]
        entries = (symbols[ends[string] - 1 - done].astype(np.int64) << 32) | place
        order = np.argsort(entries)
        string, entries = string[order], entries[order]
        at = np.searchsorted(transform, entries)
        transform = np.insert(transform, at, entries)
        waiting = at + np.arange(len(at))

    # Reading the transform back from each string's end gives the places of its suffixes.
    following = np.empty(m + len(transform), np.int64)
    following[transform & _PLACE] = m + np.arange(len(transform))
    places = np.empty(len(symbols), np.int64)
    at, string = np.arange(m), np.arange(m)
    for k in range(done):
        on = size[string] > k
        at, string = following[at[on]], string[on]
        places[ends[string] - 1 - k] = at
    return places, common
