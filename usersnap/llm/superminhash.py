"""SuperMinHash signatures of sets of 64-bit hashes, and their bands.

Every element ranks the m signature places by a permutation of its own: at step
j it offers the value j + r, r random in [0, 1), to the place it ranks j-th. A
place keeps the smallest offer. As the offers of one element are correlated,
estimates vary less than with m independent hashes; and as step j only offers
values of j or more, a set is done once all its places hold less than j.
"""

from __future__ import annotations

import numpy as np

from usersnap.llm.textbytes import mix

#: Offers are integers: the step above, the random part below these bits.
_STEP_BITS = np.uint64(40)


def signatures(elements: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Signatures of `size` places for sets that lie end to end in `elements`.

    Set i holds the elements from rows[i] to rows[i + 1]. An empty set has the
    largest value in all places.
    """
    n = len(rows) - 1
    held = np.full(n * size, np.iinfo(np.uint64).max, np.uint64)
    row = np.repeat(np.arange(n), np.diff(rows))
    ranks = None
    for step in range(size):
        draw = mix(elements + np.uint64((step + 1) * 0xD1B54A32D192ED03 % (1 << 64)))
        swap = step + (draw & np.uint64(0xFFFFFF)).astype(np.int64) % (size - step)
        if step == 0:
            place, first_swap = swap, swap
        else:
            if ranks is None:
                ranks = np.tile(np.arange(size, dtype=np.uint16), (len(elements), 1))
                ranks[np.arange(len(elements)), first_swap] = 0
                ranks[:, 0] = first_swap
            at = np.arange(len(elements))
            place = ranks[at, swap].astype(np.int64)
            ranks[at, swap] = ranks[:, step]
            ranks[:, step] = place
        np.minimum.at(held, row * size + place, (np.uint64(step) << _STEP_BITS) + (draw >> np.uint64(24)))
        limit = np.uint64(step + 1) << _STEP_BITS
        if step < 2 or step % 8 == 0:
            open_rows = (held.reshape(n, size) >= limit).any(axis=1)
            keep = open_rows[row]
            if not keep.any():
                break
            if not keep.all():
                elements, row = elements[keep], row[keep]
                if ranks is not None:
                    ranks = ranks[keep]
                else:
                    first_swap = first_swap[keep]
    return held.reshape(n, size)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of consecutive places of each signature."""
    n, size = signature.shape
    part = signature.reshape(n, bands, size // bands)
    key = np.tile(mix(np.arange(1, bands + 1)), (n, 1))
    for k in range(size // bands):
        key = mix(key ^ (part[:, :, k] * np.uint64(0x9E3779B97F4A7C15)))
    return key
