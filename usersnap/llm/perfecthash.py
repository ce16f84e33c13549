"""Minimal perfect hashing of 256-bit digests, in numpy.

Each level hashes the digests that are left into a bit array. A digest that is
alone at its bit stays there; the others go to the next level. The rank of its
bit among all set bits is a digest's slot, so n digests get the slots 0 to n-1
with about three bits each (Limasset et al., "Fast and scalable minimal perfect
hashing for massive key sets", SEA 2017).
"""

from __future__ import annotations

import numpy as np

from usersnap.llm.textbytes import mix


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(digests[:, level % 4] + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def build(digests: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The levels' bits for distinct digests (n rows of four 64-bit words), and each digest's slot."""
    slots = np.zeros(len(digests), np.int64)
    left, used, levels = np.arange(len(digests)), 0, []
    while len(left):
        size = 2 * len(left) + 7
        place = _places(digests[left], len(levels), size)
        bits = np.bincount(place, minlength=size) == 1
        alone = bits[place]
        slots[left[alone]] = used + (np.cumsum(bits) - 1)[place[alone]]
        used += int(bits.sum())
        left = left[~alone]
        levels.append(bits)
    return levels, slots


def find(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1. A digest that was not built in may get any slot: compare."""
    slots = np.full(len(digests), -1, np.int64)
    left, used = np.arange(len(digests)), 0
    for level, bits in enumerate(levels):
        place = _places(digests[left], level, len(bits))
        hit = bits[place]
        slots[left[hit]] = used + (np.cumsum(bits) - 1)[place[hit]]
        used += int(bits.sum())
        left = left[~hit]
    return slots
