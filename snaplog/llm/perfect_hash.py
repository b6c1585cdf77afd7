"""Minimal perfect hashing: n distinct keys get the numbers 0 to n - 1 from about four bits a key.

Keys are hashed into twice as many places.  A key that is alone in its place takes it; the others try
again on the next level.  A key's number is the rank of its place among all that are taken.
"""

from __future__ import annotations

import numpy as np

from snaplog.llm.words import mix


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = mix(np.array([level + 1], np.uint64))
    return (mix(keys.view(np.uint64) ^ seed) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers for the keys (64-bit integers) it was made from; other keys may get any number or -1."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 64 * -(-2 * len(keys) // 64)
            places = _places(keys, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[places]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *levels]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        start = 0
        for level, size in enumerate(self.sizes):
            place = _places(keys[open_], level, size) + start
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            taken = (word >> bit & np.uint64(1)) == 1
            lower = word[taken] & ((np.uint64(1) << bit[taken]) - np.uint64(1))
            found[open_[taken]] = self.before[place[taken] >> 6] + np.bitwise_count(lower)
            open_, start = open_[~taken], start + size
        return found
