"""Minimal perfect hashing of 64-bit keys.

``n`` distinct keys map to ``0..n-1`` without a gap and without storing the
keys. Each level is a bit array over the keys still left: a key alone in its
cell takes the cell's bit, the others go on to the next level. A key's slot is
the number of bits set before its own. A key outside the set may land on any
slot, so callers keep a fingerprint (or the key itself) for every slot and
compare it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MISSING = -1
CELLS_PER_KEY = 2
_WORD = 64


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    h = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return ((h ^ (h >> np.uint64(33))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``sizes`` cells per level, all levels' ``bits`` in 64-bit words, and the ``rank`` before each word."""

    sizes: np.ndarray
    bits: np.ndarray
    rank: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build from distinct uint64 keys; repeated keys raise ``ValueError``."""
        left, sizes, words = np.asarray(keys, np.uint64), [], []
        if len(np.unique(left)) != len(left):
            raise ValueError("the keys of a perfect hash must be distinct")
        while len(left):
            size = -(-CELLS_PER_KEY * len(left) // _WORD) * _WORD
            cells = _cells(left, len(sizes), size)
            alone = np.bincount(cells, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[cells]]
        bits = np.concatenate(words) if words else np.zeros(0, np.uint64)
        rank = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
        return cls(np.array(sizes, np.int64), bits, rank)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of every key; ``MISSING`` for a key that is surely not in the set."""
        keys = np.asarray(keys, np.uint64)
        found, left, base = np.full(len(keys), MISSING, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            cell = _cells(keys[left], level, int(size)) + base
            word, bit = cell // _WORD, (cell % _WORD).astype(np.uint64)
            hit = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.rank[word] + np.bitwise_count(below))[hit]
            left, base = left[~hit], base + int(size)
        return found
