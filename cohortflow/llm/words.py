"""Word, line and shingle hashes of whole blocks of texts, with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes have 64 bits: each word is a polynomial over
its bytes, taken from one running sum per block, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = 1 << n.bit_length()
        made = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps))
        _powers = (made[0], made[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Consecutive texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    _sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range."""
        up, down = _powers_to(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and where each text's words begin."""
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(SPACE[self.data], out=inside[:-1])
        first = inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        last = inside[:-1] & ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Block]]:
    """Cut a column of texts into blocks of about a megabyte, with each block's first row.

    A longer text is a block of its own; a null text counts as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        data = raw[offsets[row]:offsets[end]]
        yield row, Block(LOWER[data] if lower else data, offsets[row:end + 1] - offsets[row])
        row = end


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` consecutive words of one text; of all its words if there are fewer."""
    k = min(k, len(words))
    if k == 0:
        return words
    count = len(words) - k + 1
    h = words[:count]
    for j in range(1, k):
        h = mix(h * _FOLD + words[j:j + count])
    return h
