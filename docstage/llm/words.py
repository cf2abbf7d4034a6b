"""Words of many texts at once, as arrays.

A word is a run of bytes other than ASCII white space. Words are known by a
64-bit hash of their bytes: a sum of one random number per byte, weighted by
its place, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000
_random = np.random.default_rng(20240229)
BYTE = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
SPACES = [9, 10, 11, 12, 13, 32]
BYTE[SPACES] = 0
LOWER_BYTE = BYTE.copy()
LOWER_BYTE[65:91] = BYTE[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[SPACES] = True
BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64."""
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """Words of consecutive texts: ``text`` (index of each word's text), ``hash``,
    and per text ``count`` and ``first`` (where its words begin)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data, self.offsets, self.texts = data, offsets, len(offsets) - 1
        space = IS_SPACE[data]
        before = np.empty(len(data), bool)
        before[:1], before[1:] = True, space[:-1]
        before[offsets[:-1][offsets[:-1] < len(data)]] = True
        self.space, starts = space, np.flatnonzero(before & ~space)
        self.text = np.searchsorted(offsets, starts, "right") - 1
        self.count = np.bincount(self.text, minlength=self.texts)
        self.first = np.cumsum(self.count) - self.count
        if len(starts):
            value = (LOWER_BYTE if lower else BYTE)[data] * powers(BASE, len(data))
            self.hash = mixed(np.add.reduceat(value, starts) * powers(INVERSE, len(data))[starts])
        else:
            self.hash = np.zeros(0, np.uint64)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        upto = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return upto[self.offsets[1:]] - upto[self.offsets[:-1]]


def slices(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Cut an array of texts (NULL: empty) into parts of a few megabytes, or one
    longer text. Yields (first row, row after the last, words)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        yield low, high, Words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], lower)
        low = high
