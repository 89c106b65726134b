"""A compressed full-text index over words: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits with a running count per 64, so that ones before any place take one look."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, places: np.ndarray) -> np.ndarray:
        block = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & mask)


class FMIndex:
    """Finds patterns of up to ``depth`` symbols in ``text`` (small non-negative numbers).

    ``suffixes`` has the start of every suffix in the order of its first
    ``depth`` symbols, which is all that such patterns need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        order, step = text.astype(np.int64) + 1, 1
        while step < depth:
            next_ = np.concatenate([order[step:], np.zeros(min(step, len(order)), np.int64)])
            order = np.unique(order * (len(order) + int(text.max()) + 2) + next_, return_inverse=True)[1] + 1
            step *= 2
        self.suffixes = np.argsort(order, kind="stable")
        symbols = text[self.suffixes - 1]
        n_symbols = int(text.max()) + 1
        counts = np.bincount(text, minlength=n_symbols)
        self.levels = []
        for bit in reversed(range(max(1, n_symbols.bit_length()))):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((bit, Bits(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(n_symbols)
        self.shift = np.cumsum(counts) - counts - self._descend(every, np.zeros(n_symbols, np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, level in self.levels:
            ones = level.ones(places)
            places = np.where((symbols >> bit) & 1 == 1, level.zeros + ones, places - ones)
        return places

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put one symbol before each pattern: its suffixes are those from low up to high."""
        return self._descend(symbols, low) + self.shift[symbols], self._descend(symbols, high) + self.shift[symbols]
