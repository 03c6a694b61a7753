"""A compressed full-text index over a sequence of numbers, for many searches at once.

The Burrows-Wheeler transform of the text is kept in a wavelet matrix: one row
of packed bits for each binary digit of the symbols, with running counts per
64 bits.  Backward search narrows a range of sorted suffixes symbol by symbol.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in order of the ``depth`` or more symbols that follow each."""
    rank, reach = np.unique(text, return_inverse=True)[1], 1
    order = np.argsort(rank, kind="stable")
    while reach < depth:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:] + 1
        pair = rank * (len(text) + 1) + after
        order = np.argsort(pair, kind="stable")
        changed = np.concatenate([[0], pair[order[1:]] != pair[order[:-1]]])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(changed)
        reach *= 2
    return order


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, for arrays of both."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels = []
        for digit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (values >> digit & 1).astype(bool)
            padded = np.zeros((len(values) // 64 + 1) * 64, np.uint8)
            padded[:len(values)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((digit, words, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
        self.begin = self._follow(np.arange(symbols), np.zeros(symbols, np.int64))

    def _follow(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        for digit, words, before, zeros in self.levels:
            block = position >> 6
            mask = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & mask)
            position = np.where(symbol >> digit & 1, zeros + ones, position - ones)
        return position

    def count(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self._follow(symbol, position) - self.begin[symbol]


class FMIndex:
    """Index of ``text`` (numbers from 0 to symbols - 1) for patterns of up to ``depth`` symbols.

    The text must end with a 0, and patterns must not contain any.
    """

    def __init__(self, text: np.ndarray, symbols: int, depth: int):
        self.text = text
        self.suffixes = sort_suffixes(text, depth)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.transform = WaveletMatrix(text[self.suffixes - 1], symbols)

    def repeats(self, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the text for its own ``length`` symbols before each of ``ends``.

        All searches run side by side, from right to left.  One stops as soon
        as what it has read occurs only once, so that only real repeats take all
        steps.  Returns the indexes of the ends whose symbols occur again, and the
        range of suffixes that start with them.
        """
        active = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text))
        for step in range(1, length + 1):
            symbol = self.text[ends[active] - step]
            low = self.before[symbol] + self.transform.count(symbol, low)
            high = self.before[symbol] + self.transform.count(symbol, high)
            again = high - low > 1
            active, low, high = active[again], low[again], high[again]
        return active, low, high
