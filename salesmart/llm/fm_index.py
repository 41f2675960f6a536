"""A compressed full-text index over numbers, searched for many patterns at once.

The index keeps the symbols that precede the sorted suffixes (the Burrows-Wheeler
transform) in a wavelet matrix: one packed row of bits per binary digit, with a
running count per 64 bits. Backward search then extends a pattern to the left
with two counts per digit and tells how often it occurs.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Packed bits that can be counted up to any place."""

    def __init__(self, bits: np.ndarray) -> None:
        size = len(bits) // 64 + 1
        self.words = np.packbits(np.resize(np.pad(bits, (0, size * 64 - len(bits))), size * 64), bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes' starts in the order of their first ``depth`` symbols."""
    rank, known = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        later = np.zeros_like(rank)
        later[:-step] = rank[step:] + 1
        rank, known = np.unique(rank * (len(rank) + 2) + later, return_inverse=True)[1].astype(np.int64), known + step
    return np.argsort(rank, kind="stable")


class FmIndex:
    """Counts patterns of up to ``depth`` symbols in ``symbols``, whose values start at 0."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.size = len(symbols)
        sequence = symbols[sorted_suffixes(symbols, depth) - 1]
        top = int(symbols.max()) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top))])
        self.rows: list[tuple[int, BitRow, int]] = []
        for digit in range(max(top - 1, 1).bit_length() - 1, -1, -1):
            bits = sequence >> digit & 1
            self.rows.append((digit, BitRow(bits.astype(np.uint8)), int(len(bits) - bits.sum())))
            sequence = np.concatenate([sequence[bits == 0], sequence[bits == 1]])
        self.origin = self._walk(np.arange(top), np.zeros(top, np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, row, zeros in self.rows:
            ones = row.ones(at)
            at = np.where(symbol >> digit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the patterns with ``symbol`` put before them."""
        shift = self.smaller[symbol] - self.origin[symbol]
        return self._walk(symbol, low) + shift, self._walk(symbol, high) + shift

    def repeated_tails(self, patterns: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Matching statistics: how many of the last symbols before each of ``ends`` occur more than once.

        ``patterns`` holds all symbols; counting stops at ``length``.
        """
        matched = np.zeros(len(ends), np.int64)
        live = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for step in range(1, length + 1):
            low, high = self.extend(patterns[ends[live] - step], low, high)
            again = high - low > 1
            live, low, high = live[again], low[again], high[again]
            matched[live] = step
            if not len(live):
                break
        return matched
