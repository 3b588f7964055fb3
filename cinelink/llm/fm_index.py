"""Suffix sorting, the Burrows-Wheeler transform and searches on it, for symbol arrays within a task."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` symbols, or wholly.

    Several symbols are packed into one sort key at first; then the compared length doubles and
    only suffixes that still tie are sorted again. Beyond the end stands a symbol below all others.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max(initial=0) + 1).bit_length())
    compared = 64 // bits
    padded = np.concatenate([symbols.astype(np.uint64) + 1, np.zeros(compared, np.uint64)])
    key = np.zeros(n, np.uint64)
    for shift in range(compared):
        key <<= np.uint64(bits)
        key |= padded[shift : shift + n]
    order = np.argsort(key)
    key = key[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])[:n]
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0
    starts = np.flatnonzero(first)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n))) + 1
    while depth is None or compared < depth:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
        at = order[tied]
        key = (rank[at] << 32) | rank[np.minimum(at + compared, n)]
        again = np.argsort(key)
        at, key = at[again], key[again]
        order[tied] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first[tied] = new
        rank[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + 1
        compared *= 2
    return order


class WaveletMatrix:
    """Ranks of symbols in an array: one row of running zero counts per bit."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.size = len(symbols)
        self.zeros = []
        for level in reversed(range(self.bits)):
            one = ((symbols >> level) & 1).astype(bool)
            self.zeros.append(np.concatenate([np.zeros(1, np.int32), np.cumsum(~one, dtype=np.int32)]))
            symbols = np.concatenate([symbols[~one], symbols[one]])
        counts = np.bincount(symbols, minlength=1 << self.bits)
        #: how many smaller symbols there are, and where each symbol's block starts in the last row
        self.smaller = offsets = np.concatenate([[0], np.cumsum(counts)])[:-1].astype(np.int32)
        self.block = np.zeros_like(offsets)
        present = np.flatnonzero(counts)
        self.block[present] = self._descend(present, np.zeros(len(present), np.int32))

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            before = zeros[positions]
            positions = np.where((symbols >> level) & 1, zeros[-1] + positions - before, before)
        return positions

    def extend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``positions`` end up once ``symbols`` are put before them."""
        return self.smaller[symbols] + self._descend(symbols, positions) - self.block[symbols]

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every symbol that stands before some suffix of an interval, with the interval it leads to."""
        symbol = np.zeros(len(low), np.int32)
        for zeros in self.zeros:
            low0, high0 = zeros.take(low), zeros.take(high)
            low1, high1 = low - low0 + zeros[-1], high - high0 + zeros[-1]
            some0, some1 = np.flatnonzero(low0 < high0), np.flatnonzero(low1 < high1)
            low = np.concatenate([low0.take(some0), low1.take(some1)])
            high = np.concatenate([high0.take(some0), high1.take(some1)])
            symbol = np.concatenate([symbol.take(some0) * 2, symbol.take(some1) * 2 + 1])
        shift = self.smaller[symbol] - self.block[symbol]
        return symbol, low + shift, high + shift


def common_prefix_breaks(symbols: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Mark each suffix in ``order`` that shares fewer than ``depth`` symbols with the one before it.

    Intervals of the suffix order are expanded breadth first by backward extension on the
    Burrows-Wheeler transform, so common prefix lengths appear in increasing order: an interval
    of strings one symbol longer ends where the common prefix has just this length, unless a
    shorter one ended there before. Expansion stops at ``depth``; longer prefixes are never
    computed. Symbol 0 separates texts, ends the last one and is not extended over, so marks next to suffixes with
    a separator among their first ``depth`` symbols may be missing.
    """
    n = len(symbols)
    ranks = WaveletMatrix(symbols[order - 1])
    ends = np.zeros(n + 1, bool)
    ends[[0, n]] = True
    low, high = np.zeros(1, np.int32), np.full(1, n, np.int32)
    for _ in range(depth):
        symbol, low, high = ranks.extensions(low, high)
        new = np.flatnonzero((symbol > 0) & ~ends.take(high))
        low, high = low.take(new), high.take(new)
        ends[high] = True
        if not len(low):
            break
    return ends[:n]


class FmIndex:
    """Find all occurrences of symbol strings: wavelet ranks and every ``step``-th suffix position."""

    def __init__(self, symbols: np.ndarray, step: int = 16):
        symbols = np.append(symbols + 1, 0)  # a last symbol below all others keeps rotations in suffix order
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletMatrix(self.last)
        self.sampled = order % step == 0
        self.before = np.concatenate([[0], np.cumsum(self.sampled)])
        self.positions = order[self.sampled]

    def intervals(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of patterns of one length, a row each: their intervals of the suffix order."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        known = len(self.ranks.smaller)
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[:, column] + 1
            found = np.flatnonzero((low < high) & (symbols < known))
            low_found = self.ranks.extend(symbols[found], low[found])
            high_found = self.ranks.extend(symbols[found], high[found])
            low, high = np.zeros_like(low), np.zeros_like(high)
            low[found], high[found] = low_found, high_found
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back until a sampled one, then add the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at = rows[walking]
            rows[walking] = self.ranks.extend(self.last[at], at)
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.positions[self.before[rows]] + steps
