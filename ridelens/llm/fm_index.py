"""A full-text index over numbered symbols: suffix order, its transform in a wavelet tree, and search."""

from __future__ import annotations

import numpy as np


class BitRank:
    """A bit string that counts the ones before any place, in 1.5 bits of memory per bit."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        counts = np.bitwise_count(self._words)
        self._before = (np.cumsum(counts) - counts).astype(np.uint32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below).astype(np.int64)


class WaveletTree:
    """Counts of any symbol in any prefix of a sequence, one bit string per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels: list[tuple[int, BitRank, int]] = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            self._levels.append((shift, BitRank(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place of each prefix end among the sorted symbols of the last level."""
        for shift, bits, zeros in self._levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by doubling the length that ranks stand for."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    size = 1
    while n and rank.max() + 1 < n:
        following = np.zeros(n, np.int64)
        following[:n - size] = rank[size:] + 1
        rank = np.unique(rank * (n + 1) + following, return_inverse=True)[1].astype(np.int64)
        size *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class FmIndex:
    """Index over pieces of a text that searches never cross.

    ``symbols`` are numbers from 1 on; ``ends`` are the ends of the pieces."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        pieces, n = len(ends), len(symbols)
        # Each piece ends in a mark of its own, smaller than any symbol, which fixes the order.
        at = np.arange(n) + np.searchsorted(ends, np.arange(n), "right")
        marked = np.zeros(n + pieces, np.int64)
        marked[at] = symbols + pieces
        marks = ends + np.arange(pieces)
        marked[marks] = np.arange(pieces)
        order = suffix_order(marked)
        plain = np.zeros(n + pieces, np.int64)
        plain[at] = symbols
        before = plain[order - 1]  # the last mark precedes the first symbol
        self.n_symbols = int(symbols.max(initial=0)) + 1
        self._tree = WaveletTree(before, self.n_symbols)
        self._start = np.searchsorted(np.sort(plain), np.arange(self.n_symbols))
        self._zero = self._tree.follow(np.arange(self.n_symbols), np.zeros(self.n_symbols, np.int64))
        self.size = n + pieces
        back = np.full(n + pieces, -1)
        back[at] = np.arange(n)
        self.places = back[order]  # the symbol that each suffix starts with, -1 for a mark

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of longer strings: one more symbol in front of those with ranges [low, high)."""
        shift = self._start[symbol] - self._zero[symbol]
        return self._tree.follow(symbol, low) + shift, self._tree.follow(symbol, high) + shift
