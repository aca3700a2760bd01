"""A compressed full-text index of word sequences, searched backwards.

The Burrows-Wheeler transform of the sequences lies in a wavelet tree: for each
bit of the words' numbers a packed bit vector with counts. Following a word
from the last to the first, the range of places that begin with what was read
so far is narrowed with two counts per bit. All searches advance together.
"""

from __future__ import annotations

import numpy as np

I64, U64 = np.int64, np.uint64


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(-len(bits) % 64 + 64, bool)]), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (U64(1) << (place & 63).astype(U64)) - U64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for b in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> b & 1).astype(bool)
            self.levels.append((b, Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(n_symbols)
        self.begin = self.descend(every, np.zeros(n_symbols, I64))

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for b, bits, zeros in self.levels:
            ones = bits.ones(place)
            place = np.where(symbol >> b & 1, zeros + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self.descend(symbol, place) - self.begin[symbol]


def ranks_by_prefix(text: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """The rank of every place by the ``n`` words from there on, for each n in
    ``lengths`` (doubling from 1). Behind the end all places are equal."""
    rank, found, n = np.unique(text, return_inverse=True)[1].astype(I64) + 1, [], 1
    while True:
        if n in lengths:
            found.append(rank)
        if n >= lengths[-1]:
            return found
        after = np.concatenate([rank[n:], np.zeros(min(n, len(rank)), I64)])[: len(rank)]
        rank = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1].astype(I64) + 1
        n *= 2


class PassageIndex:
    """Finds where runs of ``window`` words occur (32 < window < 64).

    ``text`` has the words' hashes, with a 0 after each sequence, and ``owner``
    the id that each place belongs to.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, window: int):
        self.window = window
        self.symbols, coded = np.unique(text, return_inverse=True)
        short, long = ranks_by_prefix(coded, [32, 64])
        order = np.argsort(long, kind="stable")
        self.tree = WaveletTree(coded[order - 1], len(self.symbols))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(coded, minlength=len(self.symbols)))])
        # Neighbours that share their first ``window`` words form a class: two overlapping runs of 32 agree.
        rest = np.concatenate([short[window - 32 :], np.zeros(window - 32, I64)])[: len(short)]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(short[order]) != 0) | (np.diff(rest[order]) != 0)
        self.class_of = np.cumsum(new) - 1
        self.class_start = np.append(np.flatnonzero(new), len(order))
        self.least_owner = np.minimum.reduceat(owner[order], self.class_start[:-1])

    def matches(self, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each place in ``text``, the least owner of the window that starts there.

        Searches the passages ``begin[i]:end[i]`` backwards, all at once; their
        words must occur in the index in this order. Where a match is as long as
        the window, its range is widened to the window's class, so that the
        search can go on without the last word. Places that start no window get -1.
        """
        found = np.full(len(text), -1, I64)
        symbols = np.searchsorted(self.symbols, text)
        at, low, high = end.copy(), np.zeros(len(end), I64), np.full(len(end), len(self.class_of), I64)
        while len(at):
            at = at - 1
            symbol = symbols[at]
            low = self.first[symbol] + self.tree.count(symbol, low)
            high = self.first[symbol] + self.tree.count(symbol, high)
            full = end - at >= self.window
            group = self.class_of[low[full]]
            found[at[full]] = self.least_owner[group]
            low[full], high[full] = self.class_start[group], self.class_start[group + 1]
            more = at > begin
            at, begin, end, low, high = at[more], begin[more], end[more], low[more], high[more]
        return found
