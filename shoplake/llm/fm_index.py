"""A compressed index of word sequences that finds patterns backwards, many at a time."""

from __future__ import annotations

import numpy as np

_ONE, _LOW = np.uint64(1), np.uint64(63)


class Bits:
    """A bit vector that counts the ones before any place: packed, with one sum for each 64 bits."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.sums = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.uint32)
        self.ones = int(self.sums[-1])

    def before(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (_ONE << (places.astype(np.uint64) & _LOW)) - _ONE
        return self.sums[word].astype(np.int64) + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """A sequence of numbers, a bit vector for each of their binary places from the highest on."""

    def __init__(self, numbers: np.ndarray, largest: int) -> None:
        self.levels = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bit = (numbers >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bit), len(numbers) - int(bit.sum())))
            numbers = np.concatenate([numbers[~bit], numbers[bit]])

    def places(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the occurrences of each number before its end lead to: ends of equal numbers differ by their count."""
        for shift, bits, zeros in self.levels:
            ones = bits.before(ends)
            ends = np.where(numbers >> shift & 1, zeros + ones, ends - ones)
        return ends


def suffix_order(text: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order; ``rank`` orders single places and must tell separators apart."""
    n, step = len(text), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        order = np.argsort(rank * (int(rank.max()) + 2) + after, kind="stable")
        new = np.concatenate([[0], np.cumsum((np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0))])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1 or step >= n:
            return order
        step *= 2


class WordIndex:
    """An FM-index of word sequences: the Burrows-Wheeler transform of all of them in a wavelet tree.

    Sequences hold numbers from 1 on. Each is followed by a 0, which no pattern crosses.
    """

    def __init__(self, sequences: list[np.ndarray]) -> None:
        lengths = np.array([len(s) + 1 for s in sequences])
        self.starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        self.text = np.zeros(int(lengths.sum()), np.int64)
        inside = np.ones(len(self.text), bool)
        inside[self.starts + lengths - 1] = False
        self.text[inside] = np.concatenate(sequences)
        largest = int(self.text.max())
        rank = self.text + len(sequences)
        rank[~inside] = np.arange(len(sequences))
        self.order = suffix_order(self.text, rank)
        self.tree = WaveletTree(self.text[self.order - 1], largest)
        self.first = np.searchsorted(self.text[self.order], np.arange(largest + 2))
        # Where the tree puts occurrences before the first one of each number.
        self.base = self.tree.places(np.arange(largest + 1), np.zeros(largest + 1, np.int64))
        # Least text position over runs of the order whose length is a power of two.
        self.least = [self.order]
        while 2 << (len(self.least) - 1) <= len(self.order):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put one word before each pattern, given the range of suffixes that start with the pattern."""
        shift = self.first[words] - self.base[words]
        return self.tree.places(words, low) + shift, self.tree.places(words, high) + shift

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least text position among each range of suffixes; ranges aren't empty."""
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            mine = level == k
            found[mine] = np.minimum(self.least[k][low[mine]], self.least[k][high[mine] - (1 << k)])
        return found

    def repeats(self, ends: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """(matching statistics, first occurrences) of the text's own words, as they stream through the index.

        For each text position in ``ends``: the length of the longest run of words
        that ends there and occurs at another place too, up to ``enough``; and where
        the run of that length starts first in the whole text, -1 for shorter ones.
        """
        length, first = np.zeros(len(ends), np.int64), np.full(len(ends), -1, np.int64)
        open_, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text))
        for step in range(enough):
            words = self.text[ends[open_] - step]
            low, high = self.extend(words, low, high)
            # A range of one is the run itself.
            on = (words > 0) & (high - low > 1)
            open_, low, high = open_[on], low[on], high[on]
            length[open_] = step + 1
        if len(open_):
            first[open_] = self.earliest(low, high)
        return length, first
