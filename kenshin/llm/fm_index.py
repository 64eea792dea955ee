"""A compressed full-text index of words with backward search.

The index holds the Burrows-Wheeler transform of its text in a wavelet matrix:
one bit vector per bit of a word's number, each with counts for rank queries.
All patterns are searched at once.
"""

from __future__ import annotations

import numpy as np


class RankBits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        i = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i] + np.bitwise_count(self.words[i] & mask)


class FMIndex:
    """Index of ``text``, an array of word numbers from 0, for patterns of up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        symbols = int(text.max()) + 1
        self.rows = suffix_order(text, depth)  # text position of each row
        last = text[self.rows - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels: list[tuple[int, RankBits, int]] = []
        numbers = np.arange(symbols)
        self.base = np.zeros(symbols, np.int64)
        for bit in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            ones = (last >> bit) & 1 == 1
            vector, zeros = RankBits(ones), int((~ones).sum())
            self.levels.append((bit, vector, zeros))
            last = np.concatenate([last[~ones], last[ones]])
            self.base = self._step(vector, zeros, (numbers >> bit) & 1 == 1, self.base)

    @staticmethod
    def _step(vector: RankBits, zeros: int, one: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = vector.ones(at)
        return np.where(one, zeros + ones, at - ones)

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each word among the first ``at`` rows of the transform."""
        for bit, vector, zeros in self.levels:
            at = self._step(vector, zeros, (word >> bit) & 1 == 1, at)
        return at - self.base[word]

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose text begins with the ``length`` words at each start, as ranges.

        For strings of the index's own text.  A range of one row is the string
        itself, found nowhere else, so its search ends there.
        """
        word = text[starts + length - 1]
        low, high = self.first[word].copy(), self.first[word + 1].copy()
        live = np.flatnonzero(high - low > 1)
        for k in range(length - 2, -1, -1):
            word = text[starts[live] + k]
            low[live] = self.first[word] + self.rank(word, low[live])
            high[live] = self.first[word] + self.rank(word, high[live])
            live = live[high[live] - low[live] > 1]
        return low, high


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Text positions sorted by the ``depth`` or more words from there on; the text wraps around."""
    rank, covered = text.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while covered < depth:
        key = (rank << 32) | np.roll(rank, -covered)
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(0, key[order[1:]] != key[order[:-1]]))
        covered *= 2
    return order
