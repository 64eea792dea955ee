"""Suffix sorting by a difference cover, one block of suffixes at a time.

Positions whose remainder modulo ``PERIOD`` lies in ``COVER`` are samples.  For
any two suffixes there is a shift below ``PERIOD`` that takes both to samples.
Samples are ranked first.  Suffixes are then sorted by their first bytes, in
blocks, and those still tied after ``PERIOD`` bytes are ordered by the ranks of
their common samples, so a tie costs the same however long it is.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])  # every difference modulo 31 occurs once
#: Suffixes sorted at once.
BLOCK = 500_000

_ORDER = np.full(PERIOD, -1)
_ORDER[COVER] = np.arange(len(COVER))
#: Shift that takes two positions with these remainders to samples.
_SHIFT = np.array([[next(s for s in range(PERIOD) if (a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER)
                    for b in range(PERIOD)] for a in range(PERIOD)])


class CoverRanks:
    """Ranks of the samples of a text, by prefixes of at least ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int):
        self.n = len(text)
        padded = np.zeros(self.n + 4 * PERIOD + 40, np.uint8)
        padded[: self.n] = text
        self.words = np.zeros(len(padded) - 7, np.uint64)  # the eight bytes from each position, in text order
        for k in range(8):
            self.words |= padded[k : k + len(self.words)].astype(np.uint64) << np.uint64(56 - 8 * k)
        blocks = self.n // PERIOD + 2
        at = (np.arange(blocks)[:, None] * PERIOD + COVER).ravel()
        keys = [self.words[at + 8 * k] for k in range(4)]
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(at), bool)
        for k in keys:
            new[1:] |= k[order[1:]] != k[order[:-1]]
        self.levels = [(32, self._ranks(order, new))]
        step = 1
        while self.levels[-1][0] < depth:
            covered, rank = self.levels[-1]
            ahead = np.zeros(len(rank), np.int64)
            ahead[: -step * len(COVER)] = rank[step * len(COVER) :] + 1 if step * len(COVER) < len(rank) else 0
            key = (rank.astype(np.int64) << 32) | ahead
            order = np.argsort(key, kind="stable")
            new = np.append(False, key[order[1:]] != key[order[:-1]])
            self.levels.append((covered + step * PERIOD, self._ranks(order, new)))
            step *= 2

    @staticmethod
    def _ranks(order: np.ndarray, new: np.ndarray) -> np.ndarray:
        out = np.empty(len(order), np.int32)
        out[order] = np.cumsum(new)
        return out

    def _sample(self, at: np.ndarray) -> np.ndarray:
        return at // PERIOD * len(COVER) + _ORDER[at % PERIOD]

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for suffixes that are equal over their first ``PERIOD`` bytes."""
        shift, rank = _SHIFT[a % PERIOD, b % PERIOD], self.levels[-1][1]
        return np.sign(rank[self._sample(a + shift)] - rank[self._sample(b + shift)])

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether suffixes have their first ``length`` bytes in common."""
        same = np.ones(len(a), bool)
        for k in [0, 8, 16, 24, *range(length - 32, length, 8)]:
            live = np.flatnonzero(same)
            same[live] = self.words[a[live] + k] == self.words[b[live] + k]
        a, b, live = a[same], b[same], np.flatnonzero(same)
        covered, rank = next(x for x in reversed(self.levels) if x[0] <= length - PERIOD)
        shift = _SHIFT[a % PERIOD, b % PERIOD]
        last = (length - covered - shift) // PERIOD * PERIOD + shift  # ends within the last 32 bytes
        for s in (shift, last):
            same[live] &= rank[self._sample(a + s)] == rank[self._sample(b + s)]
        return same


def sort_suffixes(ranks: CoverRanks, suffixes: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their texts, as far as the ranks tell them apart."""
    group = np.zeros(len(suffixes), np.int64)
    active = np.arange(len(suffixes))
    out = suffixes.copy()

    def refine(key: np.ndarray) -> np.ndarray:
        """Order tied suffixes by ``key``; returns those that are tied with another after it."""
        order = np.lexsort((key, group[active]))
        out[active] = out[active][order]
        key, g = key[order], group[active]
        new = np.append(True, (key[1:] != key[:-1]) | (g[1:] != g[:-1]))
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(active)))
        group[active] = np.repeat(active[start], size)
        return np.repeat(size > 1, size)

    for k in range(0, 32, 8):
        if len(active):
            active = active[refine(ranks.words[out[active] + k])]
    while len(active):
        # Split every group of ties into suffixes before, like and after its middle one.
        g = group[active]
        start = np.flatnonzero(np.append(True, g[1:] != g[:-1]))
        size = np.diff(np.append(start, len(active)))
        middle = np.repeat(out[active[start + size // 2]], size)
        side = ranks.compare(out[active], middle)
        tied = refine(side)
        order = np.repeat(start, size)
        side = side[np.lexsort((side, order))]
        active = active[tied & (side != 0)]
    return out


def repeated(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` occur at another of them."""
    ranks = CoverRanks(text, length + PERIOD)
    found = np.zeros(len(text), bool)
    key = ranks.words[starts]
    blocks = max(1, len(starts) // BLOCK)
    bounds = np.unique(np.sort(key[:: max(1, len(key) // 5000)])[:: max(1, 5000 // blocks)])[1:] if blocks > 1 else key[:0]
    block = np.searchsorted(bounds, key, "right")
    for i in range(len(bounds) + 1):
        s = sort_suffixes(ranks, starts[block == i])
        if len(s) > 1:
            same = ranks.equal(s[1:], s[:-1], length)
            found[s[1:][same]] = True
            found[s[:-1][same]] = True
    return found[starts]
