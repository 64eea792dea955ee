"""Texts of an Arrow batch as numpy arrays: bytes, words and fingerprints.

Tasks work on many documents at once.  A slice of rows becomes one byte array;
its words are found, lower-cased and fingerprinted with whole-array operations,
so no Python object is made per word.  Fingerprints are 64-bit polynomial
hashes over a table of random values per byte; different words of one corpus
meet with a probability of about ``n^2 / 2^65``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.Generator(np.random.PCG64(20240401))
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` for i below ``n``, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:n]


def window_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``window_hash`` reads any window's fingerprint."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def window_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprint of the values from ``start`` to ``end``, wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; a null is an empty text."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at.astype(np.int64) - int(at[0])


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Rows in pieces of about ``size`` bytes of text, so that temporary arrays stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(a), int(b - a))


@dataclass
class Words:
    """Words of several documents, in order."""

    hashes: np.ndarray  # 64-bit fingerprint of each word
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each document's first word; one more entry than documents

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split texts at white space and fingerprint every word."""
    inside = ~IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets[:-1]] = False  # a text's first byte has no word before it
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False  # nor has its last byte one behind it
    end = np.flatnonzero(inside & ~after[1:]) + 1
    sums = window_sums(BYTE_VALUES[_LOWER[data] if lower else data])
    return Words(window_hash(sums, start, end), start, end, np.searchsorted(start, offsets))


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Start of every window of ``length`` items that lies within one document."""
    count = np.maximum(np.diff(first) - length + 1, 0)
    total = int(count.sum())
    return np.arange(total) + np.repeat(first[:-1] - (np.cumsum(count) - count), count)

