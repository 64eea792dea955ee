"""Removal of passages that an earlier document already has.

Passages that may repeat meet in groups.  Each group is one shard with a
compressed full-text index; its passages are streamed through backward search,
which gives for every window all places in the shard where it occurs, and so
the earliest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kenshin.llm.arrays import slices, text_bytes, words_of
from kenshin.llm.fm_index import FMIndex
from kenshin.llm.segments import group_spans, merged, places, search_repeats, with_spans
from kenshin.llm.staging import tidy

#: Words whose fingerprint anchors a window, and segments in a shard.
GRAM, SHARD_SEGMENTS = 5, 10_000
#: Bytes of a word's fingerprint that travel; passages must agree in all their words.
WORD_BYTES = 6


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(data, offsets)
    return words.hashes, words.first


def earliest(text: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Smallest ``owner`` of any text position where the ``length`` words at each start occur."""
    index = FMIndex(text, length)
    low, high = index.search(text, starts, length)
    owners = np.append(owner[index.rows], np.iinfo(np.int64).max)
    out = owner[starts].copy()
    many = np.flatnonzero(high - low > 1)
    if len(many):
        ranges, back = np.unique(low[many], return_inverse=True)
        ends = np.empty(len(ranges), np.int64)
        ends[back] = high[many]
        out[many] = np.minimum.reduceat(owners, np.stack([ranges, ends], axis=1).ravel())[::2][back]
    return out


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans of words covered by a window that also starts in an earlier document, by document and shard."""

    @tidy
    def search(table: pa.Table) -> pa.Table:
        texts, which, doc, start = places(table)  # copies are indexed once
        size = np.array([len(t) // WORD_BYTES for t in texts])
        first_doc = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(first_doc, which, doc)
        # Word numbers from 1; a 0 ends every passage.
        first = np.concatenate([[0], np.cumsum(size + 1)])
        words = np.zeros((size.sum(), 8), np.uint8)
        words[:, :WORD_BYTES] = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, WORD_BYTES)
        numbers = np.unique(words.view(np.uint64).ravel(), return_inverse=True)[1] + 1
        text = np.zeros(first[-1], np.int64)
        text[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = numbers
        windows = size - length + 1
        at = np.arange(windows.sum()) + np.repeat(first[:-1] - (np.cumsum(windows) - windows), windows)
        found = earliest(text, at, np.repeat(first_doc, size + 1), length)
        segment = np.repeat(np.arange(len(size)), windows)
        hit = found < first_doc[segment]
        begin, owner = at[hit] - first[segment[hit]], segment[hit]
        new = np.append(True, (begin[1:] > begin[:-1] + length) | (owner[1:] != owner[:-1]))[: len(begin)]
        a = np.flatnonzero(new)
        end = begin[np.append(a[1:], len(begin))[: len(a)] - 1] + length
        begin, owner = begin[a], owner[a]
        # A later document's copy repeats as a whole; the first document's only where an earlier one has the words.
        whole = np.flatnonzero(doc > first_doc[which])
        own = np.flatnonzero(doc == first_doc[which])
        count = np.bincount(owner, minlength=len(texts))
        from_ = np.cumsum(count) - count
        rows = np.repeat(own, count[which[own]])
        n = count[which[own]]
        i = np.arange(n.sum()) + np.repeat(from_[which[own]] - (np.cumsum(n) - n), n)
        return group_spans(np.concatenate([doc[rows], doc[whole]]), np.concatenate([start[rows] + begin[i], start[whole]]),
                           np.concatenate([start[rows] + end[i], start[whole] + size[which[whole]]]))

    return search_repeats(docs, _units, length, GRAM, lambda _, words: words.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES], WORD_BYTES,
                          SHARD_SEGMENTS, search, first_repeats=False)


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove each word covered by ``length`` words that also start in a document with a smaller ``doc_id``.

    Windows are judged before anything is removed.  ``text`` becomes the kept
    words joined by one space if any were removed, and otherwise stays as it
    is.  Adds ``n_words`` and ``n_removed``.  A null text has no words and stays
    null.  ``doc_id`` is a unique integer; other columns pass through.
    """

    @tidy
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            data, offsets = text_bytes(b.column("text"))
            words = words_of(data, offsets)
            texts, gone = b.column("text").to_pylist(), np.zeros(b.num_rows, np.int64)
            for row, spans in enumerate(b.column("spans").to_pylist()):
                if spans:
                    begin, end = merged(spans)
                    gone[row] = (end - begin).sum()
                    a, z = words.first[row], words.first[row + 1]
                    keep = np.ones(z - a, bool)
                    for x, y in zip(begin, end):
                        keep[x:y] = False
                    raw = data[offsets[row] : offsets[row + 1]].tobytes()
                    at = offsets[row]
                    texts[row] = b" ".join(raw[x - at : y - at] for x, y in zip(
                        words.start[a:z][keep].tolist(), words.end[a:z][keep].tolist())).decode("utf-8")
            columns = {c: b.column(c) for c in names} | {
                "text": pa.array(texts, b.schema.field("text").type), "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(gone)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    docs = docs.drop("n_words", "n_removed", "spans")
    names = docs.columns
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return with_spans(docs, repeated_spans(docs, length)).mapInArrow(remove, schema)
