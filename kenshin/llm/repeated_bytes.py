"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kenshin.llm.arrays import BYTE_VALUES
from kenshin.llm.segments import group_spans, merged, places, search_repeats, with_spans
from kenshin.llm.staging import tidy
from kenshin.llm.suffixes import repeated

#: Bytes of the strings whose fingerprint anchors a window, and segments in a group.
GRAM, GROUP_SEGMENTS = 128, 2_500


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], offsets


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans of bytes covered by a string of ``length`` bytes that also starts elsewhere, by document and group."""

    @tidy
    def search(table: pa.Table) -> pa.Table:
        texts, which, doc, start = places(table)  # copies of a segment are sorted once
        size = np.array([len(t) for t in texts])
        first = np.concatenate([[0], np.cumsum(size)])
        windows = size - length + 1
        at = np.arange(windows.sum()) + np.repeat(first[:-1] - (np.cumsum(windows) - windows), windows)
        hit = repeated(np.frombuffer(b"".join(texts), np.uint8), at, length)
        begin, end, owner = _runs_by_segment(at[hit], first, length)
        many = np.bincount(which, minlength=len(texts)) > 1
        single = ~many[owner]
        begin, end, owner = (begin - first[owner])[single], (end - first[owner])[single], owner[single]
        row_of = np.empty(len(texts), np.int64)
        row_of[which] = np.arange(len(which))
        rows = row_of[owner]
        whole = np.flatnonzero(many[which])
        return group_spans(np.concatenate([doc[rows], doc[whole]]), np.concatenate([start[rows] + begin, start[whole]]),
                           np.concatenate([start[rows] + end, start[whole] + size[which[whole]]]))

    return search_repeats(docs, _units, length, GRAM, lambda data, _: data, 1, GROUP_SEGMENTS, search, first_repeats=True)


def _runs_by_segment(hits: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows, kept apart by segment: begin, end and segment."""
    owner = np.searchsorted(first, hits, "right") - 1
    new = np.append(True, (hits[1:] > hits[:-1] + length) | (owner[1:] != owner[:-1]))[: len(hits)]
    a = np.flatnonzero(new)
    return hits[a], hits[np.append(a[1:], len(hits))[: len(a)] - 1] + length, owner[a]


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are read as UTF-8; the same document counts as elsewhere, matches
    never cross documents, and strings are judged before anything is removed.
    Returns ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans``.  A null text is empty; a text shorter than
    ``length`` stays whole.  ``doc_id`` is unique; other columns are not read.
    """
    docs = docs.select("doc_id", "text")

    @tidy
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept, counts = [], np.zeros((b.num_rows, 3), np.int64)
            for row, (text, spans) in enumerate(zip(b.column("text"), b.column("spans"))):
                data = (text.as_py() or "").encode("utf-8")
                begin, end = merged(spans.as_py())
                counts[row] = len(data), (end - begin).sum(), len(begin)
                edges = [0, *np.stack([begin, end], axis=1).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(x) for x in counts.T.copy())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_spans(docs, repeated_spans(docs, length)).select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
