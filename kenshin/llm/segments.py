"""Bring together all places where a long string may repeat.

A window is a run of ``length`` units (bytes or words) of one document.  Every
window has an anchor: the short string in it with the smallest fingerprint.
Equal windows have equal anchors, so neighbouring windows with one anchor
travel as one segment, and all segments of an anchor meet in one group.

Most anchors occur once, and their text need not travel at all.  A first pass
counts anchors and marks those that occur twice in a bitmap of fixed size.  A
bitmap that fills up lets more segments through but never loses one.

An anchor that is very frequent would make one group grow with the corpus.  Of
its windows only those that repeat go on, divided by a second anchor.  Copies of
what is left are counted by Spark, and only the first document's copy is
searched: all others repeat as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kenshin.llm.arrays import mix, slices, text_bytes, window_hash, window_starts, window_sums
from kenshin.llm.staging import in_small_batches, stored, tidy

#: Bits of the anchor bitmap, and tables that share them: 16 MB in all.
FILTER_BITS, FILTER_PARTS = 27, 64
#: An anchor is frequent if its segments would fill so many groups.
FREQUENT_GROUPS = 4
_PLACE_BITS = np.uint64(26)

#: Units of the texts of a batch (fingerprint values), and each text's first unit.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    n = len(x)
    blocks = np.full(-(-(n + width) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    blocks[:n] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def cut(values: np.ndarray, first: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of all windows: anchor fingerprint, first and last window start."""
    starts = window_starts(first, length)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    at = np.arange(len(values) - gram + 1)
    grams = window_hash(window_sums(values), at, at + gram)
    # Equal fingerprints fall to the first place, which is the same one in equal windows.
    place = np.uint64((1 << int(_PLACE_BITS)) - 1)
    least = sliding_min((grams & ~place) | (at.astype(np.uint64) & place), length - gram + 1)[starts]
    anchor = starts + (((least & place).astype(np.int64) - starts) & int(place))
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    begin = np.flatnonzero(new)
    # Anchors have small fingerprints; mixed, they spread evenly again.
    return mix(grams[anchor[begin]] + np.uint64(1)), starts[begin], starts[np.append(begin[1:], len(starts)) - 1]


def divide(values: np.ndarray, anchor: np.ndarray, begin: np.ndarray, last: np.ndarray, length: int, gram: int,
           repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of those windows that ``repeats`` marks, by the old anchor and a second one."""
    if not len(begin):
        return anchor, begin, last
    at, segment = windows_of(begin, last)
    slot = window_hash(window_sums(values), at, at + length) >> np.uint64(64 - FILTER_BITS)
    keep = (repeats[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    at, segment = at[keep], segment[keep]
    place = np.arange(len(values) - gram + 1)
    grams = mix(window_hash(window_sums(values), place, place + gram) + np.uint64(2))
    key = mix(anchor[segment] + sliding_min(grams, length - gram + 1)[at])
    new = np.append(True, (key[1:] != key[:-1]) | (segment[1:] != segment[:-1]) | (at[1:] != at[:-1] + 1))[: len(at)]
    first = np.flatnonzero(new)
    return key[first], at[first], at[np.append(first[1:], len(at))[: len(first)] - 1]


def windows_of(begin: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of the segments, and its segment."""
    count = last - begin + 1
    return np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count), np.repeat(np.arange(len(begin)), count)


def repeated_anchors(docs: DataFrame, units: Units, length: int, gram: int, most: int) -> tuple[np.ndarray, int, np.ndarray, int]:
    """Bitmap of the anchors that occur twice or more and how many segments they have; the same for those above ``most``.

    Anchors above ``most`` are given as sorted slots of the bitmap and are not in the first count.
    """
    docs = in_small_batches(docs)
    shift = np.uint64(64 - FILTER_BITS)
    per_part = 1 << (FILTER_BITS - FILTER_PARTS.bit_length() + 1)

    @tidy
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint32)]
        for b in slices(batches):
            found.append((cut(*units(*text_bytes(b.column("text"))), length, gram)[0] >> shift).astype(np.uint32))
            if sum(map(len, found)) > 4_000_000:
                yield from split(np.sort(np.concatenate(found)))
                found = found[:1]
        yield from split(np.sort(np.concatenate(found)))

    def split(x: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = np.searchsorted(x, np.arange(FILTER_PARTS + 1) * per_part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(FILTER_PARTS)), pa.array([x[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
            ["part", "slots"])

    @tidy
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for b in batches:
            for part, x in zip(b.column("part").to_pylist(), b.column("slots")):
                seen = counts.setdefault(part, np.zeros(per_part, np.uint32))
                slot, n = np.unique(np.frombuffer(x.as_buffer(), np.uint32) - np.uint32(part * per_part), return_counts=True)
                seen[slot] = np.minimum(seen[slot] + n, (1 << 32) - 1)
        for part, seen in counts.items():
            frequent = np.flatnonzero(seen > most)
            many = int(seen[frequent].sum(dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([np.packbits(seen > 1).tobytes()], pa.binary()),
                 pa.array([int(seen[seen > 1].sum(dtype=np.int64)) - many]),
                 pa.array([(frequent + part * per_part).tobytes()], pa.binary()), pa.array([many])],
                ["part", "bits", "live", "frequent", "many"])

    rows = (docs.select("text").mapInArrow(slots, "part long, slots binary").repartition(FILTER_PARTS, "part")
            .mapInArrow(mark, "part long, bits binary, live long, frequent binary, many long").collect())  # 64 rows of 256 KB
    bits = np.zeros((FILTER_PARTS, per_part // 8), np.uint8)
    for r in rows:
        bits[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    frequent = np.sort(np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["frequent"], np.int64) for r in rows)]))
    return bits.ravel(), sum(r["live"] for r in rows), frequent, sum(r["many"] for r in rows)


def is_in(slot: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which slots are among the sorted ``chosen`` ones."""
    return np.append(chosen, -1)[np.searchsorted(chosen, slot)] == slot


def repeated_windows(docs: DataFrame, units: Units, length: int, gram: int, frequent: Broadcast) -> np.ndarray:
    """Bitmap, in 64-bit words, of the windows with a frequent anchor that occur twice or more."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            values, first = units(*text_bytes(b.column("text")))
            anchor, begin, last = cut(values, first, length, gram)
            own = is_in((anchor >> np.uint64(64 - FILTER_BITS)).astype(np.int64), frequent.value)
            if own.any():
                at, _ = windows_of(begin[own], last[own])
                window, n = np.unique(window_hash(window_sums(values), at, at + length), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(window.view(np.int64)), pa.array(n)], ["window", "n"])

    slot = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    words = (docs.select("text").mapInArrow(run, "window long, n long").groupBy("window").agg(F.sum("n").alias("n")).filter("n > 1")
             .select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow())  # 32 MB at most
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def search_repeats(docs: DataFrame, units: Units, length: int, gram: int, content: Callable[[np.ndarray, np.ndarray], np.ndarray],
                   unit_bytes: int, group_segments: int, search: Callable[[pa.Table], pa.Table], first_repeats: bool) -> DataFrame:
    """What ``search`` finds in groups of segments whose anchor occurs elsewhere: ``doc_id`` and ``spans``.

    ``content`` gives the bytes or values to carry for the units, ``unit_bytes``
    for each.  A group has ``bucket``, ``content`` and its places, ``doc_ids``
    and ``starts``.  All segments with one anchor have one bucket; buckets have
    about ``group_segments``.  ``first_repeats`` tells whether the first of
    several copies counts as a repeat too.
    """
    bits, live, frequent, many = repeated_anchors(docs, units, length, gram, FREQUENT_GROUPS * group_segments)
    context = docs.sparkSession.sparkContext
    shared, often = context.broadcast(bits), context.broadcast(frequent)
    found = _segments(docs, units, length, gram, content, max(1, live // group_segments), shared, often, None)
    spans = "doc_id long, spans array<long>"
    if not len(frequent):
        return found.groupBy("bucket").applyInArrow(search, spans)
    repeats = context.broadcast(repeated_windows(docs, units, length, gram, often))
    copies = stored(_segments(docs, units, length, gram, content, max(1, many // group_segments), shared, often, repeats), "copies")
    firsts = copies.groupBy("bucket", "content").agg(F.min(F.array_min("doc_ids")).alias("first"), F.sum(F.size("doc_ids")).alias("n"))
    placed = copies.join(firsts, ["bucket", "content"]).withColumn("place", F.arrays_zip("doc_ids", "starts"))
    own = placed.withColumn("place", F.filter("place", lambda x: x["doc_ids"] == F.col("first"))).filter(F.size("place") > 0).select(
        (-1 - F.col("bucket")).alias("bucket"), F.col("place.doc_ids").alias("doc_ids"), F.col("place.starts").alias("starts"), "content")
    size = F.octet_length("content") / unit_bytes
    whole = (placed.select("first", "n", size.cast("long").alias("size"), F.inline("place").alias("doc_id", "start"))
             .filter("n > 1" if first_repeats else "doc_id > first")
             .select("doc_id", F.array("start", F.col("start") + F.col("size")).alias("spans")))
    return found.unionByName(own).groupBy("bucket").applyInArrow(search, spans).unionByName(whole)


def _segments(docs: DataFrame, units: Units, length: int, gram: int, content: Callable[[np.ndarray, np.ndarray], np.ndarray],
              groups: int, shared: Broadcast, often: Broadcast, repeats: Broadcast | None) -> DataFrame:
    """Segments with a repeated anchor: the frequent ones, divided, if ``repeats`` is given, and otherwise the rest."""
    buckets = np.uint64(groups)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for b in slices(batches):
            data, offsets = text_bytes(b.column("text"))
            values, first = units(data, offsets)
            anchor, begin, last = cut(values, first, length, gram)
            slot = (anchor >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            keep = (marked[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
            keep &= is_in(slot, often.value) == (repeats is not None)
            anchor, begin, last = anchor[keep], begin[keep], last[keep]
            if repeats is not None:
                anchor, begin, last = divide(values, anchor, begin, last, length, gram, repeats.value)
            carried = content(data, values)
            size = carried.nbytes // max(len(carried), 1)
            raw = carried.tobytes()  # Arrow never lets go of views that it reads
            doc = np.searchsorted(first, begin, "right") - 1
            # Text that repeats itself gives the same segment again and again: send it once with all its places.
            _, one, which = np.unique(window_hash(window_sums(values), begin, last + length), return_index=True, return_inverse=True)
            order = np.argsort(which, kind="stable")
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(which, minlength=len(one)))), pa.int32())
            lists = lambda x: pa.ListArray.from_arrays(offsets, pa.array(x[order], pa.int64()))
            yield pa.RecordBatch.from_arrays([
                pa.array((anchor[one] % buckets).astype(np.int64)), lists(b.column("doc_id").to_numpy()[doc]), lists(begin - first[doc]),
                pa.array([raw[size * a : size * (z + length)] for a, z in zip(begin[one].tolist(), last[one].tolist())], pa.binary()),
            ], ["bucket", "doc_ids", "starts", "content"])

    return docs.select("doc_id", "text").mapInArrow(run, "bucket long, doc_ids array<long>, starts array<long>, content binary")


def places(table: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct contents of a group, and for each place its content's index, document and start."""
    coded = table.column("content").combine_chunks().dictionary_encode()
    docs = table.column("doc_ids").combine_chunks()
    which = np.repeat(coded.indices.to_numpy(), docs.value_lengths().to_numpy())
    return coded.dictionary.to_pylist(), which, docs.flatten().to_numpy(), table.column("starts").combine_chunks().flatten().to_numpy()


def group_spans(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
    """A row per document with the maximal runs of its spans as begin, end, begin, end, ..."""
    order = np.lexsort((begin, doc))
    ids, nth = np.unique(doc[order], return_inverse=True)
    begin, end = begin[order] + (nth << 40), end[order] + (nth << 40)  # documents lie far apart on one line
    reach = np.maximum.accumulate(end)
    new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1])[: len(begin)])
    last = np.append(new[1:], len(begin))[: len(new)] - 1
    pairs = np.stack([begin[new], reach[last]], axis=1).ravel() & ((1 << 40) - 1)
    offsets = np.append(0, np.cumsum(np.bincount(nth[new], minlength=len(ids)))) * 2
    return pa.table({"doc_id": pa.array(ids, pa.int64()),
                     "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pairs, pa.int64()))})


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans`` to every document: lists from all groups, null where there are none."""
    found = spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return docs.join(found, "doc_id", "left")


def merged(spans: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by spans that may overlap or touch."""
    if not spans:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x = np.array(spans, np.int64).reshape(-1, 2)
    x = x[np.argsort(x[:, 0], kind="stable")]
    reach = np.maximum.accumulate(x[:, 1])
    new = np.flatnonzero(np.append(True, x[1:, 0] > reach[:-1]))
    return x[new, 0], reach[np.append(new[1:], len(x)) - 1]
