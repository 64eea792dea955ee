"""Near-duplicate documents: MinHash bands, odd sketches, then full shingle sets.

1. Every document gets MinHash samples of its word shingles.  Their bands are
   bucket keys.  The samples are also folded into an odd sketch: each flips one
   bit, so the bits in which two sketches differ tell how many samples differ.
2. Equal shingle sets are one node from here on, however many copies there are.
3. In each bucket, sketches that allow the wanted similarity are linked; the
   connected groups are the only places where near duplicates can be.
4. Each group's documents are compared on their full sets, and confirmed links
   are joined to components.

Groups above ``BLOCK`` members, or whose texts and shingle sets take more than
``BLOCK_BYTES``, are compared in pairs of blocks, so a task's memory stays
bounded and no link is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kenshin.llm.arrays import mix, slices, text_bytes, window_hash, window_starts, window_sums, words_of
from kenshin.llm.components import components
from kenshin.llm.staging import in_small_batches, stored, tidy

#: Words in a shingle, and the least similarity of a link in percent.
SHINGLE, SIMILAR = 5, 75
#: A pair with similarity 0.75 misses all 32 bands of 4 samples with a chance of 6 in a million.
BANDS, ROWS = 32, 4
SKETCH_BITS = 512
#: Estimates below this are discarded unseen: five standard deviations below the wanted similarity.
LEAST_ESTIMATE = 0.53
#: Members of a bucket or group that one task compares at once.
BLOCK = 20_000
#: Bytes of texts and shingle sets that a block of a group has on average.
BLOCK_BYTES = 64 << 20

_RNG = np.random.Generator(np.random.PCG64(5))
_TIMES = _RNG.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _RNG.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of every text, and each text's first index.

    A text with fewer words than a shingle has its whole word sequence as one; one without words has none.
    """
    words = words_of(*text_bytes(texts), lower=True)
    count = np.diff(words.first)
    short = words.first[:-1][(count > 0) & (count < SHINGLE)]
    start = np.sort(np.concatenate([window_starts(words.first, SHINGLE), short]))
    end = np.minimum(start + SHINGLE, np.repeat(words.first[1:], np.where(count < SHINGLE, np.minimum(count, 1), count - SHINGLE + 1)))
    hashes = window_hash(window_sums(words.hashes), start, end)
    at = np.searchsorted(start, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    return np.concatenate([*sets, hashes[:0]]), np.cumsum([0, *map(len, sets)])


def samples(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash samples of non-empty sets, a row for each."""
    out = np.empty((len(first) - 1, BANDS * ROWS), np.uint64)
    for j in range(BANDS * ROWS):
        out[:, j] = np.minimum.reduceat(hashes * _TIMES[j] + _PLUS[j], first[:-1])
    return out


def odd_sketches(mins: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples, as rows of 64-bit words."""
    bit = (mix(mins + _PLUS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount((bit + np.arange(len(mins))[:, None] * SKETCH_BITS).ravel(), minlength=len(mins) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(bool).reshape(len(mins), SKETCH_BITS), axis=1).view(np.uint64)


def differing_bits(similarity: float) -> int:
    """Bits in which two sketches of such a similarity differ on average."""
    flips = 2 * BANDS * ROWS * (1 - similarity)
    return int(SKETCH_BITS / 2 * (1 - np.exp(-2 * flips / SKETCH_BITS)))


def _sets_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` of all rows, made slice by slice so that only the sets stay in memory."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for b in slices(table.select(["text"]).to_batches()):
        found, first = shingle_sets(b.column("text"))
        hashes.append(found)
        sizes.append(np.diff(first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


@tidy
def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches):
        hashes, first = shingle_sets(b.column("text"))
        size = np.diff(first)
        full = np.flatnonzero(size)
        bands, odd = np.full(len(size), None, object), np.full(len(size), None, object)
        sums = np.zeros((2, len(size)), np.uint64)
        if len(full):
            at = np.append(first[:-1][full], first[-1])
            mins = samples(hashes, at)
            keys = mix(mins * _TIMES).reshape(len(full), BANDS, ROWS).sum(axis=2, dtype=np.uint64)
            bands[full] = [x.tobytes() for x in keys]
            odd[full] = [x.tobytes() for x in odd_sketches(mins)]
            for i, times in enumerate(_TIMES[:2]):
                sums[i, full] = np.add.reduceat(mix(hashes * times), at[:-1])
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), pa.array(size), pa.array(np.diff(text_bytes(b.column("text"))[1]) + 8 * size), *(pa.array(s.view(np.int64)) for s in sums),
             pa.array(bands, pa.binary()), pa.array(odd, pa.binary())],
            ["doc_id", "n_shingles", "held", "set_a", "set_b", "bands", "odd"])


@tidy
def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, 5000):
            part = b.slice(at, 5000)
            keys = np.frombuffer(b"".join(part.column("bands").to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(part.column("doc_id").to_numpy(), BANDS))], ["bucket", "doc_id"])


def _in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Add ``block``: large groups are laid out so that every two members share a block.

    A group is large above ``BLOCK`` members or, if members have ``held`` bytes, above ``BLOCK_BYTES`` of them.
    """
    held = F.sum("held") if "held" in members.columns else F.lit(0)
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("count"), held.alias("_held")).filter("count > 1").withColumn(
        "_n", F.greatest(F.ceil(F.col("count") / BLOCK), F.ceil(F.col("_held") / BLOCK_BYTES)).cast("int"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("_n")).cast("int")
    return (members.join(sizes.select(key, "_n"), key)
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
            .withColumn("block", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_n", "_own", "_other", key))


def _search(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all members which ``linked`` connects: each found member is compared with those not yet found."""
    rest = np.arange(n)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = linked(at, rest)
            for x in rest[near]:
                queue.append(int(x))
                yield at, int(x)
            rest = rest[~near]


def _links(table: pa.Table, exact: bool) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    odd = np.frombuffer(b"".join(table.column("odd").to_pylist()), np.uint64).reshape(len(ids), -1)
    most = differing_bits(LEAST_ESTIMATE)

    def alike(x: int, others: np.ndarray) -> np.ndarray:
        return np.bitwise_count(odd[others] ^ odd[x]).sum(axis=1) <= most

    if exact:
        hashes, first = _sets_of(table)
        size = np.diff(first)

    def same(x: int, others: np.ndarray) -> np.ndarray:
        near = alike(x, others)
        near &= 100 * np.minimum(size[others], size[x]) >= SIMILAR * np.maximum(size[others], size[x])
        own = hashes[first[x] : first[x + 1]]
        for i in np.flatnonzero(near):
            o = others[i]
            theirs = hashes[first[o] : first[o + 1]]
            both = int((own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs).sum())
            near[i] = 100 * both >= SIMILAR * (len(own) + len(theirs) - both)
        return near

    found = [(ids[a], ids[b]) for a, b in _search(len(ids), same if exact else alike)]
    return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})


@tidy
def _candidate_links(table: pa.Table) -> pa.Table:
    return _links(table, exact=False)


@tidy
def _confirmed_links(table: pa.Table) -> pa.Table:
    return _links(table, exact=True)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``docs`` has unique integer ``doc_id`` and ``text``; other columns are not
    read.  Documents are linked if at least 75 % of their joint five-word
    shingles (A-Z in lower case) are common.  ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the document that has it.  A
    document without words, or with a null text, is linked with nothing.
    """
    docs = in_small_batches(docs.select("doc_id", "text"))
    sketched = stored(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, held long, set_a long, set_b long, bands binary, odd binary"), "sketches")
    sets = sketched.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    nodes = sketched.join(sets.select(F.col("node").alias("doc_id")), "doc_id")
    buckets = nodes.select("doc_id", "bands").mapInArrow(_band_keys, "bucket long, doc_id long")
    shared = stored(_in_blocks(buckets, "bucket"), "buckets")
    odd = sketched.select("doc_id", "odd")
    candidates = shared.join(odd, "doc_id").groupBy("block").applyInArrow(_candidate_links, "a long, b long")
    groups = components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    members = groups.join(sketched.select("doc_id", "held"), "doc_id")
    compared = _in_blocks(members, "group").drop("held").join(odd, "doc_id").join(docs, "doc_id")
    confirmed = components(compared.groupBy("block").applyInArrow(_confirmed_links, "a long, b long"))
    found = sets.join(confirmed, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    out = sketched.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept"))
