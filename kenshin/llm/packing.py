"""Packing of tokenised documents into sequences of a fixed length.

Only lengths matter to a packing, and there are at most as many lengths as a
sequence has tokens.  So the search works on counts by length: it finds filling
patterns, each used many times, and its size does not depend on the number of
documents.  Spark then gives each document its place: documents of one length
are numbered, and each pattern takes a range of these numbers.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kenshin.llm.staging import stored, tidy

TABLE_SIZE = 600_000
#: Bytes of text that a task splits into words at once.
PART_BYTES = 4 << 20
#: Steps that the search may go back; the best packing found so far is then used.
MAX_STEPS = 20_000
#: A letter and punctuation behind it, which the tokenizer never joins.  Other letters may normalise to
#: a letter and a mark, and marks are joined with punctuation.
LETTER_END = r"([a-zß-öø-ÿ])([,.;:!?)%*#&$])"
_tables: dict[int, IdTable] = {}


class IdTable:
    """Word -> its ids as little-endian 32-bit values.

    Words that are not in the table yet are tokenised together, many in one
    text.  The tokenizer drops white space, joins nothing across it and splits
    punctuation from letters, so a word's ids do not depend on its neighbours.
    When the table is full, only words used since it was last full are kept.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        letters = "abcdefghijklmnopqrstuvwxyz"
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        #: Whether words of these letters reach the model as they are.
        self.direct = bool(normal and split) and [
            piece for piece, _ in split.pre_tokenize_str(normal.normalize_str(letters))] == [letters]

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each of ``words``, which differ."""
        if len(self.recent) + len(words) > TABLE_SIZE // 2:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        new = []
        for w in words:
            if w not in recent:
                if w in older:
                    recent[w] = older[w]
                else:
                    new.append(w)
        if self.direct:
            tokenise, others = self.tokenizer.model.tokenize, []
            for w in new:
                if w.isascii() and w.isalpha() and w.islower():
                    recent[w] = array("I", [t.id for t in tokenise(w)]).tobytes()
                else:
                    others.append(w)
            new = others
        self._tokenise(new)
        return [recent[w] for w in words]

    def _tokenise(self, words: list[str]) -> None:
        for i in range(0, len(words), 100):
            part = words[i : i + 100]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            starts = np.fromiter((a for a, _ in found.offsets), np.int64)
            ends = np.searchsorted(starts, np.cumsum([len(w) + 1 for w in part])).tolist()
            self.recent.update((w, ids[4 * a : 4 * b]) for w, a, b in zip(part, [0, *ends], ends))

    def ids(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; a null has none."""
        texts = pc.fill_null(texts, "")
        # The tokenizer lower-cases, except in the strings of its special tokens.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, LETTER_END, r"\1 \2"))
        words = split.flatten().dictionary_encode()
        ids = pa.array(self.look_up(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        # The ids of all words follow each other in one buffer, so each text's are a slice of it.
        _, places, data = ids.buffers()
        counts = pc.list_value_length(split).to_numpy()
        edges = np.frombuffer(places, np.int64, len(ids) + 1)[np.append(0, np.cumsum(counts))].tolist()
        data = data.to_pybytes() if data else b""
        return [data[a:b] for a, b in zip(edges, edges[1:])]


def _runs(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of items whose sizes add up to ``most``, or that hold one item."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total + size > most and i > start:
            yield start, i
            start, total = i, 0
        total += size
    if sizes:
        yield start, len(sizes)


@dataclass
class Pattern:
    """A filling used ``times`` times: (length, how many documents of it), longest first."""

    times: int
    items: list[tuple[int, int]]


def fillings(counts: np.ndarray, room: int, width: int = 3) -> list[dict[int, int]]:
    """Undominated fillings of ``room``, least waste first.

    Long rooms take the longest documents until three more can close them.  The
    rest is closed by the best one, two or three documents; a filling counts
    only if it wastes less than every filling with fewer documents, since those
    leave more small documents for later.
    """
    left = counts.copy()
    base: dict[int, int] = {}
    while True:
        fit = np.flatnonzero(left[: room + 1])
        if not len(fit) or room <= 3 * fit[-1]:
            break
        top = int(fit[-1])
        n = max(1, min(int(left[top]), room // top - 2))
        base[top] = base.get(top, 0) + n
        left[top] -= n
        room -= n * top
    found: list[tuple[int, dict[int, int]]] = [(room, base)]
    if len(fit):
        longest = np.zeros(room + 1, np.int64)  # longest document that fits in each room
        longest[fit] = fit
        np.maximum.accumulate(longest, out=longest)
        tries = [(int(longest[room]),)]
        if tries[0][0] < room:
            pair = fit + longest[room - fit]
            a = int(fit[len(fit) - 1 - np.argmax(pair[::-1])])
            tries.append((a, int(longest[room - a])))
            if pair.max() < room:
                for a in fit[::-1][:64]:
                    rest = room - int(a)
                    inner = fit[fit <= rest]
                    if len(inner):
                        sums = inner + longest[rest - inner]
                        b = int(inner[np.argmax(sums)])
                        tries.append((int(a), b, int(longest[rest - b])))
        best = room
        for items in sorted(tries, key=len):
            use = dict(base)
            for x in items:
                if x:
                    use[x] = use.get(x, 0) + 1
            waste = room - sum(items)
            if waste < best and all(k <= counts[x] for x, k in use.items()):
                best = waste
                found.append((waste, use))
    found.sort(key=lambda x: x[0])
    return [use for _, use in found[:width]]


def best_fit(counts: np.ndarray, size: int) -> list[Pattern]:
    """Longest document first, then always the longest that still fits."""
    left, out = counts.astype(np.int64).copy(), []
    while (have := np.flatnonzero(left)).size:
        use, room = {}, size
        while len(fit := have[have <= room]):
            x = int(fit[-1])
            n = min(int(left[x]), room // x)
            use[x] = n
            room -= n * x
            have = fit[:-1]
        times = min(int(left[x]) // k for x, k in use.items())
        for x, k in use.items():
            left[x] -= times * k
        out.append(Pattern(times, sorted(use.items(), reverse=True)))
    return out


def bin_completion(counts: np.ndarray, size: int, max_steps: int = MAX_STEPS) -> list[Pattern]:
    """Patterns that pack ``counts[length]`` documents of each length into few sequences of ``size``.

    Depth-first: the longest document left is completed by one of the
    undominated fillings.  A branch ends when its waste so far leaves no way to
    beat the best packing known, which at the start is best-fit's.
    """
    counts = counts.astype(np.int64)
    total = int((counts * np.arange(len(counts))).sum())
    best = best_fit(counts, size)
    n_best, least = sum(p.times for p in best), -(-total // size)
    left, made, wasted, steps = counts.copy(), [], 0, 0
    open_choices: list[list[dict[int, int]]] = []
    choices: list[dict[int, int]] | None = None
    while n_best > least and steps < max_steps:
        steps += 1
        if choices is None:
            have = np.flatnonzero(left)
            if not len(have):
                n_best, best = sum(p.times for p in made), [Pattern(p.times, list(p.items)) for p in made]
                choices = []
            else:
                top = int(have[-1])
                left[top] -= 1
                choices = [use | {top: use.get(top, 0) + 1} for use in fillings(left, size - top)][::-1]
                left[top] += 1
        allowed = (n_best - 1) * size - total
        while choices:
            use = choices.pop()
            times = min(int(left[x]) // k for x, k in use.items())
            waste = size - sum(x * k for x, k in use.items())
            if waste:  # keep the number of wasteful fillings low: later documents may close better
                times = min(times, max(1, (allowed - wasted) // waste))
            if times and wasted + times * waste <= allowed:
                break
        else:
            if not made:
                break
            last = made.pop()
            for x, k in last.items:
                left[x] += last.times * k
            wasted -= last.times * (size - sum(x * k for x, k in last.items))
            choices = open_choices.pop()
            continue
        for x, k in use.items():
            left[x] -= times * k
        wasted += times * waste
        made.append(Pattern(times, sorted(use.items(), reverse=True)))
        open_choices.append(choices)
        choices = None
    return best


def tokenised_pieces(df: DataFrame, tokenizer_path: str, size: int, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens: document, ``piece``, ``start``, ``length`` and ``ids``.

    Each document's ids end with id 0, so a null or empty text has one token.
    """
    tokenizer = open(tokenizer_path, encoding="utf-8").read()
    key = zlib.crc32(tokenizer.encode())

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _tables:
            _tables[key] = IdTable(tokenizer)
        table = _tables[key]
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
            for first, last in _runs(sizes, PART_BYTES):
                part = batch.slice(first, last - first)
                docs, piece, start, length, ids = [], [], [], [], []
                for d, data in zip(part.column(doc), table.ids(part.column(text))):
                    data += b"\0\0\0\0"
                    for i in range(0, len(data), 4 * size):
                        docs.append(d.as_py())
                        piece.append(i // (4 * size))
                        start.append(i // 4)
                        ids.append(data[i : i + 4 * size])
                        length.append(len(ids[-1]) // 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, batch.schema.field(doc).type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], [doc, "piece", "start", "length", "ids"])

    schema = T.StructType([df.schema[doc], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    return df.select(doc, text).mapInArrow(run, schema)


def place(pieces: DataFrame, size: int, doc: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length`` from 1 to ``size``.

    Each sequence's pieces follow each other without gaps from offset 0.  An
    empty table stays empty.
    """
    counts = np.zeros(size + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[r["length"]] = r["count"]
    sequence, keys, firsts, each, offsets = 0, [], [], [], []
    taken = np.zeros(size + 1, np.int64)
    for p in bin_completion(counts, size):
        offset = 0
        for x, k in p.items:
            keys.append((x << 44) + int(taken[x]))
            firsts.append(sequence)
            each.append(k)
            offsets.append(offset)
            taken[x] += p.times * k
            offset += x * k
        sequence += p.times
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    keys, firsts, each, offsets = (np.array(a, np.int64)[order] for a in (keys, firsts, each, offsets))

    # Number the pieces of each length: in groups by hash, with each group's start from the groups' sizes.
    groups = int(max(8, counts.max() // 50_000))
    numbered = pieces.withColumn("_group", F.pmod(F.xxhash64(doc, "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy(doc, "piece")) - 1
    ranked = numbered.withColumn("_rank", rank).join(starts, ["length", "_group"]).withColumn(
        "_rank", F.col("_rank") + F.col("_start")).select(*pieces.columns, "_rank")

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, r = b.column("length").to_numpy(), b.column("_rank").to_numpy()
            i = np.searchsorted(keys, (x << 44) + r, "right") - 1
            nth = r - (keys[i] & ((1 << 44) - 1))
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(firsts[i] + nth // each[i]), pa.array(offsets[i] + nth % each[i] * x)],
                [*b.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(run, T.StructType(
        [*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def pack(df: DataFrame, tokenizer_path: str, size: int = 2048, doc: str = "doc_id", text: str = "text",
         digest: bool = False) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``size`` tokens.

    Returns a row per piece: document, ``piece``, ``start``, ``length``, ``ids``
    (little-endian 32-bit values; with ``digest`` their CRC-32 as ``ids_crc32``
    instead), ``sequence_id`` and ``offset``.  Only documents longer than
    ``size`` are cut.  Document ids must be unique; other columns are left out.
    """
    pieces = tokenised_pieces(df, tokenizer_path, size, doc, text)
    if digest:
        pieces = pieces.select(doc, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place(stored(pieces, "pack_pieces"), size, doc)
