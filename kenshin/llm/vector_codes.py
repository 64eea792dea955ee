"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are trained over all vectors in rounds.  Tasks assign the parts
of their vectors and return sums per entry; only those sums, whose number
depends on the codebooks alone, reach the driver.  All arithmetic is in whole
numbers, so a result does not depend on how the rows are dealt.

Nearest entries are found by Orchard's search: every entry keeps the others
sorted by distance.  From the best entry so far the search walks its list,
jumps to the list of any entry that is nearer, and stops where the list is
beyond twice the current distance, since nothing there can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kenshin.llm.staging import stored
from kenshin.llm.vectors import matrix, whole_vectors


class Codebook:
    """Entries for one part of the vectors, each with its neighbours by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's nearest entry, the lower of equally near ones, and the squared distance."""
        best = np.zeros(len(x), np.int64)
        distance = ((x - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(x), len(self.entries)), bool)
        visited[:, 0] = True
        place = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))  # rows whose search goes on; all take one step at a time
        while len(rows):
            rows = rows[place[rows] < len(self.entries)]
            rows = rows[self.gaps[best[rows], place[rows]] <= 4 * distance[rows]]
            entry = self.neighbours[best[rows], place[rows]]
            place[rows] += 1
            new = ~visited[rows, entry]
            seen, entry = rows[new], entry[new]
            visited[seen, entry] = True
            d = ((x[seen] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (d < distance[seen]) | ((d == distance[seen]) & (entry < best[seen]))
            seen = seen[nearer]
            best[seen], distance[seen], place[seen] = entry[nearer], d[nearer], 0
        return best, distance


@dataclass
class Codebooks:
    """One codebook for each part position."""

    entries: np.ndarray  # part, entry, component

    def parts(self, v: np.ndarray) -> Iterator[np.ndarray]:
        """The vectors' parts by position; a last part that is too short is filled up with zeros."""
        count, _, width = self.entries.shape
        v = np.pad(v, ((0, 0), (0, count * width - v.shape[1])))
        return (v[:, i * width : (i + 1) * width] for i in range(count))

    def assign(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every vector (rows) at every part position (columns)."""
        found = [Codebook(entries).nearest(part) for entries, part in zip(self.entries, self.parts(v))]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _train(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Replace every entry by the floor of the mean of the parts assigned to it; unused entries stay."""
    shape = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(shape[:2], np.int64), np.zeros(shape, np.int64)
        for b in batches:
            if b.num_rows:
                v = matrix(b.column("v"))
                entry, _ = books.assign(v)
                for i, part in enumerate(books.parts(v)):
                    np.add.at(counts[i], entry[:, i], 1)
                    np.add.at(sums[i], entry[:, i], part)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(sums.reshape(-1, shape[2])[used]), pa.list_(pa.int64()))],
            ["entry", "n", "total"])

    partial = vectors.select("v").mapInArrow(add_up, "entry long, n long, total array<long>")
    totals = partial.groupBy("entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(shape[2])]).alias("total"))
    entries = books.entries.reshape(-1, shape[2]).copy()
    for row in totals.collect():  # one row for each entry of the codebooks
        entries[row["entry"]] = [int(t) // row["n"] for t in row["total"]]
    return Codebooks(entries.reshape(shape))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that they refer to.

    Each component x counts as ``floor(scale * x)``.  Vectors are cut into
    ``parts`` equal parts, the last filled up with zeros if need be.  Codebooks
    start with the ``entries`` (256 at most) smallest ids and are trained in
    ``rounds`` rounds.  The table has ``id``, ``label``, ``code`` (two hex digits
    a part) and ``error``, the squared distance between vector and code.

    Vectors that are null or hold a null or a non-finite component are left out,
    and so are those of another length than most.  Repeated rows each count.
    With fewer vectors than entries the codebooks are smaller; an empty table
    gives an empty one.  Extra columns are not read.
    """
    rows = stored(whole_vectors(vectors, scale, key, vector, label), "whole_vectors")
    first = rows.orderBy("id", "v").limit(entries).select("v").toArrow()
    v = matrix(first.column("v")) if first.num_rows else np.zeros((1, parts), np.int64)
    width = max(1, -(-v.shape[1] // parts))
    v = np.pad(v, ((0, 0), (0, parts * width - v.shape[1])))
    books = Codebooks(v.reshape(len(v), parts, width).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _train(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                entry, distance = books.assign(matrix(b.column("v")))
                codes = [row.tobytes().hex() for row in entry.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [b.column("id"), b.column("label"), pa.array(codes), pa.array(distance.sum(axis=1))], ["id", "label", "code", "error"])

    kind = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id long, label {kind}, code string, error long"), books
