"""A uniform shuffle of a table into shards of exact sizes.

A random permutation dealt into shards sends to each shard a number of rows
from each input partition that follows a multivariate hypergeometric law.  That
matrix (partitions x shards) is drawn first, from row counts alone.  Each
partition then deals its own rows out in random order to these counts, the rows
are exchanged, and each shard orders what it got by random keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kenshin.llm.staging import stored

#: Rows that one sorting group of a shard holds on average.
GROUP_ROWS = 100_000


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Sizes at most one apart."""
    return rows // shards + (np.arange(shards) < rows % shards).astype(np.int64)


def communication_matrix(counts: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, distributed as in a uniform shuffle."""
    rng = np.random.default_rng(seed)
    left = sizes.astype(np.int64).copy()
    matrix = np.zeros((len(counts), len(sizes)), np.int64)
    for i, n in enumerate(counts):
        rest = int(n)
        for j in range(len(sizes)):  # one hypergeometric draw per shard; colours are the rows still free in it
            others = int(left[j + 1 :].sum())
            matrix[i, j] = _draw(rng, int(left[j]), others, rest)
            rest -= int(matrix[i, j])
        left -= matrix[i]
    return matrix


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """A hypergeometric draw.  numpy's sampler ends at 10**9 items; above that, rows are drawn in two halves."""
    if n == 0 or good == 0:
        return 0
    if bad == 0:
        return n
    if good + bad < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, n))
    # Chance of a free place, drawn in blocks within which it hardly changes.
    got, step = 0, max(1, (good + bad) // 10_000)
    while n > 0:
        k = min(step, n)
        x = min(good, max(k - bad, int(rng.binomial(k, good / (good + bad)))))
        got, good, bad, n = got + x, good - x, bad - (k - x), n - k
    return got


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Every assignment of rows to places is equally likely; shard sizes differ by
    one at most, however rows repeat or tie.  Null values are ordinary values.
    An empty table gives an empty table.  Columns named ``shard`` or ``slot``
    are replaced.
    """
    held = stored(df.drop("shard", "slot"), "shard_input")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = sum(b.num_rows for b in batches)
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": pa.array([n], pa.int64())})

    # The stored table is read twice by the same scan, so partition numbers and row order hold.
    parts = held.mapInArrow(count, "part int, n long").collect()
    counts = np.zeros(max((r.part for r in parts), default=-1) + 1, np.int64)
    for r in parts:
        counts[r.part] = r.n
    rows = int(counts.sum())
    matrix = communication_matrix(counts, shard_sizes(rows, shards), seed)
    groups = max(1, rows // shards // GROUP_ROWS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        rng = np.random.default_rng([seed, part])
        to = np.repeat(np.arange(shards, dtype=np.int32), matrix[part]) if part < len(matrix) else np.zeros(0, np.int32)
        rng.shuffle(to)
        for b in batches:
            if at + b.num_rows > len(to):
                raise RuntimeError("the stored table changed between its two reads")
            key = rng.integers(0, 2**63, b.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(to[at : at + b.num_rows]), pa.array(key)], [*b.schema.names, "shard", "_key"])
            at += b.num_rows

    schema = T.StructType([*held.schema, T.StructField("shard", T.IntegerType()), T.StructField("_key", T.LongType())])
    dealt = stored(held.mapInArrow(deal, schema), "shard_dealt").withColumn("_group", F.shiftright("_key", 32) % groups)
    # A shard's order: groups one after another, random keys within a group.
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("_key")) - 1
    return (dealt.withColumn("_place", place).join(starts, ["shard", "_group"])
            .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long"))
            .select(*held.columns, "shard", "slot"))
