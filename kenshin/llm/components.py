"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kenshin.llm.staging import stored


def spanning_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of some links and the smallest node that each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by a star around each of their components."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        a, b = np.append(a, batch.column(0).to_numpy()), np.append(b, batch.column(1).to_numpy())
        if len(a) > 1_000_000:  # what is left has no more links than nodes
            a, b = spanning_roots(a, b)
            a, b = a[a != b], b[a != b]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            a, b = a[:0], b[:0]
    if len(a):
        a, b = spanning_roots(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    rounds grows with the logarithm of the largest component, and links never
    become more.  Each round is stored, so a lost executor repeats one round.
    """
    edges = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a != b")
                   .mapInArrow(_contract, "a long, b long").distinct(), "links")
    state = None
    while True:
        # Large step: from both directions, link each larger neighbour to the smallest node around.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = both.filter("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small step: link each node and its smaller neighbours to the smallest of them.
        near = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(near, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                    F.col("m").alias("b")).filter("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
