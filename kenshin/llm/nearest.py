"""Nearest neighbours by inner product, searched in a forest of random-projection trees.

Trees are fitted on a bounded sample: each node splits its vectors at the median
of a random projection.  Every vector is then filed in one leaf of each tree.  A
query takes leaves of all trees from one priority queue, the least far beyond
its splits first, and the vectors in them are ranked by their exact products.
The last of these products then tells which leaves of one tree can hold a nearer
vector, and the query goes through all of those, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kenshin.llm.staging import stored

TREES, DEPTH = 4, 6
#: Share of all leaves that a query visits first, to learn how near its neighbours are at least.
VISITED = 0.1
#: Vectors that the trees are fitted on, and vectors of a leaf that one task holds.
SAMPLE, BLOCK = 20_000, 20_000


class Forest:
    """Projections and thresholds of all trees, level by level."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        #: Length that vectors are brought to by one more component, so that the nearest has the largest product.
        self.radius = float(np.sqrt((sample**2).sum(axis=1).max()))
        points = self.lifted(sample)
        self.levels: list[list[tuple[np.ndarray, np.ndarray]]] = []
        for _ in range(TREES):
            leaf, levels = np.zeros(len(points), np.int64), []
            for depth in range(DEPTH):
                nodes = 1 << depth
                ways = rng.standard_normal((points.shape[1], nodes))
                ways /= np.linalg.norm(ways, axis=0)
                at = np.take_along_axis(points @ ways, leaf[:, None], axis=1)[:, 0]
                splits = np.array([np.median(at[leaf == k]) if (leaf == k).any() else 0.0 for k in range(nodes)])
                levels.append((ways, splits))
                leaf = 2 * leaf + (at > splits[leaf])
            self.levels.append(levels)

    def lifted(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(self.radius**2 - (x**2).sum(axis=1), 0))])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Leaf of every vector in each tree, numbered through all trees."""
        x, out = self.lifted(x), []
        for tree, levels in enumerate(self.levels):
            leaf = np.zeros(len(x), np.int64)
            for ways, splits in levels:
                leaf = 2 * leaf + (np.take_along_axis(x @ ways, leaf[:, None], axis=1)[:, 0] > splits[leaf])
            out.append(leaf + (tree << DEPTH))
        return np.stack(out, axis=1)

    def _placed(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack([queries / np.linalg.norm(queries, axis=1)[:, None] * self.radius, np.zeros(len(queries))])

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """Leaves of all trees that each query visits first, best first."""
        x = self._placed(queries)
        costs = []
        for levels in self.levels:
            cost = np.zeros((len(x), 1))
            for ways, splits in levels:
                beyond = x @ ways - splits
                cost = np.stack([cost + np.maximum(beyond, 0) ** 2, cost + np.maximum(-beyond, 0) ** 2], axis=2).reshape(len(x), -1)
            costs.append(cost)
        return np.argsort(np.concatenate(costs, axis=1), axis=1, kind="stable")[:, : int(np.ceil(VISITED * TREES * 2**DEPTH))]

    def reachable(self, queries: np.ndarray, scores: np.ndarray, longest: float) -> np.ndarray:
        """Which leaves of the first tree can hold a product of at least ``scores``, if no vector is longer than ``longest``."""
        x = self._placed(queries)
        gap = np.zeros((len(x), 1))  # a leaf is at least as far away as the farthest of its splits
        for ways, splits in self.levels[0]:
            beyond = x @ ways - splits
            gap = np.stack([np.maximum(gap, np.maximum(beyond, 0)), np.maximum(gap, np.maximum(-beyond, 0))], axis=2).reshape(len(x), -1)
        scale = np.linalg.norm(queries, axis=1)[:, None] / (2 * self.radius)
        squares = self.radius**2 + max(self.radius, longest) ** 2
        return scale * (squares * (1 + 1e-9) - gap**2) >= scores[:, None]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of each query's ``k`` best different vectors in order, and their ranks from 0."""
    order = np.lexsort((vec, -score, query))
    _, once = np.unique(np.stack([query[order], vec[order]]), axis=1, return_index=True)
    order = order[np.sort(once)]
    q = query[order]
    start = np.flatnonzero(np.append(True, q[1:] != q[:-1]))
    rank = np.arange(len(q)) - np.repeat(start, np.diff(np.append(start, len(q))))
    return order[rank < k], rank[rank < k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have unique integer ids and arrays of numbers; other columns are
    not read.  A query's own id is no candidate; ties go to the smaller id.
    Vectors that are null, zero, or hold a null or a non-finite component take
    no part, nor do those of another length than most.  With fewer than ``k``
    candidates, all are returned; an empty table gives no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(key).cast("long").alias("id"), v.alias("v")).filter(
            v.isNotNull() & finite & F.exists(v, lambda x: x != 0))

    # Of equal vectors only the k + 1 smallest ids can be in a result: they are one entry with these ids.
    ranked = usable(vectors).withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id")))
    entries = stored(ranked.filter(F.col("n") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    sizes = entries.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("count"), F.max(length).alias("longest")).orderBy(F.desc("count"), "size").first()
    spark = vectors.sparkSession
    out = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], out)
    same = F.size("v") == sizes["size"]
    entries = entries.filter(same)
    sample = entries.orderBy(F.xxhash64("v")).limit(SAMPLE).select("v").toArrow()
    forest = spark.sparkContext.broadcast(Forest(_matrix(sample.column("v"))))
    blocks, longest = -(-sizes["count"] // (BLOCK << DEPTH)), sizes["longest"]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                leaf = forest.value.leaves(_matrix(b.column("v"))) * blocks + (b.column("ids").flatten().to_numpy()[b.column("ids").offsets.to_numpy()[:-1] - b.column("ids").offsets[0].as_py()] % blocks)[:, None]
                for tree in range(TREES):
                    yield pa.RecordBatch.from_arrays([pa.array(leaf[:, tree]), b.column("v"), b.column("ids")], ["leaf", "v", "ids"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                leaf = forest.value.visits(_matrix(part.column("v")))
                yield asked(part, np.repeat(np.arange(part.num_rows), leaf.shape[1]), leaf.ravel())

    def ask_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                yield asked(part, *np.nonzero(forest.value.reachable(_matrix(part.column("v")), part.column("least").to_numpy(), longest)))

    def asked(part: pa.RecordBatch, rows: np.ndarray, leaf: np.ndarray) -> pa.RecordBatch:
        to, rows = (leaf[:, None] * blocks + np.arange(blocks)).ravel(), pa.array(np.repeat(rows, blocks))
        return pa.RecordBatch.from_arrays([pa.array(to), part.column("id").take(rows), part.column("v").take(rows)], ["leaf", "id", "v"])

    def rank_leaf(asked: pa.Table, filed: pa.Table) -> pa.Table:
        query_ids, found = asked.column("id").to_numpy(), []
        if asked.num_rows and filed.num_rows:
            points, queries = _matrix(filed.column("v")), _matrix(asked.column("v"))
            ids = filed.column("ids").combine_chunks()
            first, flat = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
            take = min(k + 5, len(points))  # a few more, as sums in another order differ in their last bits
            for at in range(0, len(queries), 256):
                near = np.argpartition(-(queries[at : at + 256] @ points.T), take - 1, axis=1)[:, :take]
                for q, chosen in enumerate(near, at):
                    score = (points[chosen] * queries[q]).sum(axis=1)
                    many = np.diff(first)[chosen]
                    places = np.arange(many.sum()) + np.repeat(first[chosen] - (np.cumsum(many) - many), many)
                    vec, score = flat[places], np.repeat(score, many)
                    vec, score = vec[vec != query_ids[q]], score[vec != query_ids[q]]
                    best = np.lexsort((vec, -score))[:k]
                    found.append((query_ids[q], vec[best], score[best]))
        return pa.table({"id": pa.array([f[0] for f in found], pa.int64()), "vecs": pa.array([f[1] for f in found], pa.list_(pa.int64())),
                         "scores": pa.array([f[2] for f in found], pa.list_(pa.float64()))})

    def merge(table: pa.Table) -> pa.Table:
        lists = table.column("vecs").combine_chunks()
        query = np.repeat(table.column("id").to_numpy(), lists.value_lengths().to_numpy())
        vec, score = lists.flatten().to_numpy(), table.column("scores").combine_chunks().flatten().to_numpy()
        best, rank = _best(query, vec, score, k)
        return pa.table({"query_id": query[best], "rank": pa.array(rank + 1, pa.int32()), "vec_id": vec[best], "score": score[best]})

    filed = entries.mapInArrow(file, "leaf long, v array<double>, ids array<long>")
    asking = usable(queries).filter(same)
    # Some hundred queries are merged at once.
    groups = max(1, sizes["count"] // 4000)

    def search(asked: DataFrame, filed: DataFrame) -> DataFrame:
        partial = asked.groupBy("leaf").cogroup(filed.groupBy("leaf")).applyInArrow(rank_leaf, "id long, vecs array<long>, scores array<double>")
        return partial.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("g")).applyInArrow(merge, out)

    columns = "leaf long, id long, v array<double>"
    first = search(asking.mapInArrow(ask, columns), filed)
    least = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), (F.col("score") - F.abs("score") * 1e-9).alias("least"))
    rest = asking.join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    return search(rest.mapInArrow(ask_rest, columns), filed.filter(F.col("leaf") < (blocks << DEPTH)))
