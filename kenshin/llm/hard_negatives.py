"""Hard negatives: rows of another label that are nearly as close to an anchor as one of its own.

The search is exact.  Its upper level is a cover of all vectors by balls around
a bounded number of pivots; the vectors of a ball are dealt into blocks of
bounded size, and the task that holds a block builds a cover tree over it.  An
anchor goes only to balls that can hold a result: the best of a small sample
that every task knows tell how good a result must be at least.  Anchors stream
past the blocks, so a task holds one block at a time, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kenshin.llm.cover_tree import CoverTree, Sphere, products
from kenshin.llm.staging import stored
from kenshin.llm.vectors import matrix, whole_vectors

#: Vectors in one tree, vectors that pivots are chosen from, and pivots at most.
BLOCK, SAMPLE, PIVOTS = 4096, 4096, 256
#: An anchor on its way to the blocks, and a vector filed in one, in the same columns.
_FILED = "block long, asked boolean, label string, v array<long>, ids array<long>, low array<long>, high array<long>"
_LEAST, _MOST = -(1 << 62), 1 << 62


@dataclass
class Cover:
    """Balls around pivots that hold all vectors, and a sample of the vectors."""

    sphere: Sphere
    pivots: np.ndarray  # lifted
    points: np.ndarray
    labels: np.ndarray
    reach: np.ndarray | None = None  # largest distance from each pivot to its vectors
    blocks: np.ndarray | None = None  # number of blocks of each ball

    def ball(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest pivot of each vector, and the distance to it."""
        distance = self.sphere.distances(self.sphere.lifted(points), self.pivots)
        nearest = distance.argmin(axis=1)
        return nearest, distance[np.arange(len(points)), nearest]

    def raised(self, query: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
        """Lower ends of the windows, no higher than the ``k``-th result of each in the sample."""
        score = products(self.points, query)[allowed]
        out = low.copy()
        for w in range(len(low)):
            inside = score[(score >= low[w]) & (score <= high[w])]
            if len(inside) >= k:
                out[w] = np.partition(inside, len(inside) - k)[len(inside) - k]
        return out


def _pivots(lifted: np.ndarray, sphere: Sphere, count: int) -> np.ndarray:
    """Vectors that lie far apart: each is the farthest from those before it."""
    chosen = [0]
    gap = sphere.distances(lifted, lifted[:1])[:, 0]
    while len(chosen) < count and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, sphere.distances(lifted, lifted[chosen[-1:]])[:, 0])
    return lifted[chosen]


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.array(values, pa.list_(pa.int64()))


class _Search:
    """Files all vectors in blocks once; answers any number of searches over them."""

    def __init__(self, rows: DataFrame, k: int):
        self.spark, self.k = rows.sparkSession, k
        # Of equal vectors with one label only the k + 1 smallest ids can be in a result: they are one entry with these ids.
        ranked = rows.withColumn("n", F.dense_rank().over(Window.partitionBy("v", "label").orderBy("id")))
        entries = stored(ranked.filter(F.col("n") <= k + 1).groupBy("v", "label").agg(F.sort_array(F.collect_set("id")).alias("ids")), "vectors")
        total = entries.agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("longest")).first()
        self.empty = not total["n"]
        if self.empty:
            return
        sphere = Sphere(np.sqrt(total["longest"]))
        sample = entries.orderBy(F.xxhash64("v"), "label").limit(SAMPLE).select("v", "label").toArrow()
        points = matrix(sample.column("v"))
        pivots = _pivots(sphere.lifted(points), sphere, min(PIVOTS, -(-total["n"] // BLOCK)))
        cover = Cover(sphere, pivots, points, np.array(sample.column("label").to_pylist(), object))
        shared = self.spark.sparkContext.broadcast(cover)

        def to_ball(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    ball, distance = shared.value.ball(matrix(b.column("v")))
                    yield pa.RecordBatch.from_arrays([pa.array(ball), pa.array(distance), *b.columns], ["ball", "distance", *b.schema.names])

        filed = stored(entries.mapInArrow(to_ball, "ball long, distance double, v array<long>, label string, ids array<long>"), "filed_vectors")
        balls = filed.groupBy("ball").agg(F.count("*").alias("n"), F.max("distance").alias("reach")).collect()  # PIVOTS rows at most
        cover.reach, cover.blocks = np.full(len(pivots), -1.0), np.zeros(len(pivots), np.int64)
        for row in balls:
            cover.reach[row["ball"]], cover.blocks[row["ball"]] = row["reach"], -(-row["n"] // BLOCK)
        self.cover = self.spark.sparkContext.broadcast(cover)
        self.first = np.cumsum(cover.blocks) - cover.blocks
        first = F.array(*[F.lit(int(n)) for n in self.first])[F.col("ball").cast("int")]
        blocks = F.array(*[F.lit(max(int(n), 1)) for n in cover.blocks])[F.col("ball").cast("int")]
        nothing = F.lit(None).cast("array<long>")
        self.filed = filed.select((first + F.pmod(F.xxhash64(F.col("ids")[0]), blocks)).cast("long").alias("block"), F.lit(False).alias("asked"),
                                  "label", "v", "ids", nothing.alias("low"), nothing.alias("high"))
        self.tasks = int(min(cover.blocks.sum(), 10_000))

    def windows(self, asked: DataFrame, same: bool) -> DataFrame:
        """The ``k`` best rows of each window: ``anchor_id``, ``window`` from 0, ``rank`` from 1, ``vec_id``, ``score``.

        ``asked`` has ``id``, ``label``, ``v`` and the windows' ``low`` and
        ``high`` ends.  Results have the anchor's label, or with ``same`` false
        any other one; the anchor itself is none.
        """
        cover, first, k = self.cover, self.first, self.k

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each anchor to every block that can hold a result."""
            for b in batches:
                if not b.num_rows:
                    continue
                known, rows, to, raised = cover.value, [], [], []
                labels, points = b.column("label").to_pylist(), matrix(b.column("v"))
                for i, (label, low, high) in enumerate(zip(labels, b.column("low").to_pylist(), b.column("high").to_pylist())):
                    high = np.array(high, np.int64)
                    # One more than k, since the anchor itself may be in the sample.
                    low = known.raised(points[i], (known.labels == label) == same, np.array(low, np.int64), high, k + 1)
                    least, most = known.sphere.bounds(points[i], known.pivots, known.reach)
                    visit = ((most[:, None] >= low) & (least[:, None] <= high)).any(axis=1) & (known.blocks > 0)
                    for ball in np.flatnonzero(visit):
                        for block in range(first[ball], first[ball] + known.blocks[ball]):
                            rows.append(i)
                            to.append(block)
                            raised.append(low)
                chosen = b.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int64()), pa.array([True] * len(rows), pa.bool_()), chosen.column("label"), chosen.column("v"),
                     _lists([[n] for n in chosen.column("id").to_pylist()]), _lists(raised), chosen.column("high")],
                    [c.split()[0] for c in _FILED.split(", ")])

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Blocks come one after another, each with its vectors before its anchors."""
            block, vectors, tree = None, [], None
            for b in batches:
                keys = b.column("block").to_numpy() * 2 + b.column("asked").to_numpy(zero_copy_only=False)
                cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), b.num_rows] if b.num_rows else []
                for start, end in zip(cuts, cuts[1:]):
                    part = b.slice(int(start), int(end - start))
                    if part.column("block")[0].as_py() != block:
                        block, vectors, tree = part.column("block")[0].as_py(), [], None
                    if not part.column("asked")[0].as_py():
                        vectors.append(part)
                        continue
                    if tree is None:
                        tree = _Block(pa.Table.from_batches(vectors, part.schema), cover.value.sphere)
                        vectors = []
                    yield tree.answer(part, same, k)

        queries = asked.select("id", "label", "v", "low", "high").mapInArrow(send, _FILED)
        dealt = self.filed.unionByName(queries).repartition(self.tasks, "block").sortWithinPartitions("block", "asked")
        found = dealt.mapInArrow(answer, "anchor_id long, window int, vec_id long, score long")
        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


class _Block:
    """The vectors of one block, ready to be searched."""

    def __init__(self, rows: pa.Table, sphere: Sphere):
        self.labels = np.array(rows.column("label").to_pylist(), object)
        self.ids = rows.column("ids").to_pylist()
        points = matrix(rows.column("v")) if rows.num_rows else np.zeros((0, 1), np.int64)
        self.tree = CoverTree(points, np.array([ids[0] for ids in self.ids], np.int64), sphere)

    def answer(self, asked: pa.RecordBatch, same: bool, k: int) -> pa.RecordBatch:
        anchors, windows, vecs, scores = [], [], [], []
        points = matrix(asked.column("v"))
        columns = [asked.column(name).to_pylist() for name in ["label", "ids", "low", "high"]]
        for point, label, (anchor,), low, high in zip(points, *columns):
            found = self.tree.best(point, (self.labels == label) == same, np.array(low, np.int64), np.array(high, np.int64), k + 1)
            for window, (index, score) in enumerate(found):
                rows = sorted((-int(s), vec) for i, s in zip(index, score) for vec in self.ids[i] if vec != anchor)[:k]
                anchors += [anchor] * len(rows)
                windows += [window] * len(rows)
                vecs += [vec for _, vec in rows]
                scores += [-s for s, _ in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(windows, pa.int32()), pa.array(vecs, pa.int64()), pa.array(scores, pa.int64())],
            ["anchor_id", "window", "vec_id", "score"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, k: int = 5, least_percent: int = 80, scale: int = 256,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its ``k`` nearest rows of the same label, the ``k`` hardest rows of other labels.

    Scores are inner products of the vectors with every component x taken as
    ``floor(scale * x)``; higher ones come first, ties by smaller id.  Negatives
    score from ``least_percent`` of their positive's score up to that score.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has
    no rows.

    Ids are unique integers; a row that repeats whole counts once.  Rows with a
    null label, and vectors that are null, hold a null or a non-finite component,
    or have another length than most, take no part.  Extra columns are not read.
    An empty table gives an empty result.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = whole_vectors(df.filter(F.col(label).isNotNull()), scale, key, vector, label)
        return rows.withColumn("label", F.col("label").cast("string"))

    rows = usable(vectors)
    search = _Search(rows, k)
    if search.empty:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asked = stored(usable(anchors).distinct(), "anchors")
    everything = asked.withColumns({"low": F.array(F.lit(_LEAST)), "high": F.array(F.lit(_MOST))})
    positives = stored(search.windows(everything, same=True), "positives")
    lists = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))  # k entries each
    ends = lists.select(F.col("anchor_id").alias("id"), F.transform("p", lambda p: F.ceil(p["score"] * least_percent / F.lit(100))).alias("low"),
                        F.transform("p", lambda p: p["score"]).alias("high"))
    negatives = search.windows(asked.join(ends, "id"), same=False)
    return negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        positives.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score")), ["anchor_id", "window"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
