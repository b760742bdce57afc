"""Nearest neighbours by Euclidean distance, from vantage-point trees.

Vectors are dealt to shards at random, and each shard's task builds a tree over its vectors: a node
splits them by their distance from a vantage point into a near and a far half. Every query visits
every shard. The triangle inequality tells how near any vector of a half can be; the half is skipped
if even ``relaxation`` times that distance is no nearer than what was found already. With a
relaxation of 1 the search is exact; more skips more and may miss some. The default was chosen for
vectors without any structure, the hardest case: there it finds over 95 % of the true neighbours.

Shards hold a bounded number of vectors and queries pass through their tasks in batches, so memory
stays the same at any size. All queries meet all shards: work grows with their product.

Vectors that are null, empty or zero, or that hold null or non-finite components, take no part, nor
do rows without an id. Only vectors with as many components as the query's are compared with it. Of
equally near vectors the one with the smaller id comes first. A row is never its own neighbour. Rows
with the same id count as one, at the smallest distance between them. Empty tables give an empty result, and other
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import partitions

RELAXATION = 5.0
#: Vectors in a shard, in a leaf, and queries searched together, at most.
SHARD_ROWS, LEAF_ROWS, QUERY_ROWS = 1 << 18, 128, 1024
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(axis=1))


class VantageTree:
    """The vectors of a shard by distance from vantage points."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        # Of equal vectors, only the first k and one more for the query itself can be answers.
        same = np.unique(points, axis=0, return_inverse=True)[1].ravel()
        by_vector = np.lexsort((ids, same))
        starts = np.flatnonzero(np.diff(same[by_vector], prepend=-1))
        place = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
        kept = by_vector[place <= k]
        self.ids, self.points, self.k = ids[kept], points[kept], k
        self.squares = (self.points**2).sum(axis=1)
        self.rng = np.random.default_rng(len(ids))
        self.root = self._node(np.arange(len(kept)))

    def _node(self, rows: np.ndarray):
        """A leaf's rows, or a vantage point and its halves: (nearest, farthest, node)."""
        if len(rows) <= LEAF_ROWS:
            return rows
        point = self.points[self.rng.choice(rows)]
        far = _distances(self.points[rows], point)
        order = np.argsort(far, kind="stable")
        halves = np.split(order, [len(order) // 2])
        return point, [(far[half[0]], far[half[-1]], self._node(rows[half])) for half in halves]

    def search(self, ids: np.ndarray, queries: np.ndarray, relaxation: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k nearest vectors found of each query: its place, their rows and distances."""
        squares, found = (queries**2).sum(axis=1), []
        best = np.full((len(queries), self.k), np.inf)  # squared distances
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, own, least = stack.pop()
            near = relaxation * least <= np.sqrt(best[own, -1])
            own, least = own[near], least[near]
            if not len(own):
                continue
            if isinstance(node, np.ndarray):
                d = np.maximum(squares[own, None] + self.squares[node] - 2 * queries[own] @ self.points[node].T, 0)
                d[self.ids[node] == ids[own, None]] = np.inf
                slack = 1e-12 * (squares[own, None] + self.squares[node])
                best[own] = np.sort(np.concatenate([best[own], d + slack], axis=1), axis=1)[:, : self.k]
                q, at = np.nonzero((d - slack <= best[own, -1:]) & np.isfinite(d))
                found.append((own[q], node[at]))
                continue
            point, halves = node
            far = _distances(queries[own], point)
            # The half that holds the middle of the queries is searched first.
            halves = sorted(halves, key=lambda h: abs(np.median(far) - (h[0] + h[1]) / 2), reverse=True)
            for nearest, farthest, inner in halves:
                outside = np.maximum(nearest - far, far - farthest) - 1e-9 * far
                stack.append((inner, own, np.maximum(outside, least)))
        q, at = (np.concatenate([f[i] for f in found] or [np.zeros(0, int)]) for i in (0, 1))
        score = np.sqrt(((queries[q] - self.points[at]) ** 2).sum(axis=1))
        order = np.lexsort((self.ids[at], score, q))
        q, at, score = q[order], at[order], score[order]
        first = np.searchsorted(q, q)
        kept = np.arange(len(q)) - first < self.k
        return q[kept], at[kept], score[kept]


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _search(k: int, relaxation: float):
    """Rows come by shard: first its vectors, then the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, points, tree = None, [], None
        for batch in batches:
            keys = list(zip(batch.column("size").to_pylist(), batch.column("shard").to_pylist(), batch.column("is_query").to_pylist()))
            edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                size, number, is_query = keys[first]
                part = batch.slice(first, last - first)
                if (size, number) != shard:
                    shard, points, tree = (size, number), [], None
                if not is_query:
                    points.append((part.column("id").to_numpy(), _vectors(part, size)))
                    continue
                if points:
                    tree = VantageTree(*map(np.concatenate, zip(*points)), k)
                    points = []
                for at in range(0, len(part) if tree else 0, QUERY_ROWS):
                    some = part.slice(at, QUERY_ROWS)
                    ids = some.column("id").to_numpy()
                    q, row, score = tree.search(ids, _vectors(some, size), relaxation)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(tree.ids[row]), pa.array(score)], schema=_FOUND)

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 10, relaxation: float = RELAXATION,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``queries`` holds, all if there are fewer.

    Ids are whole numbers. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance.
    """
    usable = F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                        & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = (vectors.where(usable & F.col(vec_id).isNotNull())
            .select(F.size(vector).alias("size"), F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"),
                    F.coalesce(queries, F.lit(False)).alias("is_query")))
    spark = vectors.sparkSession
    shards = max(partitions(spark), -(-rows.count() // SHARD_ROWS))
    points = rows.select("size", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("is_query"), "id", "vector")
    asked = rows.where("is_query").select("size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "is_query", "id", "vector")
    found = (points.unionByName(asked).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("size", "shard", "is_query")
             .mapInArrow(_search(k, relaxation), "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))  # for repeated ids
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
