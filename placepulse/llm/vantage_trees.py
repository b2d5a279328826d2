"""Nearest neighbours with vantage-point trees, one per shard of the vectors.

Vectors are dealt to shards of bounded size by a hash of their id, queries to
blocks of bounded size; each (shard, block) pair is one group that builds the
shard's tree and searches it for the whole block at once.  A subtree is skipped
when the triangle inequality shows that it holds nothing nearer than the k-th
neighbour found so far.  ``relaxation`` above 1 skips more (faster, may miss
neighbours); 1 gives exact results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 48
SHARD_ROWS = 2048
BLOCK_ROWS = 8192
#: Differences of components that are held at once; leaves of many equal vectors can be large.
DIFFERENCES = 1 << 21


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and all rows of ``b``, in double precision."""
    out = np.empty((len(a), len(b)))
    step = max(1, DIFFERENCES // max(1, b.size))
    for at in range(0, len(a), step):
        diff = a[at:at + step, None, :] - b[None, :, :]
        out[at:at + step] = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
    return out


class VantageTree:
    """A vantage-point tree over the rows of ``points``; ``ids`` break ties (smaller first)."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.points, self.ids = points, ids
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        centre = self.points[rows].mean(0, keepdims=True)
        vantage = rows[np.argmax(_distances(centre, self.points[rows])[0])]
        far = _distances(self.points[vantage:vantage + 1], self.points[rows])[0]
        radius = np.median(far)
        inside = far <= radius
        if inside.all():  # most points at the same distance: no split helps
            return rows
        return vantage, radius, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relaxation: float = 1.0):
        """The ``k`` nearest points of each query but those with its ``own`` id: distances and row numbers.

        Missing neighbours (fewer than ``k`` points) have an infinite distance.
        """
        best = np.full((len(queries), k), np.inf)
        rows = np.full((len(queries), k), -1)
        bound = self._first_bound(queries, own, k) * (1 + 1e-12)
        self._visit(self.root, queries, own, np.arange(len(queries)), best, rows, bound, relaxation)
        return best, rows

    def _leaf_distances(self, leaf, queries, own):
        found = _distances(queries, self.points[leaf])
        found[self.ids[leaf][None, :] == own[:, None]] = np.inf
        return found

    def _first_bound(self, queries, own, k):
        """Distance to the k-th point of the leaf that each query falls into: no smaller than the true one."""
        bound = np.full(len(queries), np.inf)
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            node, at = todo.pop()
            if not len(at):
                continue
            if isinstance(node, tuple):
                vantage, radius, inner, outer = node
                near = _distances(queries[at], self.points[vantage:vantage + 1])[:, 0] <= radius
                todo += [(inner, at[near]), (outer, at[~near])]
            elif len(node) >= k:
                bound[at] = np.partition(self._leaf_distances(node, queries[at], own[at]), k - 1, axis=1)[:, k - 1]
        return bound

    def _visit(self, node, queries, own, at, best, rows, bound, relaxation):
        if not len(at):
            return
        if isinstance(node, tuple):
            vantage, radius, inner, outer = node
            to = _distances(queries[at], self.points[vantage:vantage + 1])[:, 0]
            self._visit(inner, queries, own, at[(to - radius) * relaxation <= bound[at]], best, rows, bound, relaxation)
            self._visit(outer, queries, own, at[(radius - to) * relaxation <= bound[at]], best, rows, bound, relaxation)
            return
        k = best.shape[1]
        distances = np.hstack((best[at], self._leaf_distances(node, queries[at], own[at])))
        places = np.hstack((rows[at], np.broadcast_to(node, (len(at), len(node)))))
        ids = np.where(places >= 0, self.ids[places], np.iinfo(np.int64).max)
        order = np.lexsort((ids, distances), axis=-1)[:, :k]
        best[at] = np.take_along_axis(distances, order, 1)
        rows[at] = np.take_along_axis(places, order, 1)
        bound[at] = np.minimum(bound[at], best[at][:, -1] * (1 + 1e-12))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def usable(vector: str):
    """Whether a vector takes part: not null, with at least one component other than zero, all of them finite."""
    return (F.coalesce(F.size(vector), F.lit(0)) > 0) \
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) \
        & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, relaxation: float = 1.0,
                       id_column: str = "vec_id", vector_column: str = "embedding",
                       shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    All candidates are returned if there are fewer; equal distances go to the smaller id.  A vector with the
    query's own id is never its neighbour.  Rows without id, and vectors that are null, empty, zero or hold null
    or non-finite components, take no part; vectors are compared with those of their own length only.  Exact
    repeats of a row count once.  An empty table gives an empty result.
    """
    pick = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")]
    vectors, queries = (x.where(F.col(id_column).isNotNull()).select(*pick).where(usable("vector"))
                        .withColumn("dim", F.size("vector")) for x in (vectors, queries))
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = vectors.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    right = queries.withColumn("block", part(blocks)).withColumn("shard", every(shards))

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        ids, own = points["id"].to_numpy(), asked["id"].to_numpy()
        out = [[], [], []]
        if len(ids) and len(own):
            data, wanted = _matrix(points["vector"], len(ids)), _matrix(asked["vector"], len(own))
            keep = np.unique(np.column_stack((ids.view(np.float64), data)), axis=0, return_index=True)[1]
            tree = VantageTree(data[keep], ids[keep])
            for at in range(0, len(own), 512):
                found, rows = tree.search(wanted[at:at + 512], own[at:at + 512], k, relaxation)
                which, column = np.nonzero(np.isfinite(found))
                for to, values in zip(out, (own[at + which], tree.ids[rows[which, column]], found[which, column]),
                                      strict=True):
                    to.append(values)
        joined = [np.concatenate(x) if x else [] for x in out]
        return pa.table([pa.array(x, t) for x, t in zip(joined, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", "vec_id", "score"])

    keys = ["dim", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id", "score"])
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
