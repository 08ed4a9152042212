"""Nearest neighbours by vantage-point trees, one per shard of the vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a leaf, compared with a query in one matrix product; smaller leaves cost more steps than they save distances.
LEAF = 512
#: Error allowed for in squared distances between vectors of length 1 at most.
SLACK = 1e-11


class VantageTree:
    """Vantage-point tree over the rows of a matrix.

    Each node splits its rows at the median distance to a vantage point. A
    branch is skipped if the triangle inequality puts it farther away than
    ``factor`` times the k-th distance found so far: 1 is exact, less is faster.
    """

    def __init__(self, points: np.ndarray, seed: int = 0):
        self.points, self.nodes = points, []
        self.rng = np.random.default_rng(seed)
        self.root = self.build(np.arange(len(points)))

    def build(self, rows: np.ndarray) -> int:
        """Add the node of ``rows`` and all below it; rows at one distance from the vantage point stay together."""
        if len(rows) > LEAF:
            centre = self.points[self.rng.choice(rows)]
            far = distances(self.points[rows], centre[None])[:, 0]
            middle = np.median(far)
            inner = far <= middle
            if inner.all():
                inner = far < middle
            if inner.any():
                bounds = far[inner].min(), far[inner].max(), far[~inner].min(), far[~inner].max()
                children = self.build(rows[inner]), self.build(rows[~inner])
                self.nodes.append((centre, bounds, children))
                return len(self.nodes) - 1
        self.nodes.append((None, None, rows))
        return len(self.nodes) - 1

    def search(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest rows to each query, its own id left out; infinity where there are fewer. ``ids`` rise.

        All queries walk the tree together. Those nearer to the inner half see
        that half first, the others the outer half.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node: int, active: np.ndarray) -> None:
            centre, bounds, below = self.nodes[node]
            if centre is None:
                squares = squared_distances(queries[active], self.points[below])
                squares[query_ids[active][:, None] == ids[below][None]] = np.inf
                limit = np.square(best[active, -1])
                if len(below) > k:
                    limit = np.minimum(limit, np.partition(squares, k - 1, axis=1)[:, k - 1])
                asking, near = np.nonzero(squares <= limit[:, None] + SLACK)
                reach = np.full(squares.shape, np.inf)
                real = np.isfinite(squares[asking, near])
                asking, near = asking[real], near[real]
                reach[asking, near] = np.sqrt(np.square(queries[active][asking] - self.points[below][near]).sum(1))
                closer = reach <= best[active, -1:]  # ties too: the smaller id may win
                active, reach = active[closer.any(1)], reach[closer.any(1)]
                every = np.concatenate([best[active], reach], 1)
                names = np.concatenate([found[active], np.broadcast_to(ids[below], reach.shape)], 1)
                names = np.where(np.isinf(every), np.iinfo(np.int64).max, names)
                order = np.lexsort((names, every), axis=1)[:, :k]
                best[active] = np.take_along_axis(every, order, 1)
                found[active] = np.take_along_axis(names, order, 1)
                return
            away = distances(queries[active], centre[None])[:, 0]
            near_inner = away - bounds[1] <= bounds[2] - away
            for inner_first in (True, False):
                group, reach = active[near_inner == inner_first], away[near_inner == inner_first]
                for half in (0, 1) if inner_first else (1, 0):
                    least = np.maximum(bounds[2 * half] - reach, reach - bounds[2 * half + 1])
                    # a hair of slack keeps rounding from skipping a tie
                    kept = least - 1e-5 <= factor * best[group, -1]
                    if kept.any():
                        visit(below[half], group[kept])

        if len(queries) and len(ids):
            visit(self.root, np.arange(len(queries)))
        return best, found


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``a`` to every row of ``b``, from one matrix product.

    Off by less than ``SLACK`` for vectors of length 1 at most. What is closer
    than that is settled on the differences themselves.
    """
    return np.maximum(np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * (a @ b.T), 0)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances(a, b))


def usable(vector: str) -> Column:
    """Not null or empty, all components finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 0.85, shard_rows: int = 20_000, query_block: int = 20_000
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries`` (both ``vec_id``, ``embedding``).

    Every row is indexed: rows are dealt by id into shards of about
    ``shard_rows``, each with a tree of its own, and the queries meet every
    shard in blocks of about ``query_block``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the Euclidean distance; equal distances
    go to the smaller id, a row is not its own neighbour. Vectors that are null, zero or not finite
    take no part, nor do those of another length than the query's. Rows that repeat an id count once.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    vectors, queries = (t.select(*columns).where(usable("embedding") & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"]) for t in (vectors, queries))
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_block))
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    length = F.size("embedding").alias("length")
    index = vectors.select("*", length, deal(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("*", length, deal(blocks).alias("block"), every(shards).alias("shard"))

    def search(stored: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        stored, wanted = stored.sort_values("vec_id"), wanted.sort_values("vec_id")
        ids, query_ids = stored["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
        points, asked = np.stack(stored["embedding"]), np.stack(wanted["embedding"])
        # a power of two changes no digit; after it no vector is longer than 1
        unit = 2.0 ** np.ceil(np.log2(max(np.abs(points).max(), np.abs(asked).max())) + np.log2(points.shape[1]) / 2)
        best, found = VantageTree(points / unit).search(asked / unit, query_ids, ids, k, factor)
        best, real = best * unit, np.isfinite(best)
        return pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": found[real], "score": best[real]})

    keys = ["length", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(index.groupBy(*keys))
    found = found.applyInPandas(lambda wanted, stored: search(stored, wanted), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
