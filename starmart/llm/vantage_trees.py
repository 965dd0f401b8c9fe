"""Approximate nearest neighbours with one vantage-point tree per shard.

A tree node holds a vantage point and parts its vectors into the nearer and the
farther half. By the triangle inequality a half can hold a neighbour only if its
range of distances to the vantage point comes within the query's search radius,
the distance of the k-th best found so far. Dividing that radius by a factor skips
more halves; a factor of one restores exact search.

Inner products are turned into distances by one more component, which gives all
vectors of a shard the same length: the nearest are then those with the largest
inner product, whatever their own length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.vectors import is_finite, search_in_blocks

LEAF = 512
FACTOR = 5.0


class Tree:
    """A vantage-point tree over rows of equal length, as nested halves."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, rng: np.random.Generator):
        self.rows = rows
        self.halves: list[tuple[float, float, Tree]] = []
        if len(rows) <= LEAF:
            return
        sample = points[rng.choice(rows, 64)]
        spread = [np.linalg.norm(sample - p, axis=1).std() for p in sample[:8]]
        self.vantage = sample[int(np.argmax(spread))]
        distance = np.linalg.norm(points[rows] - self.vantage, axis=1)
        order = np.argsort(distance, kind="stable")
        for half in np.array_split(order, 2):
            inside = distance[half]
            self.halves.append((inside[0], inside[-1], Tree(points, np.sort(rows[half]), rng)))


class _Search:
    def __init__(self, ids, vectors, query_ids, queries, k, factor):
        self.ids, self.vectors, self.query_ids, self.queries = ids, vectors, query_ids, queries
        squares = (vectors**2).sum(1)
        self.square = squares.max()
        rest = np.sqrt(np.maximum(self.square - squares, 0))
        self.points = np.hstack([vectors, rest[:, None]])
        self.lifted = np.hstack([queries, np.zeros((len(queries), 1))])
        self.lengths = (queries**2).sum(1)
        self.factor, self.k = factor, k
        self.score = np.full((len(queries), k), -np.inf)
        self.row = np.full((len(queries), k), len(ids))

    def radius(self, active: np.ndarray) -> np.ndarray:
        worst = self.score[active, -1]
        return np.sqrt(np.maximum(self.lengths[active] + self.square - 2 * worst, 0))

    def visit(self, tree: Tree, active: np.ndarray) -> None:
        if not len(active):
            return
        if not tree.halves:
            self._leaf(tree.rows, active)
            return
        distance = np.linalg.norm(self.lifted[active] - tree.vantage, axis=1)
        (_, inner_end, inner), (outer_start, _, outer) = tree.halves
        near = distance < (inner_end + outer_start) / 2
        self.visit(inner, active[near])
        self.visit(outer, active[~near])
        reach = self.radius(active) / self.factor
        self.visit(outer, active[near & (outer_start - distance <= reach)])
        self.visit(inner, active[~near & (distance - inner_end <= reach)])

    def _leaf(self, rows: np.ndarray, active: np.ndarray) -> None:
        # Rounded, so that equal vectors tie whatever the order of the sums.
        score = np.round(self.queries[active] @ self.vectors[rows].T, 12)
        score[self.ids[rows] == self.query_ids[active][:, None]] = -np.inf
        better = score.max(1) >= self.score[active, -1]
        active, score = active[better], score[better]
        score = np.hstack([self.score[active], score])
        row = np.hstack([self.row[active], np.broadcast_to(rows, (len(active), len(rows)))])
        best = np.lexsort((row, -score), axis=1)[:, : self.k]
        self.score[active] = np.take_along_axis(score, best, 1)
        self.row[active] = np.take_along_axis(row, best, 1)


def search_tree(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
    factor: float = FACTOR,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest ``k`` candidates found for each query, its own id left out.

    ``ids`` must be in ascending order. Returns query ids, candidate ids and inner
    products.
    """
    vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    search = _Search(ids, vectors, query_ids, queries, k, factor)
    tree = Tree(search.points, np.arange(len(ids)), np.random.default_rng(len(ids)))
    for at in range(0, len(queries), 1024):
        search.visit(tree, np.arange(at, min(at + 1024, len(queries))))
    query, place = np.nonzero(np.isfinite(search.score))
    found = search.row[query, place]
    return query_ids[query], ids[found], (queries[query] * vectors[found]).sum(1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, factor: float = FACTOR
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for every query row.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id.
    Vectors that are NULL, empty, all zero, or hold NULL or non-finite components, and
    rows without vec_id, take no part; a query with fewer candidates gets them all.
    """
    usable = (
        is_finite(F.col("embedding"))
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull()
    )

    def search(*block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return search_tree(*block, factor=factor)

    return search_in_blocks(vectors.where(usable), is_query, k, search, "double")
