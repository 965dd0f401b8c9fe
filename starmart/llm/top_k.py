"""Exact top-k search by reading sorted lists, without random access.

The candidates of a shard are sorted once per vector component. A query reads the
list of a component from the end that its own component favours. Part-way down,
every candidate has a lower and an upper bound on its score: what was read counts in
full, and what was not can be no better than the value the list has reached, and no
worse than the list's last value. Once the k-th best lower bound beats the upper
bounds of all but a few candidates, no outsider can qualify; reading stops and the
scores of those few are worked out in full. All queries of a block read to the same
depths, which makes the bounds matrix products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.vectors import is_finite, search_in_blocks

DEPTHS = (0.6, 0.85, 1.0)  # share of each list read before the bounds are compared
FEW = 16  # times k: candidates left when scores are worked out
QUERIES_AT_ONCE = 256


def read_sorted_lists(
    ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` candidates of each query by inner product, its own id left out.

    ``ids`` must be in ascending order. Returns query ids, candidate ids and scores.
    Scores are exact as long as they stay below 2^53.
    """
    most = max(1.0, float(np.abs(values).max()), float(np.abs(queries).max()))
    exact = np.float32 if most * most * values.shape[1] < 2**24 else np.float64
    values, queries = values.astype(exact), queries.astype(exact)
    lists = np.sort(values, axis=0)
    lowest, highest, n = lists[0], lists[-1], len(ids)
    bounds = []
    for depth in DEPTHS:
        read = min(n - 1, int(depth * n)) if depth < 1 else n - 1
        from_top, from_bottom = lists[n - 1 - read], lists[read]
        upper = np.hstack([np.maximum(values, from_top), np.minimum(values, from_bottom)])
        lower = np.hstack([
            np.where(values >= from_top, values, lowest),
            np.where(values <= from_bottom, values, highest),
        ])
        bounds.append((upper.T.copy(), lower.T.copy(), depth == 1))

    out: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        open_ = np.arange(at, min(at + QUERIES_AT_ONCE, len(queries)))
        for upper, lower, complete in bounds:
            weights = np.hstack([np.maximum(queries[open_], 0), np.minimum(queries[open_], 0)])
            least = weights @ lower
            own = np.searchsorted(ids, query_ids[open_])
            own_end = np.searchsorted(ids, query_ids[open_], side="right")
            for row in np.flatnonzero(own < own_end):
                least[row, own[row] : own_end[row]] = -np.inf
            bar = np.partition(least, -k, axis=1)[:, -k] if n > k else np.full(len(open_), -np.inf)
            most_possible = least if complete else weights @ upper
            able = most_possible >= bar[:, None]
            left = able.sum(1)
            done = np.full(len(open_), True) if complete else left <= FEW * k
            for row in np.flatnonzero(done):
                q = open_[row]
                few = np.flatnonzero(able[row])
                few = few[ids[few] != query_ids[q]]
                scores = (values[few].astype(np.float64) * queries[q]).sum(1)
                best = np.lexsort((ids[few], -scores))[:k]
                out.append((np.full(len(best), query_ids[q]), ids[few[best]], scores[best]))
            open_ = open_[~done]
            if not len(open_):
                break
    query, found, score = (np.concatenate(x) for x in zip(*out))
    return query, found, score.astype(np.int64)


def top_k_by_lists(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """The ``k`` highest integer inner products of every query row with other rows.

    ``vectors`` has vec_id and embedding; each component x counts as floor(scale * x).
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Vectors that are NULL, empty, or hold NULL or non-finite components, and rows
    without vec_id, take no part; a query with fewer candidates gets them all.
    Repeated ids are candidates each, but never of their own id.
    """
    whole = vectors.where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("embedding"),
    )
    return search_in_blocks(whole, is_query, k, read_sorted_lists, "bigint")
