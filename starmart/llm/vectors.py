"""Searching all rows of a vector table for a set of query rows, in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 8_192  # candidates a task holds at once
QUERY_BLOCK = 8_192  # queries a task holds at once

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple]


def is_finite(vector: Column) -> Column:
    """Whether an array is there, is not empty and holds finite numbers only."""
    return F.coalesce(
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)),
        F.lit(False),
    )


def search_in_blocks(
    vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str
) -> DataFrame:
    """The ``k`` best candidates of every query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. Candidates are dealt to shards and queries to
    blocks by a hash of the id, both of bounded size, and every shard meets every
    block in a task of its own, which returns at most ``k`` rows per query. ``search``
    gets the ids and values of a shard and of a block. Vectors of different length
    are never compared.
    """
    vectors = vectors.select("vec_id", "embedding", F.size("embedding").alias("width"))
    counts = vectors.groupBy("width").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("queries")
    ).where("queries > 0")
    # One row per vector length; lengths are few.
    sized = vectors.join(
        F.broadcast(counts.select(
            "width", F.ceil(F.col("n") / SHARD).alias("shards"),
            F.ceil(F.col("queries") / QUERY_BLOCK).alias("blocks"),
        )), "width",
    )
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    mine = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    columns = ["width", "shard", "block", "asks", "vec_id", "embedding"]
    candidates = (
        sized.withColumn("shard", mine("shards")).withColumn("block", every("blocks"))
        .withColumn("asks", F.lit(False)).select(*columns)
    )
    queries = (
        sized.where(is_query)
        .withColumn("shard", every("shards")).withColumn("block", mine("blocks"))
        .withColumn("asks", F.lit(True)).select(*columns)
    )

    def run(both: pd.DataFrame) -> pd.DataFrame:
        shard, block = both[~both["asks"]], both[both["asks"]]
        if not len(shard) or not len(block):
            found = [np.empty(0, np.int64)] * 3
        else:
            shard, block = shard.sort_values("vec_id"), block.sort_values("vec_id")
            found = search(
                shard["vec_id"].to_numpy(), np.stack(shard["embedding"].to_list()),
                block["vec_id"].to_numpy(), np.stack(block["embedding"].to_list()), k,
            )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    found = (
        candidates.union(queries).groupBy("width", "shard", "block")
        .applyInPandas(run, f"query_id bigint, vec_id bigint, score {score_type}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
