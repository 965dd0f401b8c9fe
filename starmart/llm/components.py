"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work_folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for linked nodes.

    ``links`` has the columns ``a`` and ``b`` (bigint). Each round first points the
    larger neighbours of a node to its smallest one and then all nodes to the
    smallest neighbour below them, until nothing changes. Rounds grow with the
    logarithm of a component's size. Neighbours are reduced to their minimum before
    they are shuffled. The joins bring the links of a node together; where these are
    very many, adaptive execution splits them over several tasks. Every round
    is written to a table of its own in ``work_folder`` and read back, so a lost
    executor costs no more than its part of one round.
    """
    spark, rounds = links.sparkSession, 0

    def written(df: DataFrame) -> DataFrame:
        df.write.parquet(f"{work_folder}/round-{rounds}")
        return spark.read.schema("a bigint, b bigint").parquet(f"{work_folder}/round-{rounds}")

    links = written(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (
            both.where(F.col("b") > F.col("a"))
            .join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.where(F.col("m") < F.col("a")))
        )
        below = larger.groupBy("a").agg(F.min("b").alias("m"))
        rounds += 1
        links = written(
            larger.join(below, "a")
            .where(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(below)
            .distinct()
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
