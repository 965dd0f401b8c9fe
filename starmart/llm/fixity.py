"""Comparing replicas of record files (such as WARC) by Merkle trees.

Every record is hashed where it lies. Records are grouped by ranges of their offset in
the file, and the hash of a range covers its records in order; ranges of ranges follow
until one root is left per file. Ranges have a bounded size whatever the file, so a
very large file is spread over many tasks.

Two replicas are compared from the roots down. Below equal hashes nothing can differ,
so only the children of ranges that differ are looked at, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 1 << 20
FANOUT = 16


def _digest(*order: str) -> Column:
    """The hash of a group's (position, digest) pairs in order."""
    pairs = F.sort_array(F.collect_list(F.struct(*order, "digest")))
    return F.sha2(
        F.array_join(F.transform(pairs, lambda p: F.concat_ws(":", *[p[c].cast("string") for c in order], p["digest"])), ","),
        256,
    )


class MerkleTree:
    """The hashes of one replica, written to a folder: records and range levels."""

    def __init__(self, records: DataFrame, folder: str):
        self.spark, self.folder = records.sparkSession, folder
        hashed = records.select(
            F.coalesce("file", F.lit("")).alias("file"),
            F.coalesce("offset", F.lit(-1)).cast("bigint").alias("offset"),
            F.sha2(F.coalesce(F.col("payload").cast("binary"), F.lit(b"\x00missing")), 256).alias("digest"),
        )
        hashed.write.parquet(f"{folder}/records")
        self.records = self.spark.read.parquet(f"{folder}/records")

    def last_offset(self) -> int:
        return self.records.agg(F.max("offset")).first()[0] or 0

    def build(self, levels: int) -> None:
        """Write the range levels, from the ranges of records up to the roots."""
        node = F.floor(F.col("offset") / RANGE_BYTES)
        self.levels = []
        below = self.records.groupBy("file", node.alias("node")).agg(_digest("offset").alias("digest"))
        for level in range(levels):
            below.write.parquet(f"{self.folder}/level-{level}")
            self.levels.append(self.spark.read.parquet(f"{self.folder}/level-{level}"))
            below = (
                self.levels[-1].withColumn("parent", F.floor(F.col("node") / FANOUT))
                .groupBy("file", "parent").agg(_digest("node").alias("digest"))
                .withColumnRenamed("parent", "node")
            )


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """File and node of ranges whose hashes differ or that only one side has."""
    theirs = theirs.withColumnRenamed("digest", "other")
    return (
        ours.join(theirs, ["file", "node"], "full")
        .where(~F.col("digest").eqNullSafe(F.col("other")))
        .select("file", "node")
    )


def find_damage(ours: DataFrame, theirs: DataFrame, work_folder: str) -> DataFrame:
    """Records that differ between two replicas: file, offset and ``finding``.

    Both take ``file``, ``offset`` and ``payload`` (text or binary). The finding is
    ``changed``, ``missing`` (only in ours) or ``extra`` (only in theirs).

    A NULL payload differs from an empty one; NULL files and offsets count as an empty
    name and as -1. Records repeated at one offset are compared as a group. Two empty
    tables have no findings; other columns are ignored.
    """
    trees = [MerkleTree(r, f"{work_folder}/{name}") for r, name in ((ours, "ours"), (theirs, "theirs"))]
    ranges = max(t.last_offset() for t in trees) // RANGE_BYTES + 1
    levels = 1
    while FANOUT ** (levels - 1) < ranges:
        levels += 1
    for tree in trees:
        tree.build(levels)
    a, b = trees
    suspect = _differing(a.levels[-1], b.levels[-1])
    for level in reversed(range(levels - 1)):
        parents = suspect.select("file", F.col("node").alias("parent"))
        below = [
            t.levels[level].withColumn("parent", F.floor(F.col("node") / FANOUT))
            .join(parents, ["file", "parent"], "left_semi").drop("parent")
            for t in trees
        ]
        suspect = _differing(*below)
    records = [
        t.records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
        .join(suspect, ["file", "node"], "left_semi")
        .groupBy("file", "offset").agg(F.array_join(F.sort_array(F.collect_list("digest")), ",").alias(name))
        for t, name in ((a, "ours"), (b, "theirs"))
    ]
    return (
        records[0].join(records[1], ["file", "offset"], "full")
        .where(~F.col("ours").eqNullSafe(F.col("theirs")))
        .select(
            "file", "offset",
            F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra")
            .otherwise("changed").alias("finding"),
        )
    )
