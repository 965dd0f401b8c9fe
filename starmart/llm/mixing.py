"""Interleaving sources so that each keeps close to its target weight throughout.

Documents of a source are cut into blocks. Pfair scheduling treats a source like a
task with a share of a processor: its j-th block (from 0) is released when its share
has earned j blocks and is due when it has earned j + 1. Of the released blocks the
one with the earliest deadline goes next, so at any point a source is less than one
block away from its target. Blocks differ a little in size; releases and deadlines follow
their actual documents, so the differences don't add up.

When a source runs out, the others go on in the proportions they had, and their
releases and deadlines allow for it. All documents are placed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import written

BLOCK_DOCS = 128  # on average; blocks of twice as many hardly occur
ROUNDING = 1e-6  # of a slot, for times that are whole slots but for rounding


def order_blocks(
    blocks: np.ndarray, weights: np.ndarray, sizes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Slot after slot, the source whose block goes there and the block's number.

    ``blocks`` and ``weights`` have a positive number for each source; ``sizes`` holds the
    documents of every block, source after source (one each if not given).
    """
    total, first = int(blocks.sum()), np.cumsum(blocks) - blocks
    source = np.repeat(np.arange(len(blocks)), blocks)
    sizes = np.ones(total, np.int64) if sizes is None else sizes
    placed = np.r_[0, np.cumsum(sizes)]
    before = placed[:-1] - placed[first][source]  # documents of the source before each block

    # With weights as speeds, a source has earned n documents at the time n / weight.
    documents = placed[first + blocks] - placed[first]
    ends = documents / weights
    by_end = np.argsort(ends)
    ends = ends[by_end]
    run_out = np.r_[0, np.cumsum(documents[by_end])]
    speed = np.r_[np.cumsum(weights[by_end][::-1])[::-1], 0]

    def placed_at(time: np.ndarray) -> np.ndarray:
        """Documents that all sources have earned together."""
        gone = np.searchsorted(ends, time)
        return run_out[gone] + speed[gone] * time

    release = np.floor(placed_at(before / weights[source]) + ROUNDING)
    due = np.ceil(placed_at((before + sizes) / weights[source]) - ROUNDING).astype(np.int64)
    coming = np.argsort(release, kind="stable")
    arrivals, keys = release[coming].tolist(), [*zip(due[coming].tolist(), coming.tolist())]
    order, waiting, at, now = np.empty(total, np.int64), [], 0, 0
    for slot in range(total):
        while at < total and (arrivals[at] <= now or not waiting):
            heapq.heappush(waiting, keys[at])
            at += 1
        order[slot] = heapq.heappop(waiting)[1]
        now += int(sizes[order[slot]])
    return source[order], order - first[source[order]]


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per block of all sources: pool, mix_block, mix_slot."""
    if not (rows := list(batches)):
        return
    table = pa.Table.from_batches(rows).sort_by([("pool", "ascending"), ("block", "ascending")])
    pools = table["pool"].combine_chunks().dictionary_encode("encode")
    starts = np.unique(pools.indices.to_numpy(), return_index=True)[1]
    source, number = order_blocks(
        np.diff(np.r_[starts, len(table)]), table["weight"].to_numpy()[starts], table["docs"].to_numpy()
    )
    names = table["pool"].combine_chunks().take(pa.array(starts))
    numbers = table["block"].to_numpy()[starts[source] + number]
    for at in range(0, len(source), 100_000):
        part = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays(
            [
                names.take(pa.array(source[part])), pa.array(numbers[part]),
                pa.array(np.arange(at, at + len(source[part]))),
            ],
            names=["pool", "mix_block", "mix_slot"],
        )


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5
) -> DataFrame:
    """``docs`` with ``mix_block`` and ``mix_slot``, its block's place in the mix.

    ``weights`` names target weights by source; all sources without one share the least
    weight given. Without ``weights``, every source is weighted by its size to the
    ``power``, which raises small sources. Rows without a source count as one source. A
    document's block is drawn from a hash of its doc_id, so a block holds about
    :data:`BLOCK_DOCS` documents and a source of any size needs no sorting.

    All rows and columns stay; repeated rows share a block. Columns named mix_block or
    mix_slot are replaced.
    """
    pool = F.col("source")
    if weights is not None:
        pool = F.when(pool.isin([s for s, w in weights.items() if w > 0]), pool)
    sizes = docs.groupBy(pool.alias("pool")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(float(power)))
    else:
        present = [r[0] for r in sizes.where("pool is not null").select("pool").collect()]
        weight = F.lit(float(min((weights[s] for s in present), default=1.0)))
        for s in present:
            weight = F.when(F.col("pool") == s, float(weights[s])).otherwise(weight)
    sizes = written(
        sizes.select("pool", F.ceil(F.col("n") / BLOCK_DOCS).alias("pool_blocks"), weight.alias("weight")),
        "mix-sources",
    )
    docs = docs.drop("mix_block", "mix_slot")
    sizes = sizes.select(
        F.col("pool").alias("__sized"), F.col("pool_blocks").alias("__blocks"), "weight"
    )

    def in_blocks(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("__pool", pool)
            .join(sizes, F.col("__pool").eqNullSafe(F.col("__sized")))
            .withColumn("__block", F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("__blocks")))
        )

    blocks = in_blocks(docs.select("doc_id", "source")).groupBy(
        F.col("__pool").alias("pool"), F.col("__block").alias("block")
    ).agg(F.first("weight").alias("weight"), F.count(F.lit(1)).alias("docs"))
    # One task works out the order of the blocks; it reads a row per block.
    places = written(
        blocks.repartition(1).mapInArrow(_place, "pool string, mix_block bigint, mix_slot bigint"),
        "mix-places",
    ).withColumnRenamed("pool", "__placed")
    return (
        in_blocks(docs)
        .join(
            places,
            F.col("__pool").eqNullSafe(F.col("__placed")) & (F.col("__block") == F.col("mix_block")),
        )
        .select(*docs.columns, "mix_block", "mix_slot")
    )


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """Rows of :func:`mix_sources` in the order of the mix: task after task, and within each.

    Files are not read in the order they were written in, so rows that were written in
    between have to be put in order again.
    """
    order = ["mix_slot", F.xxhash64("doc_id")]
    return docs.repartitionByRange(*order).sortWithinPartitions(*order)
