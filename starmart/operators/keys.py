"""Repeatable surrogate keys.

:func:`with_dense_ids` numbers the rows of a table 1, 2, 3, ... in the order of a
natural key, independent of how the table is partitioned or how often the job
runs. It does so without moving the table into one task:

1. range-partition the rows by the key and sort each partition (one shuffle);
2. record each row's position in its partition and freeze the result with a
   reliable checkpoint, so recomputation after a lost executor cannot reorder it;
3. count the rows of each partition (one small row per partition) and turn the
   counts into offsets with a window over those few rows;
4. add the offset of the row's partition to its position (a broadcast of one row
   per partition, a size bounded by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_base

_POS = "__pos"
_PART = "__part"
_OFFSET = "__offset"
_LOW_BITS = (1 << 33) - 1


def _order_columns(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def with_dense_ids(
    df: DataFrame, order_by: list[str | Column], id_col: str, first: int = 1
) -> DataFrame:
    """Add ``id_col`` = ``first``, ``first``+1, ... in ascending ``order_by`` order.

    String columns are compared by code point and NULLs sort first. The rows
    should be distinct on ``order_by`` for the ids to be repeatable; ties get
    consecutive ids in an unspecified order. The id column comes first.
    """
    checkpoint_base(df.sparkSession)
    keys = _order_columns(order_by)
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_POS), 33)
    offsets = (
        ranged.groupBy(part.alias(_PART))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            _PART,
            F.coalesce(
                F.sum("n").over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias(_OFFSET),
        )
    )
    numbered = ranged.join(F.broadcast(offsets), part == F.col(_PART), "inner").select(
        (F.col(_OFFSET) + (F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))) + F.lit(first))
        .cast("bigint")
        .alias(id_col),
        *[ranged[c] for c in df.columns],
    )
    return numbered
