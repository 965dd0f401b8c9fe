"""Running values over a total order, computed without a single-task window.

:func:`max_before` gives every row the largest value among the rows that come
before it in a total order. A plain ``Window.orderBy(...)`` would move all rows
into one task. Instead the rows are range-partitioned on the order: Spark
samples the order columns and cuts them into ranges of similar size, so even a
stretch of the order that holds a large share of the rows is split over many
tasks. Within each range a window gives the running maximum, and the maxima of
all earlier ranges come from a small table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_base

_P = "__range"


def max_before(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` over the rows strictly before each row
    in ``order``, which must be a total order (unique per row). NULL values are
    ignored; ``out`` is NULL when no earlier row has a value.

    The range assignment is written to the shared checkpoint folder before it is
    used twice (running maxima and range maxima), so a recomputed task cannot
    see different range boundaries.
    """
    checkpoint_base(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .withColumn(_P, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = F.max(value).over(
        Window.partitionBy(_P).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    per_range = ranged.groupBy(_P).agg(F.max(value).alias("__range_max"))
    earlier = per_range.select(
        _P,
        F.max("__range_max")
        .over(Window.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__earlier"),
    )
    # One row per range: a broadcast bounded by the number of partitions.
    return (
        ranged.withColumn("__within", within)
        .join(F.broadcast(earlier), _P, "left")
        .withColumn(out, F.greatest(F.col("__earlier"), F.col("__within")))
        .drop(_P, "__within", "__earlier")
    )
