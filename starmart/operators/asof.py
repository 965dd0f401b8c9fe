"""Time-tolerance joins: nearest match (as-of) and all matches within a band.

:func:`nearest_within` never forms candidate pairs. Left and right points are
unioned and range-partitioned on ``(by keys, time)``; per range and key two
running ``last(..., ignorenulls)`` windows, one over ascending and one over
descending time, hand every left point its closest right point at or before and
after it, and a small table of the keys at range edges supplies neighbours from
the ranges beside. Range partitioning cuts even a key that holds a large share
of the rows into tasks of similar size.

:func:`nearest_within_bucketed` computes the same result with one shuffle on
``(by keys, time bucket)``, buckets being :data:`WIDTH` times as wide as the tolerance
(right rows near the edge of a bucket are copied into the one beside it). Each group is
sorted in one task, so it suits data with a bounded number of distinct times per key and
tolerance window, such as hourly records.

:func:`band_join` must return every pair, so it is a bucketed equi-join: right
rows are copied into three buckets, joined on ``(by, bucket)`` and checked
exactly. Copying the right side (not the left) keeps a left outer join exact:
each left row meets each right row at most once. Adaptive execution splits a
skewed ``(by, bucket)`` partition of the left side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import epoch_micros
from starmart.session import checkpoint_base

_SIDE = "__side"  # 0 for right rows, 1 for left rows: rights first at equal times
_T = "__t"
_BUCKET = "__bucket"
_L = "__left"
_R = "__right"
_PT = "__point"  # struct(t, r): a right row's time and payload
_P = "__range"


_MICROS = 1_000_000
WIDTH = 24  # tolerances in a bucket; wide ones need few copies of right rows


def _bucket(micros: Column, tolerance_micros: int) -> Column:
    return F.floor(micros / F.lit(tolerance_micros)).cast("bigint")


def _whole_seconds(gap_micros: Column) -> Column:
    """A non-negative gap in microseconds as whole seconds (truncated)."""
    return F.floor(gap_micros / F.lit(_MICROS)).cast("bigint")


def _choose(prev: Column, nxt: Column, t: Column, tol: int) -> tuple[Column, Column]:
    """The nearer of the right points ``prev`` (at or before ``t``) and ``nxt``
    (after it) that lies within the tolerance, the earlier one on equal gaps;
    returns (chosen payload, gap in microseconds)."""
    gap_prev = t - prev["t"]
    gap_next = nxt["t"] - t
    prev_ok = prev.isNotNull() & (gap_prev < tol)
    next_ok = nxt.isNotNull() & (gap_next < tol)
    take_prev = prev_ok & (~next_ok | (gap_prev <= gap_next))
    chosen = F.when(take_prev, prev["r"]).when(next_ok, nxt["r"])
    gap = F.when(take_prev, gap_prev).when(next_ok, gap_next)
    return chosen, gap


def nearest_within(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
    right_columns: list[str],
    tie_breakers: list[str] | None = None,
    gap_column: str = "gap_seconds",
) -> DataFrame:
    """For every left row, the nearest right row with equal ``by`` keys.

    A right row qualifies when its absolute time gap is below
    ``tolerance_seconds``. Of two equally near rows the earlier wins; right rows
    at the same time are ordered by ``tie_breakers`` ascending, non-NULL values
    first. Times are compared to the microsecond; ``gap_column`` is the gap in
    whole seconds (truncated). Every left row is kept, repeated rows each time;
    ``right_columns`` and ``gap_column`` are NULL when nothing qualifies or a key
    or time is NULL.

    ``right_columns`` names the right columns to return; they must not clash
    with left column names. ``by`` must exist on both sides.

    Plan, safe for any key density:

    1. the left side is reduced to its distinct ``(by, time)`` points and the
       right side to one row per ``(by, time)``, both with map-side partial
       aggregation, so copies of a row or of a key-time cost nothing further;
    2. both are range-partitioned on ``(by, time, side)``, a total order, so even
       a key holding a large share of the rows is cut into ranges of similar
       size. The ranges are frozen with a reliable checkpoint;
    3. two running ``last(..., ignorenulls)`` windows per (range, key) give every
       left point its closest right point at or before and after it;
    4. a key that crosses a range edge takes the missing neighbours from the
       ranges beside it, via a table of at most two rows per range (broadcast,
       bounded by the partition count);
    5. the chosen match per point is joined back to the left rows on
       ``(by, time)``, where adaptive execution splits a hot key.
    """
    tie_breakers = list(tie_breakers or [])
    spark = left.sparkSession
    checkpoint_base(spark)
    left_cols = list(left.columns)
    tol = int(tolerance_seconds) * _MICROS
    payload_cols = list(dict.fromkeys([right_time] + tie_breakers + list(right_columns)))

    def keys_present() -> Column:
        ok = F.lit(True)
        for k in by:
            ok = ok & F.col(k).isNotNull()
        return ok

    # One right row per key and time: smallest tie-breakers (non-NULL first),
    # then a hash of the payload so the choice is repeatable.
    rank = F.struct(
        *[
            x
            for i, c in enumerate(tie_breakers)
            for x in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))
        ],
        F.xxhash64(*[F.col(c) for c in payload_cols]).alias("h"),
    )
    r = (
        right.where(F.col(right_time).isNotNull() & keys_present())
        .select(
            *by,
            epoch_micros(F.col(right_time)).alias(_T),
            rank.alias("__rank"),
            F.struct(*[F.col(c) for c in payload_cols]).alias(_R),
        )
        .groupBy(*by, _T)
        .agg(F.min_by(_R, "__rank").alias(_R))
        .select(
            *by,
            _T,
            F.lit(0).alias(_SIDE),
            F.struct(F.col(_T).alias("t"), F.col(_R).alias("r")).alias(_PT),
        )
    )
    points = (
        left.select(*by, epoch_micros(F.col(left_time)).alias(_T))
        .where(F.col(_T).isNotNull() & keys_present())
        .distinct()
        .select(*by, _T, F.lit(1).alias(_SIDE), F.lit(None).cast(r.schema[_PT].dataType).alias(_PT))
    )
    order = [F.col(k).asc() for k in by] + [F.col(_T).asc(), F.col(_SIDE).asc()]
    ranged = (
        points.unionByName(r)
        .repartitionByRange(*order)
        .withColumn(_P, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    part = [F.col(_P)] + [F.col(k) for k in by]
    running = (Window.unboundedPreceding, Window.currentRow)
    w_up = Window.partitionBy(*part).orderBy(F.col(_T).asc(), F.col(_SIDE).asc())
    w_down = Window.partitionBy(*part).orderBy(F.col(_T).desc(), F.col(_SIDE).asc())
    scanned = (
        ranged.withColumn("__prev", F.last(_PT, ignorenulls=True).over(w_up.rowsBetween(*running)))
        .withColumn("__next", F.last(_PT, ignorenulls=True).over(w_down.rowsBetween(*running)))
        .where(F.col(_SIDE) == 1)
    )

    # Keys at the edges of each range, with their first and last right point there.
    key = F.struct(*[F.col(k) for k in by])
    bounds = ranged.groupBy(_P).agg(F.min(key).alias("__lo"), F.max(key).alias("__hi"))
    right_t = F.when(F.col(_SIDE) == 0, F.col(_T))
    edges = (
        ranged.join(F.broadcast(bounds), _P)
        .where((key == F.col("__lo")) | (key == F.col("__hi")))
        .groupBy(_P, *by)
        .agg(F.min_by(_PT, right_t).alias("__first"), F.max_by(_PT, right_t).alias("__last"))
    )
    before = Window.partitionBy(*by).orderBy(F.col(_P).asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    after = Window.partitionBy(*by).orderBy(F.col(_P).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carries = edges.select(
        _P,
        *by,
        F.last("__last", ignorenulls=True).over(before).alias("__carry_prev"),
        F.last("__first", ignorenulls=True).over(after).alias("__carry_next"),
    )
    # At most two rows per range: a broadcast bounded by the partition count.
    matched = scanned.join(F.broadcast(carries), [_P, *by], "left")
    chosen, gap = _choose(
        F.coalesce(F.col("__prev"), F.col("__carry_prev")),
        F.coalesce(F.col("__next"), F.col("__carry_next")),
        F.col(_T),
        tol,
    )
    per_point = matched.select(
        *by, _T, chosen.alias("__chosen"), _whole_seconds(gap).alias(gap_column)
    )
    out = left.withColumn(_T, epoch_micros(F.col(left_time))).join(per_point, [*by, _T], "left")
    return out.select(
        *left_cols,
        *[F.col(f"__chosen.{c}").alias(c) for c in right_columns],
        gap_column,
    )


def nearest_within_bucketed(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
    right_columns: list[str],
    tie_breakers: list[str] | None = None,
    gap_column: str = "gap_seconds",
) -> DataFrame:
    """:func:`nearest_within` as one sorted window per ``(by, bucket)``.

    Cheaper than :func:`nearest_within` (one shuffle, no checkpoint), but each
    ``(by, bucket)`` group is sorted in one task, so use it only where a key has
    a bounded number of distinct times per tolerance window: for hourly data
    with a five-hour tolerance a group holds at most 120 left times and 130
    right rows, however many rows share a key.

    A right row qualifies when its absolute time gap is below
    ``tolerance_seconds``. Of two equally near rows the earlier wins; right rows
    at the same time are ordered by ``tie_breakers`` ascending. Times are compared
    to the microsecond; ``gap_column`` is the gap in whole seconds (truncated).
    Every left row is
    kept, repeated rows each time; ``right_columns`` and ``gap_column`` are NULL
    when nothing qualifies or a key or time is NULL. Identical right rows count
    as one.

    ``right_columns`` names the right columns to return; they must not clash
    with left column names. ``by`` must exist on both sides.
    """
    tie_breakers = list(tie_breakers or [])
    left_cols = list(left.columns)
    tol = int(tolerance_seconds) * _MICROS

    payload_cols = list(dict.fromkeys([right_time] + tie_breakers + list(right_columns)))
    keys_present = F.lit(True)
    for k in by:
        keys_present = keys_present & F.col(k).isNotNull()
    r_secs = epoch_micros(F.col(right_time))
    r = (
        right.where(F.col(right_time).isNotNull() & keys_present)
        .select(*by, *payload_cols)
        .dropDuplicates()
        .select(
            *[F.col(k) for k in by],
            r_secs.alias(_T),
            F.lit(0).alias(_SIDE),
            F.explode(
                F.array_distinct(F.array(*[_bucket(r_secs + d, WIDTH * tol) for d in (-tol, tol)]))
            ).alias(_BUCKET),
            F.struct(*[F.col(c) for c in payload_cols]).alias(_R),
        )
    )

    l_secs = epoch_micros(F.col(left_time))
    lft = left.select(
        *[F.col(k) for k in by],
        l_secs.alias(_T),
        F.lit(1).alias(_SIDE),
        _bucket(l_secs, WIDTH * tol).alias(_BUCKET),
        F.struct(*[F.col(c) for c in left_cols if c not in by]).alias(_L),
    )
    unioned = lft.withColumn(_R, F.lit(None).cast(r.schema[_R].dataType)).unionByName(
        r.withColumn(_L, F.lit(None).cast(lft.schema[_L].dataType))
    )

    # Right rows at one time: the smallest tie-breaker must be the last one seen.
    ties_desc = [F.col(f"{_R}.{c}").desc_nulls_first() for c in tie_breakers]
    part = [F.col(k) for k in by] + [F.col(_BUCKET)]
    running = (Window.unboundedPreceding, Window.currentRow)
    w_before = (
        Window.partitionBy(*part)
        .orderBy(F.col(_T).asc(), F.col(_SIDE).asc(), *ties_desc)
        .rowsBetween(*running)
    )
    w_after = (
        Window.partitionBy(*part)
        .orderBy(F.col(_T).desc(), F.col(_SIDE).asc(), *ties_desc)
        .rowsBetween(*running)
    )
    right_point = F.when(
        F.col(_SIDE) == 0, F.struct(F.col(_T).alias("t"), F.col(_R).alias("r"))
    )
    scanned = (
        unioned.withColumn("__prev", F.last(right_point, ignorenulls=True).over(w_before))
        .withColumn("__next", F.last(right_point, ignorenulls=True).over(w_after))
        .where(F.col(_SIDE) == 1)
    )
    chosen, chosen_gap = _choose(F.col("__prev"), F.col("__next"), F.col(_T), tol)
    out = scanned.select(
        *[F.col(c) if c in by else F.col(f"{_L}.{c}").alias(c) for c in left_cols],
        chosen.alias("__chosen"),
        _whole_seconds(chosen_gap).alias(gap_column),
    )
    return out.select(
        *left_cols,
        *[F.col(f"__chosen.{c}").alias(c) for c in right_columns],
        gap_column,
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
    how: str = "left",
    gap_column: str = "gap_seconds",
) -> DataFrame:
    """Every pair of a left and a right row with equal ``by`` keys whose absolute
    time gap is below ``tolerance_seconds``.

    ``how="left"`` keeps left rows without a partner once, with NULL right
    columns and gap. Column names must not clash, apart from ``by``, which are
    taken from the left side. The gap is ``|right - left|`` in whole seconds
    (truncated); the tolerance test uses the exact gap.
    """
    tol = int(tolerance_seconds) * _MICROS
    l_secs = epoch_micros(F.col(left_time))
    r_secs = epoch_micros(F.col(right_time))
    lb = left.withColumn(_BUCKET, _bucket(l_secs, tol)).withColumn(_T, l_secs)
    rkeys = {k: f"__r_{k}" for k in by}
    rb = (
        right.where(F.col(right_time).isNotNull())
        .withColumnsRenamed(rkeys)
        .withColumn("__rt", r_secs)
        .withColumn(
            "__rbucket",
            F.explode(F.array(*[_bucket(F.col("__rt"), tol) + F.lit(d) for d in (-1, 0, 1)])),
        )
    )
    cond = [lb[k] == rb[v] for k, v in rkeys.items()]
    cond.append(lb[_BUCKET] == rb["__rbucket"])
    cond.append(F.abs(rb["__rt"] - lb[_T]) < tol)
    joined = lb.join(rb, cond, how)
    right_out = [c for c in right.columns if c not in by]
    return joined.select(
        *[lb[c] for c in left.columns],
        *[rb[c] for c in right_out],
        _whole_seconds(F.abs(rb["__rt"] - lb[_T])).alias(gap_column),
    )
