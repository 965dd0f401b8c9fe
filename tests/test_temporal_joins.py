"""The nearest-match and band joins equal a brute force over all pairs."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from starmart.operators.asof import band_join, nearest_within, nearest_within_bucketed

BASE = dt.datetime(2020, 3, 29, 0, 0)
TOL = 5 * 3600

LEFT = T.StructType(
    [
        T.StructField("lid", T.LongType()),
        T.StructField("k", T.StringType()),
        T.StructField("lt", T.TimestampNTZType()),
    ]
)
RIGHT = T.StructType(
    [
        T.StructField("rid", T.LongType()),
        T.StructField("k", T.StringType()),
        T.StructField("rt", T.TimestampNTZType()),
    ]
)

keys = st.sampled_from(["a", "b", None])
# Offsets in seconds over three days, with fractions to test the exact gap.
offsets = st.one_of(
    st.none(),
    st.integers(0, 3 * 86400).map(lambda s: s * 1.0),
    st.floats(0, 3 * 86400, allow_nan=False).map(lambda s: round(s, 3)),
    st.integers(0, 72).map(lambda h: h * 3600.0),
)


def _ts(off):
    return None if off is None else BASE + dt.timedelta(seconds=off)


def _gap(a, b):
    return abs((a - b).total_seconds())


def brute_nearest(left, right):
    out = []
    rights = {(k, t, rid) for rid, k, t in right if k is not None and t is not None}
    for lid, k, t in left:
        best = None
        if k is not None and t is not None:
            for rk, rt, rid in rights:
                if rk == k and _gap(t, rt) < TOL:
                    cand = (_gap(t, rt), rt, rid)
                    best = cand if best is None or cand < best else best
        out.append(
            (lid, None, None)
            if best is None
            else (lid, best[2], int((abs(best[1] - t)).total_seconds() // 1))
        )
    return sorted(out, key=str)


def brute_band(left, right):
    out = []
    for lid, k, t in left:
        hits = [
            (lid, rid, int(_gap(t, rt) // 1))
            for rid, rk, rt in right
            if k is not None and t is not None and rk == k and rt is not None and _gap(t, rt) < TOL
        ]
        out.extend(hits or [(lid, None, None)])
    return sorted(out, key=str)


rows = st.lists(st.tuples(keys, offsets), max_size=12)


@pytest.mark.parametrize("nearest", [nearest_within, nearest_within_bucketed])
@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=rows, right=rows)
def test_nearest_within_equals_brute_force(spark, nearest, left, right):
    lrows = [(i, k, _ts(o)) for i, (k, o) in enumerate(left)]
    rrows = [(100 + i, k, _ts(o)) for i, (k, o) in enumerate(right)]
    got = nearest(
        spark.createDataFrame(lrows, LEFT).repartition(3),
        spark.createDataFrame(rrows, RIGHT).repartition(2),
        by=["k"],
        left_time="lt",
        right_time="rt",
        tolerance_seconds=TOL,
        right_columns=["rid"],
        tie_breakers=["rid"],
    ).collect()
    assert sorted(((r["lid"], r["rid"], r["gap_seconds"]) for r in got), key=str) == brute_nearest(
        lrows, rrows
    )


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=rows, right=rows)
def test_band_join_equals_brute_force(spark, left, right):
    lrows = [(i, k, _ts(o)) for i, (k, o) in enumerate(left)]
    rrows = [(100 + i, k, _ts(o)) for i, (k, o) in enumerate(right)]
    got = band_join(
        spark.createDataFrame(lrows, LEFT),
        spark.createDataFrame(rrows, RIGHT),
        by=["k"],
        left_time="lt",
        right_time="rt",
        tolerance_seconds=TOL,
        how="left",
    ).collect()
    assert sorted(((r["lid"], r["rid"], r["gap_seconds"]) for r in got), key=str) == brute_band(
        lrows, rrows
    )


def test_nearest_edges(spark):
    """Exactly five hours away does not match; equal gaps go to the earlier report;
    a report across midnight matches."""
    t = dt.datetime(2011, 3, 5, 1, 0)
    left = spark.createDataFrame([(1, "a", t), (2, "a", t + dt.timedelta(hours=10))], LEFT)
    right = spark.createDataFrame(
        [
            (10, "a", t - dt.timedelta(hours=2)),
            (11, "a", t + dt.timedelta(hours=2)),
            (12, "a", t + dt.timedelta(hours=15)),
        ],
        RIGHT,
    )
    got = {
        r["lid"]: (r["rid"], r["gap_seconds"])
        for r in nearest_within(left, right, ["k"], "lt", "rt", TOL, ["rid"]).collect()
    }
    assert got == {1: (10, 7200), 2: (None, None)}


def test_nearest_hot_key_spans_ranges(spark):
    """One key holding most rows, at many distinct times, is cut into several
    ranges; neighbours across range edges are still found. Left rows repeat."""
    keep = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        left_rows, right_rows = [], []
        for i in range(600):
            k = "hot" if i % 10 else "cold"
            left_rows.append((i, k, BASE + dt.timedelta(seconds=997 * i)))
            if i % 7 == 0:
                left_rows.append((10_000 + i, k, BASE + dt.timedelta(seconds=997 * i)))
            if i % 40 == 3:
                right_rows.append((100_000 + i, k, BASE + dt.timedelta(seconds=997 * i + 11)))
        # Two reports at one time: the smaller id wins.
        right_rows.append((99, "hot", BASE + dt.timedelta(seconds=997 * 43 + 11)))
        left = spark.createDataFrame(left_rows, LEFT).repartition(5)
        right = spark.createDataFrame(right_rows, RIGHT).repartition(3)
        got = nearest_within(
            left, right, ["k"], "lt", "rt", TOL, ["rid"], tie_breakers=["rid"]
        ).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", keep)
    assert sorted(((r["lid"], r["rid"], r["gap_seconds"]) for r in got), key=str) == brute_nearest(
        left_rows, right_rows
    )
