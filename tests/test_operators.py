"""General operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import distinct


def test_max_before_equals_running_max_with_a_hot_stretch(spark):
    from starmart.operators.ordered import max_before

    # Made-up rows: half of them share one timestamp (a hot stretch of the order).
    rows = [(i, dt.datetime(2011, 1, 1, 0, 0) if i % 2 else dt.datetime(2011, 1, 1, i % 7), (i * 37) % 101)
            for i in range(400)]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz, v long").repartition(5)
    got = {r["id"]: r["before"] for r in max_before(df, [F.col("t"), F.col("id")], "v", "before").collect()}
    expected, best = {}, None
    for i, t, v in sorted(rows, key=lambda r: (r[1], r[0])):
        expected[i] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_distinct_rows_are_spread_by_their_number(spark, monkeypatch):
    """Twenty tasks for 2000 rows at 100 a task, whatever the session's shuffle partitions."""
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).selectExpr("id", "nullif(id % 7, 3) as k", "if(id % 2 = 0, 0d, double('NaN')) as v")
    twice = rows.union(rows.selectExpr("id", "k", "if(id % 2 = 0, -0d, v) as v"))
    got = distinct.distinct_rows(twice)
    assert got.rdd.getNumPartitions() == 20
    assert got.count() == got.select("id").distinct().count() == 1000


def test_one_of_each_compares_all_columns_and_moves_few(spark):
    """Rows that differ only in a column nobody reads, or in where a NULL stands, all count."""
    rows = spark.createDataFrame(
        [(1, 5, None, 0.0, "x"), (1, 5, None, -0.0, "x"), (1, None, 5, 0.0, "x"), (1, 5, None, 0.0, "y"), (None, 5, 5, 0.0, "x")],
        "k long, a int, b int, v double, other string",
    )
    grouped = distinct.one_of_each(rows, "k").groupBy("k").agg(F.count("a").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert sorted(tuple(r) for r in grouped.where("k = 1").collect()) == [(1, 2, 3)]
    assert grouped.where("k is null").first()["rows"] == 1
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
