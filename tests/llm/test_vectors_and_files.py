"""Vector search against brute force, and the audit of record files."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import vectors
from starmart.llm.fixity import find_damage
from starmart.llm.top_k import top_k_by_lists
from starmart.llm.vantage_trees import nearest_neighbours


@pytest.fixture()
def table(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(700, 12)).astype(np.float32)
    values[100:160] = values[100]  # repeated vectors tie
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [None] * 12, 1), (1003, [float("nan")] * 12, 1),
           (1004, [float("inf")] * 12, 1), (1005, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, rank int")
    return values.astype(float), df


def best(values, k):
    out = {}
    for q in range(0, len(values), 20):
        score = np.round((values * values[q]).sum(1), 9)
        order = [i for i in np.lexsort((np.arange(len(values)), -score)) if i != q][:k]
        out[q] = order
    return out


def found(df):
    out: dict[int, list[int]] = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_sorted_lists_equal_brute_force(table, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 200)
    values, df = table
    got = found(top_k_by_lists(df, F.col("vec_id") % 20 == 0, 20))
    assert got == best(np.floor(values * 64), 20)


def test_tree_search(table, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 10)
    monkeypatch.setattr("starmart.llm.vantage_trees.LEAF", 32)
    values, df = table
    want = best(values, 20)
    assert found(nearest_neighbours(df, F.col("vec_id") % 20 == 0, 20, factor=1.0)) == want
    near = found(nearest_neighbours(df, F.col("vec_id") % 20 == 0, 20, factor=2.0))
    assert np.mean([len(set(near[q]) & set(want[q])) / 20 for q in want]) >= 0.9
    few = df.where("vec_id < 5")
    assert found(nearest_neighbours(few, F.col("vec_id") == 0, 20)).keys() == {0}
    assert nearest_neighbours(df.limit(0), F.col("vec_id") == 0, 20).count() == 0


def test_audit_finds_all_damage(spark, scratch):
    # Record files made up for the test, with damage put in on purpose.
    rows = [("a.warc" if i % 3 else "b.warc", i * 40_000, f"record {i}", 1) for i in range(600)]
    rows += [(None, None, "lost", 1), ("a.warc", 7, None, 1), ("c.warc", 0, "", 1), ("c.warc", 0, "", 1)]
    schema = "file string, offset bigint, payload string, node int"
    ours = spark.createDataFrame(rows, schema)
    theirs = [r for r in rows if r[1] != 80_000]
    theirs = [(f, o, "changed" if o == 4_000_000 else p, n) for f, o, p, n in theirs] + [("d.warc", 5, "new", 1)]
    got = find_damage(ours, spark.createDataFrame(theirs, schema), scratch + "/x").collect()
    assert sorted(map(tuple, got)) == [
        ("a.warc", 80_000, "missing"), ("a.warc", 4_000_000, "changed"), ("d.warc", 5, "extra"),
    ]
    assert find_damage(ours, ours, scratch + "/y").count() == 0
    assert find_damage(ours.limit(0), ours.limit(0), scratch + "/z").count() == 0
