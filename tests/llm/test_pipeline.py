"""Stages of the corpus pipeline, on small documents made up for the tests."""

from __future__ import annotations

import random
from statistics import median

import corpus_pipeline


def test_sequences_follow_the_mix(spark, scratch):
    """Also when the files of the mix are read in another order, the largest first."""
    rng = random.Random(6)
    rows = [
        (i, " ".join(rng.choices(["road", "rain", "wind", "car"], k=60 if i < 1000 else 200)), "a" if i < 1000 else "b")
        for i in range(6000)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        corpus_pipeline.mix_sources(spark, docs, "").write.parquet(scratch + "/mixed")
        mixed = spark.read.parquet(scratch + "/mixed")
        pieces = corpus_pipeline.pack(spark, mixed, "").select("doc_id", "sequence_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    slots = {r["doc_id"]: r["mix_slot"] for r in corpus_pipeline.mixing.mix_sources(docs).collect()}
    tasks: dict[int, list[int]] = {}
    for r in pieces:
        tasks.setdefault(r["sequence_id"] >> 33, []).append(slots[r["doc_id"]])
    middles = [median(tasks[t]) for t in sorted(tasks)]
    assert len(middles) > 1 and middles == sorted(middles)
    assert all(max(tasks[t]) <= min(tasks[t + 1]) for t in range(len(tasks) - 1))


def test_documents_alike_only_in_short_runs_both_stay(spark):
    words = [f"w{i}" for i in range(42)]
    changed = [*words[:20], "other", *words[21:]]  # 81 % of four-word runs shared, 77 % of five
    texts = [" ".join(words), " ".join(changed), " ".join(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
