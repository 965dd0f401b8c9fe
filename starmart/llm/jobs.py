"""Entry points ``(spark, input_folder) -> DataFrame`` with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    credentials,
    exact_duplicates,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    top_k,
    toxicity,
    vantage_trees,
)
from starmart.session import new_run_folder

ACCEPT = 0.3  # least score of a document taken for the class


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, a digest and all spans."""
    return credentials.find_secrets(_table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest, all spans and scores."""
    return pii.find_personal_data(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(
        _table(spark, folder, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt without every fifth label."""
    held_out = quality.in_fold(F.col("doc_id"), 5, 0)
    good = _table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out)
    scored = quality.score_quality(
        _table(spark, folder, "documents"), good, f"{new_run_folder(spark, 'quality')}/features"
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies; one of each group is kept."""
    return near_duplicates.near_duplicates(
        _table(spark, folder, "documents"), new_run_folder(spark, "near-duplicates")
    )


def find_exact_duplicates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every document with the one that stays of its equal texts. With the folder ``out``
    of an earlier call, only documents that have arrived since are read."""
    out = out or new_run_folder(spark, "exact-duplicates")
    exact_duplicates.take_new_documents(spark, folder, "documents", out)
    return exact_duplicates.duplicate_groups(spark, folder, "documents", out).withColumnRenamed(
        "digest", "text_sha256"
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt without every fourth label."""
    held_out = quality.in_fold(F.col("doc_id"), 4, 2)
    scored = toxicity.score_toxicity(
        _table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out),
        new_run_folder(spark, "toxicity"),
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"), "n_terms",
    )


def top_k_by_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth embedding."""
    return top_k.top_k_by_lists(
        _table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return vantage_trees.nearest_neighbours(
        _table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix that raises small sources."""
    return mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source"))
