"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. :func:`run` writes
the result of every stage and reads it back as the next one's documents, so a stage can
be repeated on its own and a lost executor costs part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import credentials, mixing, near_duplicates, packing, quality
from starmart.session import new_run_folder

ACCEPT = 0.3  # least quality score of a document that stays
SHINGLE_WORDS = 5  # shorter runs of words also link documents that should both stay


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return quality.keep_good(docs, good, ACCEPT, f"{new_run_folder(spark, 'quality')}/features")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out all near copies of a document but one."""
    return near_duplicates.without_copies(
        docs, new_run_folder(spark, "near-duplicates"), words=SHINGLE_WORDS
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    return credentials.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents places that keep the sources at their target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, numbered in the order of the mix.

    Each piece comes with its token ids, so training needs no tokenizer.
    """
    return packing.pack_documents(
        mixing.in_mixed_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        with_ids=True,
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
