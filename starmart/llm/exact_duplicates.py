"""Exact duplicates of documents, kept up to date as documents arrive in a stream.

1. A first stream reads every document once and writes down its digest, length and
   where it lies (file and row).
2. A second stream folds these entries into keyed state on disk, one small record per
   digest: the number of documents and the one to keep. No record ever expires, so a
   copy is found however late it arrives.
3. Documents that share a digest are compared by their full bytes. Should texts that
   differ share one, they are told apart by the texts themselves.

Called again with the same folder, both streams take up only what has arrived since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.texts import split_by_ids
from starmart.session import written
from starmart.streaming.sinks import read_batches, read_stream, write_batch

WHITESPACE = " \t\n\x0b\f\r"
HOT_SHARE = 1000  # digests with at least one in so many documents are joined apart

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each task has a store of its own: no space set aside for small ones.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}

_PLACE = T.StructType().add("file", "string").add("row", "long")
_ENTRY = (
    T.StructType().add("doc_id", "long").add("digest", "string").add("length", "integer")
    .add("place", _PLACE)
)
# The greatest ``best`` of a digest belongs to the document that stays.
_BEST = T.StructType().add("length", "integer").add("less", "long").add("place", _PLACE)
_GROUP = T.StructType().add("digest", "string").add("size", "long").add("best", _BEST)


def bare_text(text: str = "text") -> Column:
    """The text without any ASCII whitespace; empty for NULL."""
    return F.translate(F.coalesce(text, F.lit("")), WHITESPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _best() -> Column:
    return F.max(
        F.struct("length", (-F.col("doc_id")).alias("less"), "place")
    ).alias("best")


def _entries(docs: DataFrame, digest: Callable[[Column], Column], *more: Column) -> DataFrame:
    place = F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), digest(bare_text()).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("length"), place.alias("place"),
        *more,
    )


def take_new_documents(
    spark: SparkSession, folder: str, name: str, out: str,
    digest: Callable[[Column], Column] = sha256,
) -> None:
    """Bring the entries and groups under ``out`` up to date with the Parquet table
    ``<folder>/<name>.parquet`` (a file or a growing folder of files)."""
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    query = (
        _entries(read_stream(spark, folder, name, schema), digest)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/entries-progress")
        .trigger(availableNow=True)
        .start(f"{out}/entries")
    )
    query.awaitTermination()

    grouped = (
        spark.readStream.schema(_ENTRY).parquet(f"{out}/entries")
        .groupBy("digest").agg(F.count(F.lit(1)).alias("size"), _best())
    )
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (
            grouped.writeStream.outputMode("update")
            .foreachBatch(lambda changed, n: write_batch(changed, f"{out}/groups", n))
            .option("checkpointLocation", f"{out}/groups-progress")
            .trigger(availableNow=True).start().awaitTermination()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with their group. Groups that hold many of all rows are joined apart:
    there can be no more than :data:`HOT_SHARE` of them, so every task gets them all and
    their rows stay in place."""
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_hot = F.col("size") * HOT_SHARE >= total
    hot = F.broadcast(groups.where(is_hot))
    joined = rows.join(hot, keys).unionByName(
        rows.join(hot, keys, "left_anti").join(groups.where(~is_hot), keys)
    )
    return joined.select(
        "doc_id", (-F.col("best.less")).alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("place") == F.col("best.place")).alias("kept"), "digest",
    )


def duplicate_groups(
    spark: SparkSession, folder: str, name: str, out: str,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Every document taken in so far, with the one of its group that stays.

    Texts are equal when they are identical without ASCII whitespace. Of equal texts the
    longest original stays, of equally long ones that of smallest doc_id. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``, one row for each row
    of the table, repeated ones too. NULL texts are empty texts. A row without doc_id stays
    only where no other row of its group is as long. Further columns are ignored.
    """
    entries = spark.read.schema(_ENTRY).parquet(f"{out}/entries")
    groups = written(
        read_batches(spark, f"{out}/groups", _GROUP)
        .groupBy("digest").agg(F.max("size").alias("size"), F.max("best").alias("best")),
        "digest-groups",
    )

    # Compare the full bytes of all documents that share a digest. Equal texts fall into
    # one row before they leave their task, so a text with very many copies hardly moves.
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    shared = _with_groups(entries, groups, ["digest"]).where("group_size > 1").select("doc_id")
    texts = split_by_ids(table.select("doc_id", "text"), shared)[1]
    unlike = written(
        texts.select(digest(bare_text()).alias("digest"), bare_text().alias("bare"))
        .groupBy("digest", "bare").count()
        .groupBy("digest").count().where("count > 1").select("digest"),
        "digests-of-unlike-texts",
    )
    if unlike.isEmpty():
        return _with_groups(entries, groups, ["digest"])

    # Group documents whose digest stands for several texts by the texts themselves.
    mixed = _entries(table, digest, bare_text().alias("bare")).join(unlike, "digest", "left_semi")
    apart = mixed.groupBy("digest", "bare").agg(F.count(F.lit(1)).alias("size"), _best())
    return _with_groups(
        entries.join(unlike, "digest", "left_anti"), groups, ["digest"]
    ).union(_with_groups(mixed, written(apart, "texts-apart"), ["digest", "bare"]))
