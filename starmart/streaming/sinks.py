"""Stream sources and the batch-partitioned result tables the stream jobs write.

A result table is a folder of Parquet partitions ``batch_id=<n>``. Writing a
batch overwrites only its own partition, so replaying a batch is harmless.

As a stream runs for months its partitions become many. :func:`compact` folds
the partials of all batches up to a committed one into a single snapshot,
``<table>/_compacted/upto=<n>`` (a folder Spark's partition discovery skips),
with the table's own merge. :func:`read_batches` then reads the newest complete
snapshot plus only the partitions of later batches, pruned by their
``batch_id``. Because the merges combine exactly (sums, minima, maxima, or
keeping every row), merging a snapshot with later partials gives the same
result as merging all partials. Nothing is deleted; older partitions are
simply no longer read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"
SNAPSHOTS = "_compacted"
FILES_PER_BATCH = 200  # so that a long backlog is taken in several batches


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over the Parquet table ``<folder>/<name>.parquet``.

    The table may be a folder of files (new files are picked up as they land)
    or a single file. Files are taken in the order they were written.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger or FILES_PER_BATCH))
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows as partition ``batch_id`` of the table at ``root``,
    replacing that partition only."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH}={int(batch_id)}")


def _numbered_children(spark: SparkSession, path: str, prefix: str, complete: bool) -> list[int]:
    """The numbers ``n`` of child folders ``<prefix><n>`` of ``path``; with
    ``complete``, only those whose write finished (a ``_SUCCESS`` marker)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        tail = name[len(prefix):]
        if not tail.isdigit():
            continue
        if complete and not fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            continue
        out.append(int(tail))
    return sorted(out)


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches that wrote a partition of the table at ``root``."""
    return _numbered_children(spark, root, f"{BATCH}=", complete=False)


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """The last batch folded into a complete snapshot of ``root``, if any."""
    done = _numbered_children(spark, f"{root.rstrip('/')}/{SNAPSHOTS}", "upto=", complete=True)
    return done[-1] if done else None


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The partials of a batch-partitioned table, with their ``batch_id``; an
    empty table when nothing was written yet.

    After a compaction the rows of the newest snapshot stand for all batches up
    to it (carrying that batch's id) and are followed by the partitions of
    later batches only.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    root = root.rstrip("/")
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    upto = latest_snapshot(spark, root)
    if upto is None:
        return spark.read.schema(full).parquet(root)
    snapshot = spark.read.schema(schema).parquet(f"{root}/{SNAPSHOTS}/upto={upto}")
    snapshot = snapshot.withColumn(BATCH, F.lit(upto).cast("long"))
    if not any(b > upto for b in batch_ids(spark, root)):
        return snapshot
    later = spark.read.schema(full).parquet(root).where(F.col(BATCH) > F.lit(upto))
    return snapshot.unionByName(later)


def run_to_end(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``process`` over every micro-batch of everything available now, then
    stop. Progress is checkpointed, so a later run resumes where this one ended."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def compact(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame],
    upto: int | None = None,
) -> int | None:
    """Fold the partials of every batch up to ``upto`` into one snapshot of the
    table at ``root``, merged with ``merge`` (which maps partials to partials of
    the same columns). Returns the batch the newest snapshot reaches.

    ``upto`` defaults to the last batch that wrote a partition; it must be a
    batch the stream has committed, which holds for every batch once a run has
    ended normally. A snapshot is written in full before it is read, so a
    compaction that fails part-way leaves the table as it was.
    """
    root = root.rstrip("/")
    written = batch_ids(spark, root)
    if upto is None:
        upto = written[-1] if written else None
    current = latest_snapshot(spark, root)
    if upto is None or (current is not None and current >= upto):
        return current
    partials = read_batches(spark, root, schema).where(F.col(BATCH) <= F.lit(int(upto)))
    merged = merge(partials.drop(BATCH)).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    merged.write.mode("overwrite").parquet(f"{root}/{SNAPSHOTS}/upto={int(upto)}")
    return int(upto)


def keep_rows(partials: DataFrame) -> DataFrame:
    """The merge of a table whose partials are final rows: keep them all."""
    return partials
