"""Session helpers: recommended settings and the shared scratch folder.

Intermediate results that must survive the loss of an executor are cut from
their lineage with reliable checkpoints or written as tables into the shared
folder the cluster names in ``spark.checkpoint.dir``. That folder is read from
the session; only a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins with the
# sizes measured at run time (so a side is broadcast only when it is proven
# small), coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.orc.filterPushdown": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

OPEN_FILES = 8  # files a task may write at once into a partitioned table
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` of the session (or the directory already set on
    the Spark context). Only when neither is set and the session runs in local
    mode is a private temporary folder created and set; on a cluster a missing
    setting is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if current is None:
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it to a folder shared by the cluster"
            )
    return conf_dir or sc.getCheckpointDir()


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back.

    Spark then knows its size before it plans a join, and computes it once.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, column: str, path: str, mode: str, fmt: str) -> None:
    """Write ``df`` into one folder per value of ``column``, for columns with few values.

    A task keeps a file open for each value it meets. Otherwise Spark would sort all rows
    by ``column`` first, which takes memory and disk for every row only to part them. Beyond
    :data:`OPEN_FILES` values in one task it still sorts the rest.
    """
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES_KEY, None)
    conf.set(_OPEN_FILES_KEY, str(OPEN_FILES))
    try:
        df.write.mode(mode).partitionBy(column).format(fmt).save(path)
    finally:
        if before is None:
            conf.unset(_OPEN_FILES_KEY)
        else:
            conf.set(_OPEN_FILES_KEY, before)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint base for one run of a job."""
    base = checkpoint_base(spark).rstrip("/")
    return f"{base}/starmart/{label}-{uuid.uuid4().hex[:12]}"
