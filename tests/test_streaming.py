"""Stream jobs: results after a stop and restart equal a single run over the
whole log, and a replayed batch does not add rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from starmart.schema import WEATHER_LOG_SCHEMA
from starmart.streaming import weather as sw
from starmart.streaming.compaction import compact_results
from starmart.streaming.sinks import read_batches, write_batch
from starmart.streaming import weather_sql as stream_weather_sql
from tests.helpers import assert_same_rows, duck


def _split_log(spark, source_folder: str, target_folder: str, parts: int, first: int) -> list:
    """Write the log of ``source_folder`` as ``parts`` files in arrival order (log
    offsets grow with arrival) under
    ``target_folder/weather_log.parquet``; only the first ``first`` are written
    now, the rest are returned as writers to call later."""
    log = spark.read.schema(WEATHER_LOG_SCHEMA).parquet(f"{source_folder}/weather_log.parquet")
    bounds = log.approxQuantile("log_offset", [i / parts for i in range(1, parts)], 0.0)
    ordered = log.withColumn(
        "__part",
        sum((F.col("log_offset") > F.lit(b)).cast("int") for b in bounds),
    )
    target = f"{target_folder}/weather_log.parquet"

    def writer(i):
        def write():
            ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode(
                "append"
            ).parquet(target)

        return write

    writers = [writer(i) for i in range(parts)]
    for w in writers[:first]:
        w()
    return writers[first:]


def test_daily_report_counts_survive_restart(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/in"
    later = _split_log(spark, src, folder, parts=4, first=2)
    out = f"{scratch}/out"
    sw.stream_daily_report_counts(spark, folder, out, max_files_per_trigger=1)
    for w in later:
        w()
    got = sw.stream_daily_report_counts(spark, folder, out, max_files_per_trigger=1).collect()
    want = duck(src).execute(stream_weather_sql.STREAM_DAILY_REPORT_COUNTS_SQL).fetchall()
    assert_same_rows(got, want, "daily report counts after restart")
    # Four files, one per batch: 0-1 in the first run and 2-3 after the restart.
    batches = read_batches(spark, f"{out}/timed", sw.TIMED_REPORTS).select("batch_id").distinct()
    assert sorted(r["batch_id"] for r in batches.collect()) == [0, 1, 2, 3]


def test_daily_report_counts_do_not_depend_on_files(spark, data_dir, scratch):
    """Files that overlap in arrival time give the counts of the log as a whole."""
    src = os.path.join(data_dir, "sf0.001")
    log = spark.read.parquet(f"{src}/weather_log.parquet")
    for i in range(3):
        log.where(F.col("log_offset") % 3 == i).coalesce(1).write.mode("append").parquet(
            f"{scratch}/in/weather_log.parquet"
        )
    got = sw.stream_daily_report_counts(
        spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1
    ).collect()
    want = duck(src).execute(stream_weather_sql.STREAM_DAILY_REPORT_COUNTS_SQL).fetchall()
    assert_same_rows(got, want, "daily report counts from overlapping files")


def test_measurements_and_dedup_survive_restart(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/in"
    later = _split_log(spark, src, folder, parts=3, first=1)
    m_out, d_out = f"{scratch}/m", f"{scratch}/d"
    sw.stream_weather_measurements(spark, folder, m_out, max_files_per_trigger=1)
    sw.stream_dedup_resent_lines(spark, folder, d_out, max_files_per_trigger=1)
    for w in later:
        w()
    m = sw.stream_weather_measurements(spark, folder, m_out, max_files_per_trigger=1).collect()
    d = sw.stream_dedup_resent_lines(spark, folder, d_out, max_files_per_trigger=1).collect()
    con = duck(src)
    assert_same_rows(
        m, con.execute(stream_weather_sql.STREAM_WEATHER_MEASUREMENTS_SQL).fetchall(), "measurements"
    )
    assert_same_rows(
        d, con.execute(stream_weather_sql.STREAM_DEDUP_RESENT_LINES_SQL).fetchall(), "dedup"
    )
    quarantined = sw.quarantine_view(spark, m_out)
    assert quarantined.count() == quarantined.select("log_offset").distinct().count()


def test_replayed_batch_replaces_its_rows(spark, scratch):
    root = f"{scratch}/t"
    rows = spark.createDataFrame([("E1", 3)], "code string, n long")
    write_batch(rows, root, 0)
    write_batch(rows, root, 1)
    write_batch(rows, root, 1)
    got = read_batches(spark, root, rows.schema).groupBy("code").agg(F.sum("n")).collect()
    assert [tuple(r) for r in got] == [("E1", 6)]


def test_compaction_keeps_results_and_reads_only_later_batches(spark, data_dir, scratch):
    """Folding partials into snapshots between runs changes no result, also for
    the lateness rule that looks at all earlier lines."""
    src = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/in"
    later = _split_log(spark, src, folder, parts=4, first=2)
    d_out, m_out = f"{scratch}/daily", f"{scratch}/m"

    def run():
        d = sw.stream_daily_report_counts(spark, folder, d_out, max_files_per_trigger=1)
        m = sw.stream_weather_measurements(spark, folder, m_out, max_files_per_trigger=1)
        return d.collect(), m.collect()

    run()
    assert compact_results(spark, d_out) == {"timed": 1}
    assert compact_results(spark, m_out) == {"measurements": 1, "quarantine": 1}
    later[0]()
    run()
    assert compact_results(spark, d_out) == {"timed": 2}
    later[1]()
    d, m = run()
    con = duck(src)
    assert_same_rows(
        d, con.execute(stream_weather_sql.STREAM_DAILY_REPORT_COUNTS_SQL).fetchall(), "daily"
    )
    assert_same_rows(
        m, con.execute(stream_weather_sql.STREAM_WEATHER_MEASUREMENTS_SQL).fetchall(), "measurements"
    )
    # The newest snapshot stands for batches 0-2; only batch 3 is read besides it.
    batches = read_batches(spark, f"{d_out}/timed", sw.TIMED_REPORTS).select("batch_id").distinct()
    assert sorted(r["batch_id"] for r in batches.collect()) == [2, 3]
    # A second compaction at the same batch writes nothing new.
    assert compact_results(spark, m_out) == {"measurements": 3, "quarantine": 3}
    assert compact_results(spark, m_out) == {"measurements": 3, "quarantine": 3}
