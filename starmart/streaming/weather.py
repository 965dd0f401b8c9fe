"""Stream jobs over the weather log.

Each ``stream_*`` function reads ``weather_log`` of an input folder as a file
stream, processes everything available, writes its result table under
``out_root`` and returns the current result (see :mod:`starmart.streaming`).
Running it again with the same ``out_root`` resumes from the checkpoint and
only processes lines that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import at_hour_minute, epoch_micros, start_of_hour, valid_hour
from starmart.functions.weather_text import with_line_parts
from starmart.operators.ordered import max_before
from starmart.plans.weather import (
    measurement_candidates,
    parse_weather_log,
    quarantined_weather_lines,
    timed_reports,
)
from starmart.schema import WEATHER_LOG_SCHEMA
from starmart.streaming.sinks import BATCH, read_batches, read_stream, run_to_end, write_batch

CODE = "local_authority_ons_code"
DAY_MICROS = 24 * 3600 * 1_000_000
HOUR_MICROS = 3600 * 1_000_000


def _log_stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, folder, "weather_log", WEATHER_LOG_SCHEMA, max_files)


# -- hourly measurements, revised by late reports ------------------------------

MEASUREMENT_PARTIALS = T.StructType(
    [
        T.StructField(CODE, T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("minute_key", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def best_reports(candidates: DataFrame) -> DataFrame:
    """Per (code, hour) the best report among ``candidates``: the earliest
    minute (a missing minute last), then the smallest description."""
    best = F.min(F.struct(F.col("minute_key").alias("m"), F.col("description").alias("d")))
    return (
        candidates.groupBy(CODE, "time")
        .agg(best.alias("__best"))
        .select(
            CODE,
            "time",
            F.col("__best.m").cast("int").alias("minute_key"),
            F.col("__best.d").alias("description"),
        )
    )


def measurements_view(spark: SparkSession, out_root: str) -> DataFrame:
    """The current hourly measurements: the best report per (code, hour) over
    every batch so far."""
    partials = read_batches(spark, f"{out_root}/measurements", MEASUREMENT_PARTIALS)
    return best_reports(partials).select(CODE, "time", "description")


def quarantine_view(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/quarantine", QUARANTINE).drop("batch_id")


def stream_weather_measurements(
    spark: SparkSession,
    folder: str,
    out_root: str,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Keep one weather description per authority and hour current as the log
    streams in. A report that arrives late and beats the current choice (an
    earlier minute, or the same minute and a smaller text) replaces it. Lines
    that give no measurement go to the quarantine table with their reason.

    ``after_batch``, when given, is called with each batch's best reports per
    (code, hour) and the batch id once they are written, so a job built on the
    measurements can revise its own results in the same micro-batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cands = measurement_candidates(batch).select(
            CODE,
            "time",
            F.coalesce(F.col("minute"), F.lit(99)).alias("minute_key"),
            F.col("conditions").alias("description"),
        )
        write_batch(best_reports(cands), f"{out_root}/measurements", batch_id)
        write_batch(quarantined_weather_lines(batch), f"{out_root}/quarantine", batch_id)
        if after_batch is not None:
            written = f"{out_root}/measurements/{BATCH}={int(batch_id)}"
            after_batch(spark.read.schema(MEASUREMENT_PARTIALS).parquet(written), batch_id)
        batch.unpersist()

    run_to_end(
        _log_stream(spark, folder, max_files_per_trigger),
        process,
        f"{out_root}/_checkpoint",
    )
    return measurements_view(spark, out_root)


# -- re-sent lines ------------------------------------------------------------------

DEDUP_PARTIALS = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("copies", T.LongType()),
    ]
)


def first_lines(lines: DataFrame, copies: str | None = None) -> DataFrame:
    """Per distinct text: the first line in (received_at, log_offset) order and
    the number of lines with that text (summing ``copies`` when given)."""
    first = F.min(F.struct("received_at", "log_offset"))
    n = F.sum(copies) if copies else F.count(F.lit(1))
    return (
        lines.groupBy("value")
        .agg(first.alias("__first"), n.cast("bigint").alias("copies"))
        .select(
            "value",
            F.col("__first.received_at").alias("received_at"),
            F.col("__first.log_offset").alias("log_offset"),
            "copies",
        )
    )


def merge_first_lines(partials: DataFrame) -> DataFrame:
    return first_lines(partials, copies="copies")


def dedup_view(spark: SparkSession, out_root: str) -> DataFrame:
    partials = read_batches(spark, f"{out_root}/lines", DEDUP_PARTIALS)
    return merge_first_lines(partials).select("log_offset", "received_at", "value", "copies")


def stream_dedup_resent_lines(
    spark: SparkSession, folder: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass each distinct line text on once: its first line and how many lines
    carried it. Texts are compared exactly; the empty text is a text too."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_lines(batch), f"{out_root}/lines", batch_id)

    run_to_end(
        _log_stream(spark, folder, max_files_per_trigger), process, f"{out_root}/_checkpoint"
    )
    return dedup_view(spark, out_root)


# -- daily report counts, dropping lines more than a day behind ------------------------

TIMED_REPORTS = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField(CODE, T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("report_time", T.TimestampNTZType()),
    ]
)
ALLOWED_LATENESS_SECONDS = 24 * 3600


def kept_reports(timed: DataFrame, allowed_micros: int) -> DataFrame:
    """Timed report lines that are not late.

    A line is late when its report time is more than ``allowed_micros`` before
    the largest report time among the lines before it in (received_at,
    log_offset) order.
    """
    t = timed.withColumn("__rt", epoch_micros("report_time"))
    t = max_before(t, [F.col("received_at"), F.col("log_offset")], "__rt", "__before")
    late = F.col("__before") - F.col("__rt") > F.lit(allowed_micros)
    return t.where(~F.coalesce(late, F.lit(False))).drop("__rt", "__before")


def daily_counts_view(
    spark: SparkSession, out_root: str, allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    timed = read_batches(spark, f"{out_root}/timed", TIMED_REPORTS)
    return (
        kept_reports(timed, int(allowed_lateness_seconds) * 1_000_000)
        .groupBy(CODE, "report_date")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def stream_daily_report_counts(
    spark: SparkSession,
    folder: str,
    out_root: str,
    max_files_per_trigger: int | None = None,
    allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Reports per authority and report day, dropping lines whose report time is
    more than a day behind the latest report time seen before them.

    Files may overlap in arrival time, so which lines came before another is
    known only from all of them. A batch therefore stores its timed lines, and
    the lateness rule is applied to the whole order when the counts are read:
    the result does not depend on how the log is cut into files or batches.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        timed = timed_reports(parse_weather_log(batch))
        write_batch(timed.select(*TIMED_REPORTS.names), f"{out_root}/timed", batch_id)

    run_to_end(
        _log_stream(spark, folder, max_files_per_trigger), process, f"{out_root}/_checkpoint"
    )
    return daily_counts_view(spark, out_root, allowed_lateness_seconds)


# -- arrival monitor ---------------------------------------------------------------------

MONITOR_PARTIALS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("parsed", T.LongType()),
        T.StructField("late", T.LongType()),
    ]
)


def arrival_counts(lines: DataFrame, late_after_micros: int = HOUR_MICROS) -> DataFrame:
    """Per hour of arrival: lines, timed report lines, and those that arrived
    more than ``late_after_micros`` after their report time. One pass over the
    lines: the parse adds columns, so no join is needed."""
    p = with_line_parts(lines.select("received_at", "value"))
    timed = F.col("well_formed") & F.col("report_date").isNotNull() & valid_hour("hour")
    report_time = at_hour_minute("report_date", "hour", "minute")
    late = timed & (
        epoch_micros("received_at") - epoch_micros(report_time) > F.lit(late_after_micros)
    )
    return p.groupBy(
        start_of_hour("received_at").alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(timed, 1)).alias("parsed"),
        F.count(F.when(late, 1)).alias("late"),
    )


def merge_arrival_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("lines", "parsed", "late")]
    )


def monitor_view(spark: SparkSession, out_root: str) -> DataFrame:
    return merge_arrival_counts(read_batches(spark, f"{out_root}/monitor", MONITOR_PARTIALS))


def stream_late_report_monitor(
    spark: SparkSession, folder: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per hour of arrival, lines received, timed reports among them and reports
    more than an hour late. Partial counts add up, so lines of one hour may
    arrive over any number of batches."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(arrival_counts(batch), f"{out_root}/monitor", batch_id)

    run_to_end(
        _log_stream(spark, folder, max_files_per_trigger), process, f"{out_root}/_checkpoint"
    )
    return monitor_view(spark, out_root)
