"""Structured Streaming versions of the weather log and count row jobs.

Every stream job follows one pattern. ``foreachBatch`` turns each micro-batch
into partial results keyed as the job's output (counts, sums, or the best
report so far) and writes them into the batch's own partition
``batch_id=<n>`` of a result table, replacing whatever that partition held. A
batch that is replayed after a failure or restart therefore rewrites its own
rows instead of adding a second copy, and the checkpoint records which input
files were consumed, so a restart neither loses nor repeats lines.

The current result is read by merging the partials (a sum or a minimum per
key, a distributed aggregation). Because partial results combine exactly,
the result does not depend on how the input was cut into batches. No state
store is kept between batches, so nothing grows in executor memory as the
stream runs; :func:`starmart.streaming.compaction.compact_results` folds the
partials of a job's tables into snapshots between runs, so reads do not slow
down as batches accumulate.
"""
from starmart.streaming.weather import (
    stream_daily_report_counts,
    stream_dedup_resent_lines,
    stream_late_report_monitor,
    stream_weather_measurements,
)

__all__ = [
    "stream_daily_report_counts",
    "stream_dedup_resent_lines",
    "stream_late_report_monitor",
    "stream_weather_measurements",
]
