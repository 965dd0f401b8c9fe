"""Compaction of the stream result tables.

Every stream job keeps its results as per-batch partials under its output
folder (see :mod:`starmart.streaming.sinks`). :func:`compact_results` folds the
partials of each result table there into one snapshot with that table's merge,
so later reads touch one snapshot plus the batches that came after it. Run it
between stream runs, after a run that ended normally: then every batch that
wrote a partition has been committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.streaming import counts as sc
from starmart.streaming import weather as sw
from starmart.streaming.sinks import compact, keep_rows, path_exists

# Result table folder -> (partials schema, merge of partials into partials).
RESULT_TABLES: dict[str, tuple[T.StructType, Callable[[DataFrame], DataFrame]]] = {
    "measurements": (sw.MEASUREMENT_PARTIALS, sw.best_reports),
    "quarantine": (sw.QUARANTINE, keep_rows),
    "lines": (sw.DEDUP_PARTIALS, sw.merge_first_lines),
    "timed": (sw.TIMED_REPORTS, keep_rows),
    "monitor": (sw.MONITOR_PARTIALS, sw.merge_arrival_counts),
    "daily_totals": (sc.DAILY_TOTAL_PARTIALS, sc.merge_daily_totals),
    "rows": (sc.COUNT_ROWS, keep_rows),
    "matches": (sc.MATCHES, sc.best_matches),
    "revisions": (sc.MATCHES, sc.best_matches),
}

# Output folders that hold the results of a stream a job runs for itself (the
# weather measurements behind the enriched count rows).
NESTED = ("weather",)


def compact_results(spark: SparkSession, out_root: str) -> dict[str, int | None]:
    """Compact every result table of the stream job writing to ``out_root``.

    Returns, per table path relative to ``out_root``, the last batch its newest
    snapshot covers.
    """
    out: dict[str, int | None] = {}
    roots = [("", out_root.rstrip("/"))] + [
        (f"{n}/", f"{out_root.rstrip('/')}/{n}") for n in NESTED
    ]
    for prefix, root in roots:
        for name, (schema, merge) in RESULT_TABLES.items():
            table = f"{root}/{name}"
            if path_exists(spark, table):
                out[prefix + name] = compact(spark, table, schema, merge)
    return out
