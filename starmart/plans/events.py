"""Time-tolerance joins over event streams and over the weather measurements.

These apply the general operators of :mod:`starmart.operators.asof` to the
``events`` table (purchases matched to views of the same user) and to the
authority hours of the count rows (matched to staged weather reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.asof import band_join, nearest_within

FIVE_HOURS = 5 * 3600
OUTPUT = ("event_id", "ts", "user_id", "view_event_id", "view_ts", "gap_seconds")


def _purchases(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "purchase").select("event_id", "ts", "user_id")


def _views(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "view").select(
        F.col("event_id").alias("view_event_id"),
        F.col("ts").alias("view_ts"),
        "user_id",
    )


def nearest_view_for_purchase(events: DataFrame, tolerance_seconds: int = FIVE_HOURS) -> DataFrame:
    """Each purchase (every occurrence) with the nearest view of the same user less
    than the tolerance away, before or after; ties go to the earlier view, then
    the smaller view id. View columns are NULL when none qualifies."""
    return nearest_within(
        _purchases(events),
        _views(events),
        by=["user_id"],
        left_time="ts",
        right_time="view_ts",
        tolerance_seconds=tolerance_seconds,
        right_columns=["view_event_id", "view_ts"],
        tie_breakers=["view_event_id"],
    ).select(*OUTPUT)


def views_within_band_of_purchase(
    events: DataFrame, tolerance_seconds: int = FIVE_HOURS
) -> DataFrame:
    """Every (purchase, view) pair of the same user less than the tolerance apart;
    a purchase without such a view appears once with NULL view columns."""
    return band_join(
        _purchases(events),
        _views(events),
        by=["user_id"],
        left_time="ts",
        right_time="view_ts",
        tolerance_seconds=tolerance_seconds,
        how="left",
    ).select(*OUTPUT)


def weather_candidates(
    pairs: DataFrame, measurements: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Every staged measurement of the same authority within the tolerance of each
    (code, count_time) pair; pairs with none appear once with NULLs."""
    right = measurements.select(
        "local_authority_ons_code", "weather_id", F.col("time").alias("weather_time")
    )
    return band_join(
        pairs,
        right,
        by=["local_authority_ons_code"],
        left_time="count_time",
        right_time="weather_time",
        tolerance_seconds=tolerance_seconds,
        how="left",
    ).select(
        "local_authority_ons_code", "count_time", "weather_id", "weather_time", "gap_seconds"
    )
