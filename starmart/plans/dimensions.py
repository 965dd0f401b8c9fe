"""The vehicle, authority, road and time dimensions.

Each dimension is the distinct set of its natural key over all inputs (a
distributed aggregation with map-side combine), numbered by
:func:`~starmart.operators.keys.with_dense_ids` so ids are dense, start at 1,
follow the natural key order and do not depend on partitioning or reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import leading_iso_date, valid_hour
from starmart.operators.keys import with_dense_ids
from starmart.schema import VEHICLES, VEHICLES_SCHEMA


def vehicle_dimension(spark: SparkSession) -> DataFrame:
    """The eleven vehicle types with their fixed ids and categories."""
    return spark.createDataFrame(list(VEHICLES), VEHICLES_SCHEMA)


def authority_dimension(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Authorities matched to the regions of the same source.

    Region codes are compared exactly; a NULL code or a region listed only in
    another source drops the authority. Nothing is deduplicated, so repeated or
    multi-source rows multiply.
    """
    a = authorities.alias("a")
    r = regions.alias("r")
    return a.join(
        r,
        (F.col("a.source") == F.col("r.source"))
        & (F.col("a.region_ons_code") == F.col("r.region_ons_code")),
        "inner",
    ).select(
        F.col("a.local_authority_ons_code").alias("ons_code"),
        F.col("a.local_authority_name").alias("authority_name"),
        F.col("r.region_name").alias("region_name"),
    )


def authorities_without_region(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Authority rows the authority dimension drops (each occurrence), and whether
    another source lists their region code."""
    a = authorities.alias("a")
    listed = regions.select("source", "region_ons_code").distinct().alias("s")
    unmatched = a.join(
        listed,
        (F.col("a.source") == F.col("s.source"))
        & (F.col("a.region_ons_code") == F.col("s.region_ons_code")),
        "left_anti",
    )
    # One row per region code with the sources listing it (at most a few).
    sources_of_code = regions.groupBy(F.col("region_ons_code").alias("code")).agg(
        F.collect_set("source").alias("sources")
    )
    u = unmatched.alias("u")
    return u.join(
        sources_of_code, F.col("u.region_ons_code") == F.col("code"), "left"
    ).select(
        F.col("u.local_authority_ons_code").alias("local_authority_ons_code"),
        F.col("u.local_authority_name").alias("local_authority_name"),
        F.col("u.region_ons_code").alias("region_ons_code"),
        F.col("u.source").alias("source"),
        F.coalesce(
            F.exists("sources", lambda s: s != F.col("u.source")), F.lit(False)
        ).alias("in_other_source"),
    )


def road_keys(counts: DataFrame) -> DataFrame:
    """Distinct (road_name, road_category, road_type) over all count rows."""
    return counts.select("road_name", "road_category", "road_type").distinct()


def road_dimension(counts: DataFrame) -> DataFrame:
    """Roads with dense ids in (name, category, type) order, NULLs first."""
    return with_dense_ids(
        road_keys(counts), ["road_name", "road_category", "road_type"], "road_id"
    )


def dated_rows(counts: DataFrame) -> DataFrame:
    """Count rows with a real leading ``yyyy-MM-dd`` date (column ``date``) and an
    hour 0-23."""
    return counts.withColumn("date", leading_iso_date("count_date")).where(
        F.col("date").isNotNull() & valid_hour("hour")
    )


def with_calendar(times: DataFrame) -> DataFrame:
    """(year, date, hour) rows with the calendar fields of the time dimension."""
    return times.select(
        "year",
        F.month("date").alias("month"),
        "date",
        "hour",
        F.quarter("date").alias("quarter"),
        F.date_format("date", "E").alias("week_day"),
    )


def time_keys(counts: DataFrame) -> DataFrame:
    """Distinct observed (year, date, hour) with calendar fields, no ids."""
    return with_calendar(dated_rows(counts).select("year", "date", "hour").distinct())


def time_dimension(counts: DataFrame) -> DataFrame:
    """The time dimension: observed (year, date, hour) with dense ids."""
    return with_dense_ids(time_keys(counts), ["year", "date", "hour"], "time_id")
