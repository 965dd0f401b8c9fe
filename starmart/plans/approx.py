"""Approximate summaries with mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) built per
(authority, year) close to the data, so the region lookup joins the small
sketch table rather than the rows, and sketches of a region are merged with
``hll_union_agg``. Quantiles use Spark's ``percentile_approx`` (a mergeable
quantile summary with partial aggregation). Heavy hitters are an exact grouped
sum with map-side combine: the number of road names is small, so the exact
answer costs no more than a sketch would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.counts import motor_total
from starmart.functions.dates import leading_iso_date, valid_hour
from starmart.plans.weather import parse_weather_log, timed_reports

CODE = "local_authority_ons_code"

# Relative rank error of the quantile summaries (1 / accuracy).
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketch size: 2^12 registers, about 1.6% relative standard error.
HLL_LG_K = 12


def distinct_points_per_region_year(counts: DataFrame, authorities_dim: DataFrame) -> DataFrame:
    """Estimated distinct count points per region and year of the count date."""
    rows = counts.withColumn("__date", leading_iso_date("count_date")).where(
        F.col("__date").isNotNull()
    )
    sketches = rows.groupBy(CODE, F.year("__date").alias("year")).agg(
        F.hll_sketch_agg("count_point_id", HLL_LG_K).alias("__sketch")
    )
    regions = authorities_dim.select(F.col("ons_code").alias("__code"), "region_name").distinct()
    placed = sketches.join(regions, sketches[CODE] == regions["__code"], "left")
    return placed.groupBy("region_name", "year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("__sketch", True)).cast("double").alias("points")
    )


def car_count_quantiles(counts: DataFrame) -> DataFrame:
    """Per road category: number of car counts and approximate p50, p90, p99."""
    rows = counts.where(valid_hour("hour") & F.col("cars_and_taxis").isNotNull())
    q = F.percentile_approx("cars_and_taxis", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy("road_category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "road_category",
            "n",
            F.col("__q")[0].cast("int").alias("p50"),
            F.col("__q")[1].cast("int").alias("p90"),
            F.col("__q")[2].cast("int").alias("p99"),
        )
    )


def weather_delay_quantiles(log: DataFrame) -> DataFrame:
    """Per report year: number of dated lines and approximate p50 and p99 of
    their arrival delay in seconds."""
    t = timed_reports(parse_weather_log(log))
    q = F.percentile_approx("delay_seconds", [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        t.groupBy(F.year("report_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
        .select(
            "year",
            "lines",
            F.col("__q")[0].cast("bigint").alias("p50"),
            F.col("__q")[1].cast("bigint").alias("p99"),
        )
    )


def heavy_hitter_roads(counts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Road names carrying at least ``min_share`` of all counted motor vehicles."""
    rows = counts.where(valid_hour("hour") & F.col("road_name").isNotNull()).withColumn(
        "__motor", motor_total()
    )
    per_road = rows.groupBy("road_name").agg(F.sum("__motor").alias("__road"))
    # The grand total, a scalar subquery computed once from the per-road sums.
    total = per_road.agg(F.sum("__road")).scalar()
    return per_road.select("road_name", (F.col("__road") / total).alias("share")).where(
        F.col("share") >= min_share
    )
