"""Analyses of the raw count rows (no warehouse tables needed).

Where a job says that identical repeated rows count once, the rows are made
distinct over all columns first (one shuffle of the rows, with filters on the
row's own columns pushed below it by Catalyst). A data team that runs many such
jobs writes the cleaned copy once (:func:`starmart.plans.quality.distinct_count_rows`)
and points the jobs at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.counts import motor_total
from starmart.functions.dates import leading_iso_date, valid_hour
from starmart.operators.distinct import one_of_each
from starmart.operators.ranking import rank_within, top_per_group
from starmart.operators.reshape import mean_of
from starmart.plans.dimensions import dated_rows
from starmart.schema import COUNT_COLUMNS, STANDARD_HOURS

CODE = "local_authority_ons_code"


def with_motor_total(df: DataFrame) -> DataFrame:
    return df.withColumn("motor_total", motor_total())


def typed_count_rows(counts: DataFrame) -> DataFrame:
    """Count rows with ``count_date`` read as a date (NULL unless it starts with a
    real ``yyyy-MM-dd`` date), the eleven counts taken by their file position
    17-27 and no row dropped or changed otherwise."""
    by_position = counts.columns[17:28]
    return counts.select(
        "source",
        "count_point_id",
        "direction_of_travel",
        "year",
        leading_iso_date("count_date").alias("count_date"),
        "hour",
        CODE,
        "road_name",
        "road_category",
        "road_type",
        *[F.col(src).cast("int").alias(name) for src, name in zip(by_position, COUNT_COLUMNS)],
    )


def unpivot_vehicle_counts(counts: DataFrame) -> DataFrame:
    """Eleven rows per count row: the count column's name and value (NULLs and
    zeros kept), with the row's identifying columns."""
    ids = [
        "count_point_id",
        "direction_of_travel",
        "count_date",
        "hour",
        CODE,
        "source",
    ]
    return counts.unpivot(ids, list(COUNT_COLUMNS), "vehicle_type", "vehicle_count").select(
        *ids, "vehicle_type", F.col("vehicle_count").cast("int")
    )


def hourly_profile_by_road_category(counts: DataFrame) -> DataFrame:
    """Mean car count per road category and hour of day over distinct dated rows."""
    rows = one_of_each(dated_rows(counts), "count_point_id", counts.columns)
    return (
        rows.groupBy("road_category", "hour")
        .agg(
            mean_of("cars_and_taxis").alias("mean_cars"),
            F.count("cars_and_taxis").alias("rows"),
        )
        .where(F.col("rows") > 0)
    )


def _distinct_dated_motor(counts: DataFrame) -> DataFrame:
    rows = with_motor_total(dated_rows(counts))
    return one_of_each(rows, "count_point_id", counts.columns).withColumn("date_year", F.year("date"))


def mean_hourly_flow_per_point_year(counts: DataFrame) -> DataFrame:
    """Mean motor vehicles per counted hour for each count point and year.

    Two aggregations, both with map-side combine: first per point and counted
    hour (summing directions), then per point and year.
    """
    per_hour = (
        _distinct_dated_motor(counts)
        .groupBy("count_point_id", "date_year", "date", "hour")
        .agg(F.sum("motor_total").alias("motor"))
    )
    return (
        per_hour.groupBy("count_point_id", F.col("date_year").alias("year"))
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("motor").alias("__motor"))
        .select(
            "count_point_id",
            "year",
            "hours",
            (F.col("__motor").cast("double") / F.col("hours")).alias("mean_hourly_flow"),
        )
    )


def traffic_index_by_road_category(counts: DataFrame, base_year: int = 2000) -> DataFrame:
    """Mean motor total per row by road category and year, indexed to the base year."""
    means = (
        _distinct_dated_motor(counts)
        .where(F.col("motor_total").isNotNull())
        .groupBy("road_category", F.col("date_year").alias("year"))
        .agg(mean_of("motor_total").alias("mean_motor"))
    )
    base = means.where(F.col("year") == base_year).select(
        F.col("road_category").alias("__cat"), F.col("mean_motor").alias("__base")
    )
    return means.join(
        base, means["road_category"].eqNullSafe(base["__cat"]), "left"
    ).select(
        "road_category",
        "year",
        "mean_motor",
        F.when(F.col("__base") != 0, F.lit(100.0) * F.col("mean_motor") / F.col("__base")).alias(
            "index"
        ),
    )


def _authority_year_motor(counts: DataFrame) -> DataFrame:
    return (
        _distinct_dated_motor(counts)
        .where(F.col(CODE).isNotNull() & F.col("motor_total").isNotNull())
        .groupBy(CODE, F.col("date_year").alias("year"))
    )


def year_over_year_change_by_authority(counts: DataFrame) -> DataFrame:
    """Mean motor total per row for each authority and year, with the change in
    percent from the authority's previous counted year."""
    means = _authority_year_motor(counts).agg(mean_of("motor_total").alias("mean_motor"))
    w = Window.partitionBy(CODE).orderBy("year")
    prev_mean = F.lag("mean_motor").over(w)
    return means.select(
        CODE,
        "year",
        "mean_motor",
        F.lag("year").over(w).alias("previous_year"),
        F.when(
            prev_mean != 0,
            F.lit(100.0) * (F.col("mean_motor") - prev_mean) / prev_mean,
        ).alias("change_pct"),
    )


def authority_rank_per_year(counts: DataFrame) -> DataFrame:
    """Authorities ranked by counted motor vehicles within each year (ties share
    a rank)."""
    sums = _authority_year_motor(counts).agg(
        F.sum("motor_total").cast("bigint").alias("motor_vehicles")
    )
    return rank_within(sums, ["year"], "motor_vehicles").select(
        CODE, "year", "motor_vehicles", "rank"
    )


def direction_balance_per_point(counts: DataFrame) -> DataFrame:
    """Motor traffic per direction of two-way count points and each direction's
    share of the point's traffic."""
    two_way = counts.where(valid_hour("hour") & (F.col("direction_of_travel") != "C"))
    rows = one_of_each(with_motor_total(two_way), "count_point_id", counts.columns)
    per_dir = rows.where(F.col("motor_total").isNotNull()).groupBy(
        "count_point_id", "direction_of_travel"
    ).agg(
        F.sum("motor_total").cast("bigint").alias("motor_vehicles")
    )
    w = Window.partitionBy("count_point_id")
    point_total = F.sum("motor_vehicles").over(w)
    return (
        per_dir.withColumn("__dirs", F.count(F.lit(1)).over(w))
        .withColumn("__total", point_total)
        .where(F.col("__dirs") >= 2)
        .select(
            "count_point_id",
            "direction_of_travel",
            "motor_vehicles",
            F.when(F.col("__total") != 0, F.col("motor_vehicles") / F.col("__total")).alias(
                "share"
            ),
        )
    )


def peak_hour_per_count_point(counts: DataFrame) -> DataFrame:
    """Per count point, the hour(s) of day with the highest mean motor total."""
    means = (
        with_motor_total(counts.where(valid_hour("hour")))
        .groupBy("count_point_id", "hour")
        .agg(mean_of("motor_total").alias("mean_motor_vehicles"))
    )
    return top_per_group(means, ["count_point_id"], "mean_motor_vehicles").select(
        "count_point_id", "hour", "mean_motor_vehicles"
    )


def count_day_completeness(counts: DataFrame) -> DataFrame:
    """Count days (point, direction, date) missing some of the standard hours."""
    standard = F.array(*[F.lit(h) for h in STANDARD_HOURS])
    lo, hi = STANDARD_HOURS[0], STANDARD_HOURS[-1]
    rows = counts.withColumn("date", leading_iso_date("count_date")).where(
        F.col("date").isNotNull()
    )
    present = F.collect_set(F.when(F.col("hour").between(lo, hi), F.col("hour")))
    return (
        rows.groupBy("count_point_id", "direction_of_travel", "date")
        .agg(present.alias("__present"))
        .select(
            "count_point_id",
            "direction_of_travel",
            "date",
            F.size("__present").cast("int").alias("hours_present"),
            F.array_except(standard, F.col("__present")).alias("missing_hours"),
        )
        .where(F.col("hours_present") < len(STANDARD_HOURS))
    )


def count_point_registry(counts: DataFrame) -> DataFrame:
    """One row per count point: its usual road, category, authority and source
    (most frequent non-NULL value, ties to the smallest) and the span of its
    count dates."""
    rows = one_of_each(counts, "count_point_id").withColumn("date", leading_iso_date("count_date"))
    return rows.groupBy("count_point_id").agg(
        F.mode("road_name", deterministic=True).alias("road_name"),
        F.mode("road_category", deterministic=True).alias("road_category"),
        F.mode(CODE, deterministic=True).alias(CODE),
        F.mode("source", deterministic=True).alias("source"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("count_days"),
    )


def exact_vehicle_km(motor: Column, length_km: Column) -> Column:
    """Motor total times link length as an exact decimal, so sums do not depend on
    the order rows are added in."""
    # decimal(12,0) * decimal(20,10) is decimal(33,10): no rounding of the product.
    return motor.cast("decimal(12,0)") * length_km.cast("decimal(20,10)")


def vehicle_km_by_region_year(counts: DataFrame, authorities_dim: DataFrame) -> DataFrame:
    """Counted vehicle kilometres (motor total times link length) per region and
    year of the count date."""
    rows = _distinct_dated_motor(counts)
    length = F.col("link_length_km")
    usable = F.col("motor_total").isNotNull() & length.isNotNull() & ~F.isnan(length)
    contribution = F.when(usable, exact_vehicle_km(F.col("motor_total"), length))
    per_code = rows.groupBy(CODE, "date_year").agg(
        F.sum(contribution).alias("__km"), F.count(contribution).alias("__used")
    )
    regions = authorities_dim.select(F.col("ons_code").alias("__code"), "region_name").distinct()
    placed = per_code.join(regions, per_code[CODE] == regions["__code"], "left")
    return placed.groupBy("region_name", F.col("date_year").alias("year")).agg(
        F.sum("__km").cast("double").alias("vehicle_km"),
        F.sum("__used").cast("bigint").alias("rows_used"),
    )



def count_day_deviation(counts: DataFrame) -> DataFrame:
    """Every count day of a point against the point's usual traffic.

    The usual flow of a point, direction and hour is the exact median of its motor totals
    over all dates. A day is compared with the usual flow of the hours it has, so missing
    hours don't look like low traffic. ``other_days`` tells how many more days the point
    has. Identical repeated rows count once; rows without a motor total are left out.
    """
    slot = ["count_point_id", "direction_of_travel", "hour"]
    rows = (
        _distinct_dated_motor(counts)
        .where(F.col("motor_total").isNotNull())
        .select(*slot, "date", "motor_total")
    )
    # A slot has a row for each date, and all rows of a point are in one task already.
    days = (
        rows.withColumn("usual", F.median("motor_total").over(Window.partitionBy(*slot)))
        .groupBy("count_point_id", "date")
        .agg(F.sum("motor_total").alias("motor_vehicles"), F.sum("usual").alias("usual_vehicles"))
    )
    return days.select(
        "count_point_id",
        "date",
        "motor_vehicles",
        "usual_vehicles",
        F.try_divide(F.col("motor_vehicles").cast("double"), "usual_vehicles").alias("ratio"),
        (F.count(F.lit(1)).over(Window.partitionBy("count_point_id")) - 1).alias("other_days"),
    )
