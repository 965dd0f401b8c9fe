"""Weather from the nearest other authority, for count hours without a report of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import epoch_seconds, start_of_hour
from starmart.operators.distinct import tasks_for
from starmart.schema import WEATHER_TOLERANCE_SECONDS

CODE = "local_authority_ons_code"


def authority_positions(counts: DataFrame) -> DataFrame:
    """Per authority code, the mean grid position (``x``, ``y``) of its count points."""
    points = counts.where(F.col(CODE).isNotNull()).select(
        CODE, "count_point_id", "easting", "northing"
    )
    return (
        points.distinct()
        .groupBy(CODE)
        .agg(F.avg("easting").alias("x"), F.avg("northing").alias("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def reports_around_hours(measurements: DataFrame, positions: DataFrame) -> DataFrame:
    """Per hour (``count_time``), one report of each authority that has any less than five
    hours away: the nearest in time, the earlier of two equally near.

    The array ``reports`` holds at most one entry per authority. A task sorts all copies of
    its measurements, one per hour around them, so it gets a bounded number of these. The
    measurements of an authority's day stay together, as most copies go where they meet.
    """
    reach = WEATHER_TOLERANCE_SECONDS // 3600
    start = start_of_hour("time")
    hours = F.array(*[F.timestamp_add("HOUR", F.lit(n), start) for n in range(-reach, reach + 1)])
    gap = F.abs(epoch_seconds("count_time") - epoch_seconds("time"))
    spread = measurements.repartition(tasks_for(measurements), CODE, F.to_date("time"))
    return (
        spread.select(CODE, "time", "description", F.explode(hours).alias("count_time"))
        .withColumn("gap", gap)
        .where(F.col("gap") < WEATHER_TOLERANCE_SECONDS)
        .groupBy("count_time", CODE)
        .agg(F.min(F.struct("gap", "time", "description")).alias("report"))
        .join(positions, CODE)
        .groupBy("count_time")
        .agg(F.collect_list(F.struct(F.col(CODE).alias("code"), "x", "y", "report")).alias("reports"))
    )


def fill_from_neighbours(
    unmatched: DataFrame, measurements: DataFrame, counts: DataFrame
) -> DataFrame:
    """Each (authority code, count_time) of ``unmatched`` with the report of the nearest
    other authority that has one less than five hours away, NULL when there is none.

    Equally near authorities are taken in the order of their codes.
    """
    positions = authority_positions(counts)
    around = reports_around_hours(measurements, positions)
    rows = unmatched.select(CODE, "count_time").join(positions, CODE, "left")

    def candidate(r):
        dx, dy = r["x"] - F.col("own.x"), r["y"] - F.col("own.y")
        return F.struct(
            F.sqrt(dx * dx + dy * dy).alias("distance_m"), r["code"].alias("code"),
            r["report"].alias("report"),
        )

    others = F.filter("reports", lambda r: r["code"] != F.col(CODE))
    nearest = F.when(F.col("own.x").isNotNull(), F.array_min(F.transform(others, candidate)))
    return (
        rows.select(CODE, "count_time", F.struct("x", "y").alias("own"))
        .join(around, "count_time", "left")
        .select(CODE, "count_time", nearest.alias("n"))
        .select(
            CODE,
            "count_time",
            F.col("n.code").alias("neighbour_code"),
            F.col("n.distance_m").alias("distance_m"),
            F.col("n.report.time").alias("weather_time"),
            F.col("n.report.gap").alias("gap_seconds"),
            F.col("n.report.description").alias("description"),
        )
    )
