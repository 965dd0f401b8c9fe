"""The fact load: count rows enriched with road, time and weather, then unpivoted.

Plan of the load, in the order Spark runs it:

1. Count rows with an authority code, a real date and an hour 0-23 are the
   fact sources. Their distinct (authority, hour) pairs - far fewer than the rows
   - get the nearest staged weather report of the same authority less than five
   hours away, with :func:`~starmart.operators.asof.nearest_within_bucketed`:
   both sides hold one row per authority and hour, so a bucket of five days of one
   authority holds at most 120 count hours and 130 reports.
2. The rows are joined to that lookup on (authority, hour), to the roads on
   (name, category) and to the time rows on (date, hour). These dimensions are
   small distinct sets and are broadcast.
3. Only then is each row turned into eleven facts, one per vehicle type, so the
   joins move one row per count instead of eleven.

Reports do not need the eleven-fold rows at all: :func:`per_type_totals` sums
each count column per report group on the wide rows (with map-side partial
aggregation) and unpivots the small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import count_hour_time
from starmart.operators.asof import nearest_within_bucketed
from starmart.plans.dimensions import dated_rows
from starmart.schema import COUNT_COLUMNS, VEHICLES, WEATHER_TOLERANCE_SECONDS

CODE = "local_authority_ons_code"


def fact_source_rows(counts: DataFrame) -> DataFrame:
    """Count rows that give facts, with ``date`` and ``count_time`` added."""
    return (
        dated_rows(counts)
        .where(F.col(CODE).isNotNull())
        .withColumn("count_time", count_hour_time("date", "hour"))
    )


def count_hours(counts: DataFrame) -> DataFrame:
    """Distinct (authority code, count hour) pairs of the fact source rows."""
    return fact_source_rows(counts).select(CODE, "count_time").distinct()


def nearest_weather(
    pairs: DataFrame, measurements: DataFrame, columns: tuple[str, ...] = ("weather_id",)
) -> DataFrame:
    """Each (code, count_time) pair with the nearest measurement of its code.

    Only measurements less than five hours away count; equal gaps go to the
    earlier one. Adds ``weather_time``, ``gap_seconds`` and ``columns`` of the
    measurement (NULL when none qualifies).
    """
    right = measurements.select(CODE, F.col("time").alias("weather_time"), *columns)
    out = nearest_within_bucketed(
        pairs,
        right,
        by=[CODE],
        left_time="count_time",
        right_time="weather_time",
        tolerance_seconds=WEATHER_TOLERANCE_SECONDS,
        right_columns=[*columns, "weather_time"],
    )
    return out


def enriched_rows(
    counts: DataFrame,
    roads: DataFrame,
    times: DataFrame,
    weather_lookup: DataFrame | None = None,
) -> DataFrame:
    """Fact source rows joined to their roads, time rows and weather.

    ``roads`` carries (road_name, road_category, road_type[, road_id]) and
    ``times`` (year, date, hour, ...[, time_id]). A row joins every road with
    its name and category (type ignored, NULL matches nothing) and every time
    row with its date and hour (year ignored), so conflicting dimension rows
    repeat it. ``road_type`` and ``year`` come from the dimensions.
    ``weather_lookup`` is keyed on (code, count_time); rows without a match keep
    NULL weather.

    Roads and hours are sent to every task, so the count rows don't move to meet them. Both
    stay small however much is counted: a country has some 10,000 roads and a year 8,784 hours.
    """
    rows = fact_source_rows(counts).drop("road_type", "year")
    if weather_lookup is not None:
        rows = rows.join(weather_lookup, [CODE, "count_time"], "left")
    known_roads = roads.where(
        F.col("road_name").isNotNull() & F.col("road_category").isNotNull()
    )
    return rows.join(F.broadcast(known_roads), ["road_name", "road_category"], "inner").join(
        F.broadcast(times), ["date", "hour"], "inner"
    )


def _vehicle_map(index: int):
    return F.create_map(*[x for v in VEHICLES for x in (F.lit(v[1]), F.lit(v[index]))])


def unpivot_facts(wide: DataFrame, keep: list[str]) -> DataFrame:
    """Eleven rows per wide row: ``keep`` columns plus vehicle_id, vehicle_type,
    category and vehicle_count (NULL and zero counts kept)."""
    long = wide.unpivot(keep, list(COUNT_COLUMNS), "vehicle_type", "vehicle_count")
    return long.select(
        *keep,
        _vehicle_map(0)[F.col("vehicle_type")].cast("int").alias("vehicle_id"),
        "vehicle_type",
        _vehicle_map(2)[F.col("vehicle_type")].alias("category"),
        F.col("vehicle_count").cast("int").alias("vehicle_count"),
    )


def per_type_totals(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys`` and vehicle type: ``total`` (sum of counts), ``counted``
    (non-NULL counts) and ``facts`` (rows, each wide row being one fact per type).

    Aggregates the wide rows first and unpivots the small result, which equals
    aggregating the unpivoted facts.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in COUNT_COLUMNS:
        aggs.append(F.sum(F.col(c).cast("bigint")).alias(f"__s_{c}"))
        aggs.append(F.count(F.col(c)).alias(f"__n_{c}"))
    grouped = wide.groupBy(*keys).agg(*aggs)
    per_type = F.array(
        *[
            F.struct(
                F.lit(vid).alias("vehicle_id"),
                F.lit(vtype).alias("vehicle_type"),
                F.lit(cat).alias("category"),
                F.col(f"__s_{vtype}").alias("total"),
                F.col(f"__n_{vtype}").alias("counted"),
            )
            for vid, vtype, cat in VEHICLES
        ]
    )
    return grouped.select(*keys, F.col("__rows").alias("facts"), F.inline(per_type)).select(
        *keys, "vehicle_id", "vehicle_type", "category", "total", "counted", "facts"
    )


def mean_per_fact(total: str = "total", counted: str = "counted"):
    """Mean count per fact from summed totals and non-NULL counts."""
    return F.try_divide(F.sum(total).cast("double"), F.sum(counted).cast("double"))
