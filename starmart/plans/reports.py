"""Reports over the traffic facts.

Every report here takes *enriched rows*: fact source rows joined to their road,
time and (optionally) weather attributes, one row per count row and matching
dimension rows, before the eleven-fold unpivot (see
:func:`starmart.plans.facts.enriched_rows`). Each such row stands for eleven
facts, one per vehicle type, so a report sums the count columns it needs per
group on the wide rows and only unpivots the small aggregate. The result equals
aggregating the facts row by row, with eleven times less data hashed and no
eleven-fold rows shuffled.

Over a written warehouse the notebook reports run as SQL on its tables (see
:mod:`starmart.plans.warehouse_reports`), with the same results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import top_per_group
from starmart.operators.reshape import mean_of
from starmart.plans.dimensions import road_keys, time_keys
from starmart.plans.facts import (
    CODE,
    count_hours,
    enriched_rows,
    mean_per_fact,
    nearest_weather,
    per_type_totals,
)
from starmart.plans.weather import chosen_descriptions
from starmart.session import written
from starmart.schema import (
    CATEGORIES,
    COUNT_COLUMNS,
    FINE_CALM,
    FINE_DESCRIPTIONS,
    RAIN_DESCRIPTIONS,
    VEHICLES,
    WEEKDAYS_BY_NAME,
)


def report_rows(counts: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Enriched fact rows built straight from the inputs, with natural attributes.

    Carries road_name, road_category, road_type, year, month, quarter, week_day,
    date, hour, source, the authority code and, when ``log`` is given, the
    ``description`` of the nearest weather report (NULL when none). Surrogate
    ids are not needed by any report, so none are computed here.
    """
    lookup = None
    if log is not None:
        chosen = chosen_descriptions(log)
        lookup = nearest_weather(count_hours(counts), chosen, columns=("description",)).select(
            CODE, "count_time", "description"
        )
    # Far fewer rows than counts: once their size is known, the counts need not move.
    roads, times = written(road_keys(counts), "roads"), written(time_keys(counts), "times")
    return enriched_rows(counts, roads, times, lookup)


def _types(category: str | None = None, vtype: str | None = None) -> list[str]:
    return [
        v[1]
        for v in VEHICLES
        if (category is None or v[2] == category) and (vtype is None or v[1] == vtype)
    ]


def summed_counts(columns: list[str]) -> tuple[Column, Column]:
    """Aggregates over wide rows: (sum of the non-NULL counts of ``columns``,
    number of those non-NULL counts). The sum is NULL when there is none."""
    counted = reduce(lambda a, b: a + b, [F.count(F.col(c)) for c in columns])
    total = reduce(
        lambda a, b: a + b,
        [F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)) for c in columns],
    )
    return F.when(counted > 0, total), counted


def _mean(columns: list[str]) -> Column:
    total, counted = summed_counts(columns)
    return F.try_divide(total.cast("double"), counted.cast("double"))


# -- the three notebook reports ----------------------------------------------


def category_by_weekday(rows: DataFrame) -> DataFrame:
    """Mean count per fact for each vehicle category (rows) and weekday (columns
    Fri ... Wed, always all seven, NULL where a weekday has no facts)."""
    t = per_type_totals(rows, ["week_day"])
    return (
        t.groupBy("category")
        .pivot("week_day", list(WEEKDAYS_BY_NAME))
        .agg(mean_per_fact())
        .select("category", *[F.col(d).cast("double").alias(d) for d in WEEKDAYS_BY_NAME])
    )


def motorcycles_by_weather(rows: DataFrame) -> DataFrame:
    """Mean motorcycle count per fact for each weather description, highest first.

    Facts without weather are left out."""
    return (
        rows.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(mean_of("two_wheeled_motor_vehicles").alias("motorcycle_count"))
        .orderBy(F.col("motorcycle_count").desc_nulls_last(), F.col("description"))
    )


def busiest_road_per_year(rows: DataFrame) -> DataFrame:
    """Per year, the road name(s) with the highest mean count per fact (all
    vehicle types together), ties kept, ordered by year."""
    means = rows.groupBy("year", "road_name").agg(_mean(list(COUNT_COLUMNS)).alias("vehicles"))
    return (
        top_per_group(means.where(F.col("road_name").isNotNull()), ["year"], "vehicles")
        .select("year", "road_name", "vehicles")
        .orderBy("year", "road_name")
    )


# -- further fact reports ----------------------------------------------------


def busiest_road_per_authority(rows: DataFrame) -> DataFrame:
    """Per authority code, the road name(s) with the highest mean count per fact
    over all years, ties kept."""
    means = rows.groupBy(F.col(CODE).alias("authority_ons_code"), "road_name").agg(
        _mean(list(COUNT_COLUMNS)).alias("mean_count")
    )
    return top_per_group(
        means.where(F.col("road_name").isNotNull()), ["authority_ons_code"], "mean_count"
    ).select("authority_ons_code", "road_name", "mean_count")


def peak_hour_by_weekday(rows: DataFrame) -> DataFrame:
    """Per weekday, the hour(s) with the highest mean car count per fact."""
    means = rows.groupBy("week_day", "hour").agg(mean_of("cars_and_taxis").alias("mean_cars"))
    return top_per_group(means, ["week_day"], "mean_cars").select("week_day", "hour", "mean_cars")


def monthly_traffic_trend(rows: DataFrame) -> DataFrame:
    """Mean count per fact and number of facts by year, month and category."""
    t = per_type_totals(rows, ["year", "month"])
    return t.groupBy("year", "month", "category").agg(
        mean_per_fact().alias("mean_count"), F.sum("facts").cast("bigint").alias("facts")
    )


def quarterly_profile_by_category(rows: DataFrame) -> DataFrame:
    """Cross-tab of mean count per fact: categories by quarter (q1-q4)."""
    t = per_type_totals(rows, ["quarter"])
    return (
        t.groupBy("category")
        .pivot("quarter", [1, 2, 3, 4])
        .agg(mean_per_fact())
        .select("category", *[F.col(str(q)).cast("double").alias(f"q{q}") for q in (1, 2, 3, 4)])
    )


def _ratio(a: str | Column, b: str | Column) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.when(b != 0, a / b)


def rain_vs_fine_by_category(rows: DataFrame) -> DataFrame:
    """Per category, mean count per fact in rain and in fine weather, and their ratio."""
    group = F.when(F.col("description").isin(*RAIN_DESCRIPTIONS), F.lit("rain")).when(
        F.col("description").isin(*FINE_DESCRIPTIONS), F.lit("fine")
    )
    t = per_type_totals(
        rows.where(F.col("description").isNotNull()).withColumn("__g", group), ["__g"]
    )
    out = (
        t.groupBy("category")
        .pivot("__g", ["rain", "fine"])
        .agg(mean_per_fact())
        .select(
            "category",
            F.col("rain").cast("double").alias("mean_rain"),
            F.col("fine").cast("double").alias("mean_fine"),
        )
    )
    return out.withColumn("ratio", _ratio("mean_rain", "mean_fine"))


def weekday_weekend_ratio_by_category(rows: DataFrame) -> DataFrame:
    """Per category, mean count per fact on weekdays and at weekends, and the
    weekend/weekday ratio."""
    group = F.when(F.col("week_day").isin("Sat", "Sun"), F.lit("weekend")).otherwise(
        F.lit("weekday")
    )
    t = per_type_totals(rows.withColumn("__g", group), ["__g"])
    out = (
        t.groupBy("category")
        .pivot("__g", ["weekday", "weekend"])
        .agg(mean_per_fact())
        .select(
            "category",
            F.col("weekday").cast("double").alias("mean_weekday"),
            F.col("weekend").cast("double").alias("mean_weekend"),
        )
    )
    return out.withColumn("ratio", _ratio("mean_weekend", "mean_weekday"))


def weather_effect_on_cycling(rows: DataFrame) -> DataFrame:
    """Mean pedal-cycle count per weather description, relative to calm fine weather."""
    means = (
        rows.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(mean_of("pedal_cycles").alias("mean_cycles"))
    )
    base = means.where(F.col("description") == FINE_CALM).select(
        F.col("mean_cycles").alias("__fine")
    )
    return _ratio_to_reference(means, base)


def _ratio_to_reference(means: DataFrame, base: DataFrame) -> DataFrame:
    # ``base`` holds at most one row (the mean of a single description); it is
    # read as a scalar subquery, NULL when there is no such row.
    fine = base.scalar()
    return means.select(
        "description",
        "mean_cycles",
        _ratio("mean_cycles", fine).alias("ratio_to_fine"),
    )


def weather_match_rate(rows: DataFrame) -> DataFrame:
    """Per source and year: facts, facts with weather and their share."""
    n = len(COUNT_COLUMNS)
    return (
        rows.groupBy("source", "year")
        .agg(
            (F.count(F.lit(1)) * n).alias("facts"),
            (F.count(F.col("description")) * n).alias("with_weather"),
        )
        .withColumn("rate", F.col("with_weather") / F.col("facts"))
    )


def top_roads_by_hgv_per_year(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the road names with the most heavy goods vehicles (rank <= k,
    ties at the cut kept)."""
    total, _ = summed_counts(_types(category="hgvs"))
    sums = rows.groupBy("year", "road_name").agg(total.alias("hgv_vehicles"))
    ranked = top_per_group(
        sums.where(F.col("road_name").isNotNull()), ["year"], "hgv_vehicles", k, "rank"
    )
    return ranked.select(
        "year", "road_name", F.col("hgv_vehicles").cast("bigint"), F.col("rank").cast("int")
    )


# -- reports that place facts in regions ---------------------------------------


def regions_of_codes(authorities_dim: DataFrame) -> DataFrame:
    """Distinct (ons_code, region_name) pairs of the authority dimension."""
    return authorities_dim.select(
        F.col("ons_code").alias("__code"), F.col("region_name")
    ).distinct()


def _with_regions(df: DataFrame, code_col: str, authorities_dim: DataFrame) -> DataFrame:
    """Each row once per distinct region of its code, or once with a NULL region."""
    regions = regions_of_codes(authorities_dim)
    return df.join(regions, df[code_col] == regions["__code"], "left").drop("__code")


def traffic_by_region_and_year(rows: DataFrame, authorities_dim: DataFrame) -> DataFrame:
    """Total counted vehicles and facts per region and year."""
    total, _ = summed_counts(list(COUNT_COLUMNS))
    per_code = rows.groupBy(CODE, "year").agg(
        total.alias("vehicles"), (F.count(F.lit(1)) * len(COUNT_COLUMNS)).alias("facts")
    )
    placed = _with_regions(per_code, CODE, authorities_dim)
    return placed.groupBy("region_name", "year").agg(
        F.sum("vehicles").cast("bigint").alias("vehicles"),
        F.sum("facts").cast("bigint").alias("facts"),
    )


def vehicle_mix_by_region(rows: DataFrame, authorities_dim: DataFrame) -> DataFrame:
    """Per region and vehicle category: counted vehicles and their share of the
    region's vehicles."""
    t = per_type_totals(rows, [CODE])
    placed = _with_regions(t, CODE, authorities_dim)
    per_cat = placed.groupBy("region_name", "category").agg(
        F.sum("total").cast("bigint").alias("vehicles")
    )
    # Each region's total over its categories, as a window over the small
    # per-category table: no self-join needed.
    region_total = F.sum("vehicles").over(Window.partitionBy("region_name"))
    return per_cat.select(
        "region_name",
        "category",
        "vehicles",
        F.when(region_total != 0, F.col("vehicles") / region_total).cast("double").alias("share"),
    )


# -- reports over the raw count rows -------------------------------------------


def mean_by_road_and_vehicle_category(counts: DataFrame) -> DataFrame:
    """Cross-tab of mean count per unpivoted count row: road categories by
    vehicle category. Every count row counts, repeats included."""
    t = per_type_totals(counts, ["road_category"])
    return (
        t.groupBy("road_category")
        .pivot("category", list(CATEGORIES))
        .agg(mean_per_fact())
        .select("road_category", *[F.col(c).cast("double").alias(c) for c in CATEGORIES])
    )


def traffic_cube(rows: DataFrame) -> DataFrame:
    """Facts, vehicles and mean count over every combination of year, road category,
    vehicle category and weather description, down to the grand total.

    A dimension that is summed over is NULL. ``by_weather`` tells facts without weather
    (true) from totals over all weather (false). The count rows are summed per finest
    combination first; only these sums are repeated for the sixteen groupings.
    """
    return cube_of(per_type_totals(rows, ["year", "road_category", "description"]))


def cube_of(finest: DataFrame) -> DataFrame:
    """The cube over sums (``facts``, ``total``, ``counted``) per finest combination."""
    return (
        finest.cube("year", "road_category", "category", "description")
        .agg(
            (F.grouping("description") == 0).alias("by_weather"),
            F.sum("facts").alias("facts"),
            F.sum("total").alias("vehicles"),
            mean_per_fact().alias("mean_vehicles"),
        )
    )
