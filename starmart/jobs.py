"""Runnable jobs: each takes a Spark session and the input folder.

The input folder holds the four input tables (``traffic_counts``,
``weather_log``, ``local_authorities``, ``ons_regions``) as Parquet; the event
jobs read ``events``. Every job returns a DataFrame. Jobs that write tables
write them into a fresh folder under the session's shared checkpoint folder
(see :mod:`starmart.session`) and return what they wrote, read back.

Run one from the command line with ``python -m starmart <job> <input_folder>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import (
    build, counts, cube, delivery, dependencies, neighbours, points, quality, reports,
    warehouse_reports, weather,
)
from starmart.plans import approx as approx_plans
from starmart.plans import modelling
from starmart.plans import events as event_plans
from starmart.plans.dimensions import authorities_without_region as _authorities_without_region
from starmart.plans.dimensions import authority_dimension
from starmart.plans.facts import count_hours, nearest_weather
from starmart.schema import COUNT_COLUMNS, WEATHER_TOLERANCE_SECONDS
from starmart.session import new_run_folder, written
from starmart.sources.inputs import Inputs
from starmart.sources.warehouse import Warehouse
from starmart.streaming import counts as sc
from starmart.streaming import weather as sw
from starmart.streaming.compaction import compact_results


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)


def _rows(spark: SparkSession, folder: str, weather_too: bool = False) -> DataFrame:
    i = _inputs(spark, folder)
    return reports.report_rows(i.traffic_counts, i.weather_log if weather_too else None)


def _authorities(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return authority_dimension(i.local_authorities, i.ons_regions)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, label))


def _measurements(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_measurements(_inputs(spark, folder).weather_log)


# -- the three notebook reports -----------------------------------------------


def category_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vehicle count per category and weekday, as a cross-tab."""
    return reports.category_by_weekday(_rows(spark, folder))


def motorcycles_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean motorcycle count per weather description, highest first."""
    return reports.motorcycles_by_weather(_rows(spark, folder, weather_too=True))


def busiest_road_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The road name with the highest mean count per fact in each year."""
    return reports.busiest_road_per_year(_rows(spark, folder))


# -- further fact reports ------------------------------------------------------


def busiest_road_per_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Per authority code, the road name(s) with the highest mean count per fact over all
    years, ties kept."""
    return reports.busiest_road_per_authority(_rows(spark, folder))


def peak_hour_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekday, the hour(s) with the highest mean car count per fact, ties kept."""
    return reports.peak_hour_by_weekday(_rows(spark, folder))


def monthly_traffic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean count per fact and number of facts by year, month and vehicle category."""
    return reports.monthly_traffic_trend(_rows(spark, folder))


def quarterly_profile_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tab of mean count per fact: vehicle categories by quarter (q1-q4)."""
    return reports.quarterly_profile_by_category(_rows(spark, folder))


def rain_vs_fine_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle category, mean count per fact in rain and in fine weather, and their
    ratio."""
    return reports.rain_vs_fine_by_category(_rows(spark, folder, weather_too=True))


def weekday_weekend_ratio_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle category, mean count per fact on weekdays and at weekends, and their
    ratio."""
    return reports.weekday_weekend_ratio_by_category(_rows(spark, folder))


def weather_effect_on_cycling(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pedal-cycle count per weather description, relative to fine weather without
    high winds."""
    return reports.weather_effect_on_cycling(_rows(spark, folder, weather_too=True))


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Subtotals of the facts over year, road category, vehicle category and weather."""
    return reports.traffic_cube(_rows(spark, folder, weather_too=True))


def weather_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and year, the share of facts that received a weather report."""
    return reports.weather_match_rate(_rows(spark, folder, weather_too=True))


def top_roads_by_hgv_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the ten road names with the most heavy goods vehicles (ties at the cut
    kept)."""
    return reports.top_roads_by_hgv_per_year(_rows(spark, folder))


def traffic_by_region_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total counted vehicles and facts per region and year, regions taken from the
    authority dimension."""
    return reports.traffic_by_region_and_year(
        _rows(spark, folder), _authorities(spark, folder)
    )


def vehicle_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the vehicles of each category and their share of the region's traffic."""
    return reports.vehicle_mix_by_region(_rows(spark, folder), _authorities(spark, folder))


def mean_by_road_and_vehicle_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tab of mean count per unpivoted count row: road categories by vehicle
    category."""
    return reports.mean_by_road_and_vehicle_category(_inputs(spark, folder).traffic_counts)


# -- count row analyses ---------------------------------------------------------


def read_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """The count rows typed as declared, with count_date read as a date; no row dropped."""
    return counts.typed_count_rows(_inputs(spark, folder).traffic_counts)


def unpivot_vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven rows per count row: vehicle type and count, NULLs and zeros kept."""
    return counts.unpivot_vehicle_counts(_inputs(spark, folder).traffic_counts)


def hourly_profile_by_road_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean car count per road category and hour of day (identical repeated rows once)."""
    return counts.hourly_profile_by_road_category(_inputs(spark, folder).traffic_counts)


def mean_hourly_flow_per_point_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean motor vehicles per counted hour for each count point and year, both directions
    together."""
    return counts.mean_hourly_flow_per_point_year(_inputs(spark, folder).traffic_counts)


def traffic_index_by_road_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean motor traffic per row by road category and year, indexed to 2000 = 100."""
    return counts.traffic_index_by_road_category(_inputs(spark, folder).traffic_counts)


def year_over_year_change_by_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Mean motor traffic per row per authority and year, with the change from its previous
    counted year."""
    return counts.year_over_year_change_by_authority(_inputs(spark, folder).traffic_counts)


def authority_rank_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Authorities ranked by total counted motor vehicles within each year."""
    return counts.authority_rank_per_year(_inputs(spark, folder).traffic_counts)


def direction_balance_per_point(spark: SparkSession, folder: str) -> DataFrame:
    """Motor traffic per direction of each two-way count point and each direction's share."""
    return counts.direction_balance_per_point(_inputs(spark, folder).traffic_counts)


def peak_hour_per_count_point(spark: SparkSession, folder: str) -> DataFrame:
    """Per count point, the hour(s) of day with the highest mean motor traffic, ties kept."""
    return counts.peak_hour_per_count_point(_inputs(spark, folder).traffic_counts)


def count_day_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Every count day compared with the usual traffic at its count point."""
    return counts.count_day_deviation(_inputs(spark, folder).traffic_counts)


def count_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count days (point, direction, date) missing some of the standard hours 7-18."""
    return counts.count_day_completeness(_inputs(spark, folder).traffic_counts)


def count_point_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One row per count point: its usual road, authority and source and the span of its
    count dates."""
    return counts.count_point_registry(_inputs(spark, folder).traffic_counts)


def road_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the versions of every count point's road and authority as a warehouse table, and
    next to it each count row with its version; return the versions."""
    wh, rows = _warehouse(spark, "road-history"), _inputs(spark, folder).traffic_counts
    wh.write("road_history", points.road_history(rows))
    history = wh.read("road_history")
    wh.write("versioned_counts", points.with_version(rows, history))
    return history


def flow_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dates at which a count point's traffic level shifted lastingly."""
    return points.flow_change_points(_inputs(spark, folder).traffic_counts)


def estimate_uncounted_years(spark: SparkSession, folder: str) -> DataFrame:
    """Each count point's mean hourly flow for every year, also years it wasn't counted."""
    return points.estimate_uncounted_years(_inputs(spark, folder).traffic_counts)


def nearest_points_on_other_roads(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest count points on other roads for each count point."""
    return points.nearest_points_on_other_roads(_inputs(spark, folder).traffic_counts)


def vehicle_km_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Counted vehicle kilometres (motor vehicles times link length) per region and year."""
    return counts.vehicle_km_by_region_year(
        _inputs(spark, folder).traffic_counts, _authorities(spark, folder)
    )


# -- data quality ---------------------------------------------------------------


def dedupe_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write a cleaned copy of the count rows, each repeated delivery once."""
    out = new_run_folder(spark, "dedupe_count_rows")
    quality.distinct_count_rows(_inputs(spark, folder).traffic_counts).write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def repeated_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows delivered more than once, with their number of copies."""
    return quality.repeated_count_rows(_inputs(spark, folder).traffic_counts)


def road_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Road name and category pairs recorded with more than one road type."""
    return quality.road_type_conflicts(_inputs(spark, folder).traffic_counts)


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the count files determine which others, up to 1 % exceptions, to
    choose dimensions and their keys. The vehicle counts are left out."""
    return dependencies.column_dependencies(
        _inputs(spark, folder).traffic_counts.drop(*COUNT_COLUMNS)
    )


def year_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows whose year column disagrees with the year of their count date."""
    return quality.year_date_conflicts(_inputs(spark, folder).traffic_counts)


def validate_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Check every count row and write it, in one pass, either to the passed rows
    (unchanged) or to the quarantine with its first failing reason. Returns the
    quarantined rows."""
    i = _inputs(spark, folder)
    out = new_run_folder(spark, "validate_count_rows")
    checked = quality.checked_count_rows(i.traffic_counts, i.local_authorities)
    quality.write_checked_rows(checked, out)
    return quality.failed_count_rows(quality.read_checked_rows(spark, out, passed=False))


def orphan_authority_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Authority codes used by the counts or the weather log that the authority dimension
    does not know."""
    i = _inputs(spark, folder)
    return quality.orphan_authority_codes(
        i.traffic_counts, i.weather_log, _authorities(spark, folder)
    )


def authorities_without_region(spark: SparkSession, folder: str) -> DataFrame:
    """Authority rows the authority dimension drops, each with whether another source lists
    its region code."""
    i = _inputs(spark, folder)
    return _authorities_without_region(i.local_authorities, i.ons_regions)


# -- weather log ------------------------------------------------------------------


def parse_weather_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed weather log line split into authority, date, hour, minute and
    conditions."""
    return weather.parse_weather_log(_inputs(spark, folder).weather_log)


def quarantine_weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every weather line that gives no measurement, with its reason."""
    out = new_run_folder(spark, "weather_quarantine")
    weather.quarantined_weather_lines(_inputs(spark, folder).weather_log).write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def conflicting_weather_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Authority hours whose reports disagree on the conditions, with the report the
    staging kept."""
    return weather.conflicting_reports(_inputs(spark, folder).weather_log)


def late_weather_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day: parsed lines, lines more than an hour late and the longest delay."""
    return weather.late_reports_per_day(_inputs(spark, folder).weather_log)


def rain_episodes_by_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of consecutive rainy hours per authority from the hourly measurements."""
    return weather.rain_spells(weather.chosen_descriptions(_inputs(spark, folder).weather_log))


def weather_condition_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number and yearly share of hourly measurements per weather description and year."""
    return weather.weather_condition_frequency(
        weather.chosen_descriptions(_inputs(spark, folder).weather_log)
    )


def weather_condition_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each weather description among the hourly measurements of each region."""
    return weather.weather_condition_by_region(
        weather.chosen_descriptions(_inputs(spark, folder).weather_log),
        _authorities(spark, folder),
    )


# -- temporal joins -----------------------------------------------------------------


def nearest_weather_per_count_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each authority and count hour with the nearest hourly measurement less than five
    hours away."""
    i = _inputs(spark, folder)
    return nearest_weather(
        count_hours(i.traffic_counts), weather.weather_measurements(i.weather_log)
    ).select("local_authority_ons_code", "count_time", "weather_id", "weather_time", "gap_seconds")


def fill_weather_from_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Count hours without a weather report of their own authority in time, with the report
    of the nearest other authority."""
    i = _inputs(spark, folder)
    staged = written(_measurements(spark, folder), "measurements")
    matched = nearest_weather(count_hours(i.traffic_counts), staged)
    unmatched = matched.where(F.col("weather_time").isNull())
    return neighbours.fill_from_neighbours(unmatched, staged, i.traffic_counts)


def weather_candidates_within_band(spark: SparkSession, folder: str) -> DataFrame:
    """Every hourly measurement less than five hours from each authority and count hour."""
    i = _inputs(spark, folder)
    return event_plans.weather_candidates(
        count_hours(i.traffic_counts),
        weather.weather_measurements(i.weather_log),
        WEATHER_TOLERANCE_SECONDS,
    )


def nearest_view_for_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase event with the nearest view of the same user less than five hours
    away."""
    return event_plans.nearest_view_for_purchase(_inputs(spark, folder).events)


def views_within_band_of_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every view of the same user less than five hours from each purchase."""
    return event_plans.views_within_band_of_purchase(_inputs(spark, folder).events)


# -- approximate summaries --------------------------------------------------------------


def approx_distinct_points_per_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct count points per region and year (HyperLogLog sketches)."""
    return approx_plans.distinct_points_per_region_year(
        _inputs(spark, folder).traffic_counts, _authorities(spark, folder)
    )


def approx_car_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly car counts per road category."""
    return approx_plans.car_count_quantiles(_inputs(spark, folder).traffic_counts)


def approx_weather_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of weather report delays per year."""
    return approx_plans.weather_delay_quantiles(_inputs(spark, folder).weather_log)


def approx_heavy_hitter_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Road names carrying at least one per cent of all counted motor vehicles, with their
    shares."""
    return approx_plans.heavy_hitter_roads(_inputs(spark, folder).traffic_counts)


# -- warehouse loads ----------------------------------------------------------------------


def load_authority_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the authority dimension into a fresh warehouse and return it."""
    wh = _warehouse(spark, "authorities")
    build.load_authority_dimension(wh, _inputs(spark, folder))
    return wh.read("authorities")


def load_road_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the road dimension into a fresh warehouse and return it."""
    wh = _warehouse(spark, "roads")
    build.load_road_dimension(wh, _inputs(spark, folder))
    return wh.read("roads")


def load_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the time dimension into a fresh warehouse and return it."""
    wh = _warehouse(spark, "time")
    build.load_time_dimension(wh, _inputs(spark, folder))
    return wh.read("time")


def load_weather_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weather dimension into a fresh warehouse and return it."""
    wh = _warehouse(spark, "weather")
    build.load_weather_dimension(wh, _inputs(spark, folder))
    return wh.read("weather")


def stage_weather_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weather dimension and the hourly measurements staged for the fact load;
    return the staging."""
    wh = _warehouse(spark, "staging")
    i = _inputs(spark, folder)
    build.load_weather_dimension(wh, i)
    build.stage_weather_measurements(wh, i)
    return wh.read(build.STAGING)


def _prepared_warehouse(
    spark: SparkSession, folder: str, label: str, root: str | None = None
) -> tuple[Warehouse, Inputs]:
    """A warehouse with every dimension and the staged measurements written. Facts
    that are there already under ``root`` stay; without it the warehouse is new."""
    wh = Warehouse(spark, root) if root else _warehouse(spark, label)
    i = _inputs(spark, folder)
    if not wh.exists("facts"):
        build.create_warehouse(wh)
    build.load_dimensions(wh, i)
    return wh, i


def load_traffic_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build every dimension and the staging, then load the fact table; return the facts."""
    wh, i = _prepared_warehouse(spark, folder, "facts")
    build.load_traffic_facts(wh, i)
    return wh.facts()


def append_facts_for_source(
    spark: SparkSession, folder: str, source: str = "NorthEngland"
) -> DataFrame:
    """Append one source's facts to the fact table; returns the appended facts."""
    wh, i = _prepared_warehouse(spark, folder, "append")
    build.append_facts_for_source(wh, i, source)
    wh.drop(build.STAGING)
    return wh.read("facts").where(F.col("source") == source).drop("source")


def resume_build_after_stop(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load facts source by source with commit records. A restart with the same
    warehouse folder ``root`` loads only sources that are not committed or whose
    inputs have changed. Returns the facts per source."""
    wh, i = _prepared_warehouse(spark, folder, "resume", root)
    build.resume_fact_load(wh, i)
    wh.drop(build.STAGING)
    return build.facts_per_source(wh, i)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole warehouse from the input folder; row counts per table."""
    root = new_run_folder(spark, "warehouse")
    return build.build_warehouse(spark, folder, root)


def quarantine_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the values and lines of the delivered count files that can't be read into a
    quarantine table, next to the typed rows of the others; return the quarantine."""
    lines = _inputs(spark, folder).table("delivery_lines")
    checked = written(delivery.checked_count_lines(lines), "checked-lines")
    return written(delivery.unreadable_values(checked), "unreadable-values")


def refresh_warehouse_with_delivery(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Bring the warehouse under ``root`` up to date with the delivered corrections, new
    counts and weather reports; return the facts. A new warehouse is loaded first."""
    wh = Warehouse(spark, root) if root else _warehouse(spark, "refresh")
    i = _inputs(spark, folder)
    if not wh.exists("facts"):
        build.build_warehouse_from(wh, i)
    delivery.refresh_warehouse(wh, i, i.table("delivery_lines"))
    return wh.facts()


def cube_after_delivery(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store the cube of the warehouse under ``root``, merge the delivery into the warehouse,
    bring the cube up to date and return how its cells changed."""
    wh = Warehouse(spark, root) if root else _warehouse(spark, "cube")
    i = _inputs(spark, folder)
    if not wh.exists("facts"):
        build.build_warehouse_from(wh, i)
    cube.update_cube(wh)
    before = written(wh.read(cube.CUBE), "cube-before")
    delivery.refresh_warehouse(wh, i, i.table("delivery_lines"))
    cube.update_cube(wh)
    return cube.compared_cubes(before, wh.read(cube.CUBE))


# -- streams ----------------------------------------------------------------------------
# Each stream job processes everything the input folder holds now and returns the
# merged result. Results and progress go to the folder ``out``: called with the same
# one again, a job takes only what has arrived since. Without it the folder is new.


def stream_weather_measurements(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Hourly measurements kept current while the weather log streams in."""
    out = out or new_run_folder(spark, "stream_measurements")
    return sw.stream_weather_measurements(spark, folder, out)


def stream_daily_report_counts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Reports per authority and day from the log stream, dropping lines more than a day
    behind."""
    return sw.stream_daily_report_counts(spark, folder, out or new_run_folder(spark, "stream_daily"))


def compact_stream_partials(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Daily report counts from the log stream, read back after the per-batch
    partials were folded into one snapshot: the same rows as without compaction,
    from one snapshot instead of one partition per batch."""
    out = out or new_run_folder(spark, "stream_daily_compacted")
    sw.stream_daily_report_counts(spark, folder, out)
    compact_results(spark, out)
    return sw.daily_counts_view(spark, out)


def stream_dedup_resent_lines(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Each distinct log line text once, with its first line and number of copies, from the
    stream."""
    return sw.stream_dedup_resent_lines(spark, folder, out or new_run_folder(spark, "stream_dedup"))


def stream_late_report_monitor(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Per hour of arrival, lines received, timed reports and reports more than an hour
    late."""
    return sw.stream_late_report_monitor(spark, folder, out or new_run_folder(spark, "stream_monitor"))


def stream_daily_totals_by_authority(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Running daily motor-vehicle totals per authority as count rows stream in."""
    return sc.stream_daily_totals_by_authority(
        spark, folder, out or new_run_folder(spark, "stream_totals")
    )


def stream_facts_with_weather(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Count rows enriched with the nearest weather report while both inputs stream in."""
    return sc.stream_facts_with_weather(spark, folder, out or new_run_folder(spark, "stream_facts"))


# -- models -------------------------------------------------------------------------------


def weather_impact_model(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of each weather description per vehicle category, holding hour,
    weekday and road category fixed."""
    return modelling.weather_impact(_rows(spark, folder, weather_too=True))


def impute_missing_vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with NULL vehicle counts filled from the same point's other
    hours, directions and vehicle types."""
    return modelling.impute_counts(_inputs(spark, folder).traffic_counts)


def cluster_points_by_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count points grouped into typical daily traffic shapes (k-means over their
    normalised profiles of hours 7-18). Points that were not counted at all of these
    hours, or had no traffic, are listed without a cluster."""
    counts = _inputs(spark, folder).traffic_counts
    clusters = modelling.cluster_profiles(modelling.hourly_profiles(counts))[0]
    points = counts.select("count_point_id").distinct()
    return points.join(clusters, "count_point_id", "left")


def forecast_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's hourly motor-vehicle flow per count point, weekday and hour,
    from a model of past flows by point, hour, weekday and weather."""
    i = _inputs(spark, folder)
    flows = written(modelling.point_hour_flows(i.traffic_counts, i.weather_log), "flows")
    return modelling.next_year_forecast(modelling.fit_forecast(flows), flows)


def warehouse_key_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then check every foreign key of the fact table
    against its dimension."""
    root = new_run_folder(spark, "integrity")
    build.build_warehouse(spark, folder, root)
    return build.key_integrity(Warehouse(spark, root))


def notebook_reports_over_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then run the three notebook reports as SQL over its tables.

    Each report is left as a temporary view of its name. The cells of all three are
    returned as rows: report, row_label, column_label and value."""
    root = new_run_folder(spark, "reports")
    build.build_warehouse(spark, folder, root)
    return warehouse_reports.report_cells(spark, Warehouse(spark, root))
