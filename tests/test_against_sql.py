"""Every job with a fixed result equals its reference SQL run in DuckDB over the
same input tables, on the small scale and on the odd-rows copy (NULLs,
repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.plans import (
    build_sql,
    counts_sql,
    delivery_sql,
    events_sql,
    points_sql,
    quality_sql,
    reports_sql,
    warehouse_sql,
    weather_sql,
)
from starmart.streaming import counts_sql as stream_counts_sql
from starmart.streaming import weather_sql as stream_weather_sql
from tests.helpers import assert_same_rows, duck

CASES = {
    "category_by_weekday": (jobs.category_by_weekday, reports_sql.CATEGORY_BY_WEEKDAY_SQL),
    "motorcycles_by_weather": (jobs.motorcycles_by_weather, reports_sql.MOTORCYCLES_BY_WEATHER_SQL),
    "busiest_road_per_year": (jobs.busiest_road_per_year, reports_sql.BUSIEST_ROAD_PER_YEAR_SQL),
    "busiest_road_per_authority": (
        jobs.busiest_road_per_authority,
        reports_sql.BUSIEST_ROAD_PER_AUTHORITY_SQL,
    ),
    "peak_hour_by_weekday": (jobs.peak_hour_by_weekday, reports_sql.PEAK_HOUR_BY_WEEKDAY_SQL),
    "monthly_traffic_trend": (jobs.monthly_traffic_trend, reports_sql.MONTHLY_TRAFFIC_TREND_SQL),
    "quarterly_profile_by_category": (
        jobs.quarterly_profile_by_category,
        reports_sql.QUARTERLY_PROFILE_BY_CATEGORY_SQL,
    ),
    "rain_vs_fine_by_category": (
        jobs.rain_vs_fine_by_category,
        reports_sql.RAIN_VS_FINE_BY_CATEGORY_SQL,
    ),
    "weekday_weekend_ratio_by_category": (
        jobs.weekday_weekend_ratio_by_category,
        reports_sql.WEEKDAY_WEEKEND_RATIO_BY_CATEGORY_SQL,
    ),
    "weather_effect_on_cycling": (
        jobs.weather_effect_on_cycling,
        reports_sql.WEATHER_EFFECT_ON_CYCLING_SQL,
    ),
    "weather_match_rate": (jobs.weather_match_rate, reports_sql.WEATHER_MATCH_RATE_SQL),
    "top_roads_by_hgv_per_year": (
        jobs.top_roads_by_hgv_per_year,
        reports_sql.TOP_ROADS_BY_HGV_PER_YEAR_SQL,
    ),
    "traffic_by_region_and_year": (
        jobs.traffic_by_region_and_year,
        reports_sql.TRAFFIC_BY_REGION_AND_YEAR_SQL,
    ),
    "vehicle_mix_by_region": (jobs.vehicle_mix_by_region, reports_sql.VEHICLE_MIX_BY_REGION_SQL),
    "load_authority_dimension": (
        jobs.load_authority_dimension,
        warehouse_sql.LOAD_AUTHORITY_DIMENSION_SQL,
    ),
    "load_road_dimension": (jobs.load_road_dimension, warehouse_sql.LOAD_ROAD_DIMENSION_SQL),
    "load_time_dimension": (jobs.load_time_dimension, warehouse_sql.LOAD_TIME_DIMENSION_SQL),
    "load_weather_dimension": (
        jobs.load_weather_dimension,
        warehouse_sql.LOAD_WEATHER_DIMENSION_SQL,
    ),
    "stage_weather_measurements": (
        jobs.stage_weather_measurements,
        warehouse_sql.STAGE_WEATHER_MEASUREMENTS_SQL,
    ),
    "load_traffic_facts": (jobs.load_traffic_facts, warehouse_sql.LOAD_TRAFFIC_FACTS_SQL),
    "parse_weather_log": (jobs.parse_weather_log, warehouse_sql.PARSE_WEATHER_LOG_SQL),
    "nearest_weather_per_count_hour": (
        jobs.nearest_weather_per_count_hour,
        warehouse_sql.NEAREST_WEATHER_PER_COUNT_HOUR_SQL,
    ),
    "weather_candidates_within_band": (
        jobs.weather_candidates_within_band,
        weather_sql.WEATHER_CANDIDATES_WITHIN_BAND_SQL,
    ),
    "nearest_view_for_purchase": (
        jobs.nearest_view_for_purchase,
        events_sql.NEAREST_VIEW_FOR_PURCHASE_SQL,
    ),
    "views_within_band_of_purchase": (
        jobs.views_within_band_of_purchase,
        events_sql.VIEWS_WITHIN_BAND_OF_PURCHASE_SQL,
    ),
    "quarantine_weather_lines": (
        jobs.quarantine_weather_lines,
        weather_sql.QUARANTINE_WEATHER_LINES_SQL,
    ),
    "conflicting_weather_reports": (
        jobs.conflicting_weather_reports,
        weather_sql.CONFLICTING_WEATHER_REPORTS_SQL,
    ),
    "late_weather_reports": (jobs.late_weather_reports, weather_sql.LATE_WEATHER_REPORTS_SQL),
    "rain_episodes_by_authority": (
        jobs.rain_episodes_by_authority,
        weather_sql.RAIN_EPISODES_BY_AUTHORITY_SQL,
    ),
    "weather_condition_frequency": (
        jobs.weather_condition_frequency,
        weather_sql.WEATHER_CONDITION_FREQUENCY_SQL,
    ),
    "weather_condition_by_region": (
        jobs.weather_condition_by_region,
        weather_sql.WEATHER_CONDITION_BY_REGION_SQL,
    ),
    "read_count_files": (jobs.read_count_files, counts_sql.READ_COUNT_FILES_SQL),
    "unpivot_vehicle_counts": (jobs.unpivot_vehicle_counts, counts_sql.UNPIVOT_VEHICLE_COUNTS_SQL),
    "hourly_profile_by_road_category": (
        jobs.hourly_profile_by_road_category,
        counts_sql.HOURLY_PROFILE_BY_ROAD_CATEGORY_SQL,
    ),
    "mean_hourly_flow_per_point_year": (
        jobs.mean_hourly_flow_per_point_year,
        counts_sql.MEAN_HOURLY_FLOW_PER_POINT_YEAR_SQL,
    ),
    "traffic_index_by_road_category": (
        jobs.traffic_index_by_road_category,
        counts_sql.TRAFFIC_INDEX_BY_ROAD_CATEGORY_SQL,
    ),
    "year_over_year_change_by_authority": (
        jobs.year_over_year_change_by_authority,
        counts_sql.YEAR_OVER_YEAR_CHANGE_BY_AUTHORITY_SQL,
    ),
    "authority_rank_per_year": (
        jobs.authority_rank_per_year,
        counts_sql.AUTHORITY_RANK_PER_YEAR_SQL,
    ),
    "direction_balance_per_point": (
        jobs.direction_balance_per_point,
        counts_sql.DIRECTION_BALANCE_PER_POINT_SQL,
    ),
    "peak_hour_per_count_point": (
        jobs.peak_hour_per_count_point,
        counts_sql.PEAK_HOUR_PER_COUNT_POINT_SQL,
    ),
    "count_day_completeness": (jobs.count_day_completeness, counts_sql.COUNT_DAY_COMPLETENESS_SQL),
    "count_point_registry": (jobs.count_point_registry, counts_sql.COUNT_POINT_REGISTRY_SQL),
    "vehicle_km_by_region_year": (
        jobs.vehicle_km_by_region_year,
        counts_sql.VEHICLE_KM_BY_REGION_YEAR_SQL,
    ),
    "mean_by_road_and_vehicle_category": (
        jobs.mean_by_road_and_vehicle_category,
        counts_sql.MEAN_BY_ROAD_AND_VEHICLE_CATEGORY_SQL,
    ),
    "dedupe_count_rows": (jobs.dedupe_count_rows, quality_sql.DEDUPE_COUNT_ROWS_SQL),
    "repeated_count_rows": (jobs.repeated_count_rows, quality_sql.REPEATED_COUNT_ROWS_SQL),
    "road_type_conflicts": (jobs.road_type_conflicts, quality_sql.ROAD_TYPE_CONFLICTS_SQL),
    "year_date_conflicts": (jobs.year_date_conflicts, quality_sql.YEAR_DATE_CONFLICTS_SQL),
    "column_dependencies": (jobs.column_dependencies, quality_sql.COLUMN_DEPENDENCIES_SQL),
    "validate_count_rows": (jobs.validate_count_rows, quality_sql.VALIDATE_COUNT_ROWS_SQL),
    "orphan_authority_codes": (
        jobs.orphan_authority_codes,
        quality_sql.ORPHAN_AUTHORITY_CODES_SQL,
    ),
    "authorities_without_region": (
        jobs.authorities_without_region,
        quality_sql.AUTHORITIES_WITHOUT_REGION_SQL,
    ),
    "build_warehouse": (jobs.build_warehouse, build_sql.BUILD_WAREHOUSE_SQL),
    "append_facts_for_source": (
        jobs.append_facts_for_source,
        build_sql.APPEND_FACTS_FOR_SOURCE_SQL,
    ),
    "resume_build_after_stop": (
        jobs.resume_build_after_stop,
        build_sql.RESUME_BUILD_AFTER_STOP_SQL,
    ),
    "warehouse_key_integrity": (
        jobs.warehouse_key_integrity,
        build_sql.WAREHOUSE_KEY_INTEGRITY_SQL,
    ),
    "traffic_cube": (jobs.traffic_cube, reports_sql.TRAFFIC_CUBE_SQL),
    "count_day_deviation": (jobs.count_day_deviation, counts_sql.COUNT_DAY_DEVIATION_SQL),
    "road_history": (jobs.road_history, points_sql.ROAD_HISTORY_SQL),
    "nearest_points_on_other_roads": (
        jobs.nearest_points_on_other_roads,
        points_sql.NEAREST_POINTS_ON_OTHER_ROADS_SQL,
    ),
    "estimate_uncounted_years": (
        jobs.estimate_uncounted_years,
        points_sql.ESTIMATE_UNCOUNTED_YEARS_SQL,
    ),
    "fill_weather_from_neighbours": (
        jobs.fill_weather_from_neighbours,
        weather_sql.FILL_WEATHER_FROM_NEIGHBOURS_SQL,
    ),
    "quarantine_delivery_lines": (
        jobs.quarantine_delivery_lines,
        delivery_sql.QUARANTINE_DELIVERY_LINES_SQL,
    ),
    "cube_after_delivery": (jobs.cube_after_delivery, delivery_sql.CUBE_AFTER_DELIVERY_SQL),
    "refresh_warehouse_with_delivery": (
        jobs.refresh_warehouse_with_delivery,
        delivery_sql.REFRESH_WAREHOUSE_WITH_DELIVERY_SQL,
    ),
    "stream_weather_measurements": (
        jobs.stream_weather_measurements,
        stream_weather_sql.STREAM_WEATHER_MEASUREMENTS_SQL,
    ),
    "stream_dedup_resent_lines": (
        jobs.stream_dedup_resent_lines,
        stream_weather_sql.STREAM_DEDUP_RESENT_LINES_SQL,
    ),
    "stream_late_report_monitor": (
        jobs.stream_late_report_monitor,
        stream_weather_sql.STREAM_LATE_REPORT_MONITOR_SQL,
    ),
    "stream_daily_report_counts": (
        jobs.stream_daily_report_counts,
        stream_weather_sql.STREAM_DAILY_REPORT_COUNTS_SQL,
    ),
    "compact_stream_partials": (
        jobs.compact_stream_partials,
        stream_weather_sql.STREAM_DAILY_REPORT_COUNTS_SQL,
    ),
    "stream_facts_with_weather": (
        jobs.stream_facts_with_weather,
        stream_counts_sql.STREAM_FACTS_WITH_WEATHER_SQL,
    ),
    "stream_daily_totals_by_authority": (
        jobs.stream_daily_totals_by_authority,
        stream_counts_sql.STREAM_DAILY_TOTALS_BY_AUTHORITY_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    got = job(spark, path).collect()
    want = duck(path).execute(sql).fetchall()
    assert_same_rows(got, want, f"{name} on {folder}")
