"""Physical plans: no Python evaluation, no pairwise joins in the hot paths,
and scans read only the columns a job needs."""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.plans import facts, reports
from starmart.plans.weather import weather_measurements
from starmart.sources.inputs import Inputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.category_by_weekday,
        jobs.motorcycles_by_weather,
        jobs.busiest_road_per_year,
        jobs.nearest_weather_per_count_hour,
        jobs.weather_candidates_within_band,
        jobs.nearest_view_for_purchase,
        jobs.views_within_band_of_purchase,
        jobs.direction_balance_per_point,
        jobs.count_day_completeness,
    ],
)
def test_no_python_or_pairwise_join(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_fact_rows_plan(spark, data_dir):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    counts = i.traffic_counts
    lookup = facts.nearest_weather(
        facts.count_hours(counts), weather_measurements(i.weather_log)
    ).select("local_authority_ons_code", "count_time", "weather_id")
    wide = facts.enriched_rows(counts, reports.road_keys(counts), reports.time_keys(counts), lookup)
    plan = _plan(facts.unpivot_facts(wide, ["weather_id", "road_name"]))
    for op in FORBIDDEN:
        assert op not in plan, op
    assert "Expand" in plan


def test_scan_prunes_columns(spark, data_dir):
    plan = _plan(jobs.busiest_road_per_year(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema" in plan
    assert "start_junction_road_name" not in plan
    assert "latitude" not in plan


def test_count_rows_do_not_move_to_roads_and_hours(spark, data_dir):
    """Also where tables are taken as too large to be sent to every task."""
    counts = Inputs(spark, os.path.join(data_dir, "sf0.001")).traffic_counts
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(facts.enriched_rows(counts, reports.road_keys(counts), reports.time_keys(counts)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
