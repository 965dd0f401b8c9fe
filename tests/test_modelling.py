"""Model jobs against direct computations over the same facts."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.warehouse_sql import ALL_CTES
from tests.helpers import duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weather_impact_equals_direct_standardisation(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    facts = duck(path).execute(
        ALL_CTES
        + """
        SELECT hour, week_day, road_category, description, category, vehicle_count
        FROM facts WHERE weather_id IS NOT NULL AND vehicle_count IS NOT NULL"""
    ).df()
    cell = ["hour", "week_day", "road_category", "category"]
    keyed = facts.assign(road_category=facts["road_category"].fillna("<null>"))
    base = keyed.groupby(cell)["vehicle_count"].mean().rename("baseline").reset_index()
    joined = keyed.merge(base, on=cell)
    want = joined.groupby(["description", "category"]).agg(
        counted=("vehicle_count", "size"),
        observed=("vehicle_count", "mean"),
        expected=("baseline", "mean"),
    )
    got = jobs.weather_impact_model(spark, path).toPandas().set_index(["description", "category"])
    assert sorted(got.index) == sorted(want.index)
    for key, row in want.iterrows():
        g = got.loc[key]
        assert g["counted"] == row["counted"]
        assert g["observed_mean"] == pytest.approx(row["observed"], rel=1e-9)
        assert g["expected_mean"] == pytest.approx(row["expected"], rel=1e-9)
        assert g["effect"] == pytest.approx(row["observed"] / row["expected"], rel=1e-9)


def test_next_year_grid(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    out = jobs.forecast_hourly_counts(spark, path)
    hours = out.select("count_point_id", "hour").distinct().count()
    assert out.count() == hours * 7
    assert out.select("year").distinct().count() == 1
    assert out.where(F.col("predicted_flow") < 0).count() == 0
