"""Approximate summaries stay within their stated error of the exact answer,
and the set of groups is exact."""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.plans.warehouse_sql import AUTHORITY_CTES, COUNT_CTES, MOTOR_TOTAL_SQL, WEATHER_CTES
from tests.helpers import duck

FOLDERS = ["sf0.01", "odd"]


def _rank_fraction(values: list, v) -> float:
    return sum(1 for x in values if x <= v) / len(values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_points_within_ten_percent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in duck(path)
        .execute(
            "WITH "
            + COUNT_CTES
            + ","
            + AUTHORITY_CTES
            + """
            SELECT cr.region_name, CAST(year(d.cdate) AS INTEGER), count(DISTINCT d.count_point_id)
            FROM dated d LEFT JOIN code_regions cr ON d.local_authority_ons_code = cr.ons_code
            WHERE d.cdate IS NOT NULL
            GROUP BY 1, 2"""
        )
        .fetchall()
    )
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_points_per_region_year(spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.1 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_car_quantiles_within_rank_error(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = duck(path).execute(
        "SELECT road_category, cars_and_taxis FROM traffic_counts "
        "WHERE hour BETWEEN 0 AND 23 AND cars_and_taxis IS NOT NULL"
    ).fetchall()
    groups: dict = {}
    for cat, v in rows:
        groups.setdefault(cat, []).append(v)
    got = {r["road_category"]: r for r in jobs.approx_car_count_quantiles(spark, path).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        r = got[cat]
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert r[col] in values
            lo = sum(1 for x in values if x < r[col]) / len(values)
            hi = _rank_fraction(values, r[col])
            # The value covers rank q within 0.01.
            assert lo - 0.01 <= q <= hi + 0.01, (cat, col, lo, hi)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_within_rank_error(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = duck(path).execute(
        "WITH "
        + WEATHER_CTES
        + """
        SELECT CAST(year(report_date) AS INTEGER),
          (epoch_us(received_at) - epoch_us(CAST(report_date AS TIMESTAMP)
             + hour * INTERVAL 1 HOUR + coalesce(minute, 0) * INTERVAL 1 MINUTE)) // 1000000
        FROM parsed WHERE report_date IS NOT NULL AND hour BETWEEN 0 AND 23"""
    ).fetchall()
    groups: dict = {}
    for y, d in rows:
        groups.setdefault(y, []).append(d)
    got = {r["year"]: r for r in jobs.approx_weather_delay_quantiles(spark, path).collect()}
    assert set(got) == set(groups)
    for y, values in groups.items():
        assert got[y]["lines"] == len(values)
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            v = got[y][col]
            lo = sum(1 for x in values if x < v) / len(values)
            hi = _rank_fraction(values, v)
            assert lo - 0.01 <= q <= hi + 0.01, (y, col, lo, hi)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    exact = dict(
        duck(path)
        .execute(
            f"""
            WITH r AS (SELECT road_name, {MOTOR_TOTAL_SQL} AS m FROM traffic_counts
                       WHERE hour BETWEEN 0 AND 23 AND road_name IS NOT NULL)
            SELECT road_name, sum(m) / (SELECT sum(m) FROM r) FROM r GROUP BY road_name"""
        )
        .fetchall()
    )
    got = {r["road_name"]: r["share"] for r in jobs.approx_heavy_hitter_roads(spark, path).collect()}
    for road, share in exact.items():
        if share is not None and share >= 0.011:
            assert road in got
        if share is None or share < 0.009:
            assert road not in got
    for road, share in got.items():
        assert abs(share - float(exact[road])) <= 0.001
