"""The three notebook reports as Spark SQL over a built warehouse.

:func:`run_report` exposes the warehouse tables as temporary views and runs the
report's SQL text, as an analyst would in a notebook. The statements join the
fact table to its dimensions on the surrogate keys. They return what the
DataFrame reports of :mod:`starmart.plans.reports` return from the inputs
directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import WEEKDAYS_BY_NAME
from starmart.sources.warehouse import Warehouse


def _mean_where(condition: str) -> str:
    return (
        f"try_divide(CAST(sum(CASE WHEN {condition} THEN f.vehicle_count END) AS DOUBLE), "
        f"count(CASE WHEN {condition} THEN f.vehicle_count END))"
    )


_WEEKDAY_MEANS = ", ".join(
    _mean_where("t.week_day = '%s'" % d) + f" AS {d}" for d in WEEKDAYS_BY_NAME
)

CATEGORY_BY_WEEKDAY = (
    "SELECT /*+ BROADCAST(v, t) */ v.category, "
    + _WEEKDAY_MEANS
    + """
FROM {p}facts f
JOIN {p}vehicles v ON f.vehicle_id = v.vehicle_id
JOIN {p}time t ON f.time_id = t.time_id
GROUP BY v.category
"""
)

MOTORCYCLES_BY_WEATHER = """
SELECT /*+ BROADCAST(v, t, w) */ w.description,
  try_divide(CAST(sum(f.vehicle_count) AS DOUBLE), count(f.vehicle_count)) AS motorcycle_count
FROM {p}facts f
JOIN {p}vehicles v ON f.vehicle_id = v.vehicle_id
JOIN {p}time t ON f.time_id = t.time_id
JOIN {p}weather w ON f.weather_id = w.weather_id
WHERE v.type = 'two_wheeled_motor_vehicles'
GROUP BY w.description
ORDER BY motorcycle_count DESC NULLS LAST, w.description
"""

BUSIEST_ROAD_PER_YEAR = """
WITH means AS (
  SELECT /*+ BROADCAST(r, t) */ t.year, r.road_name,
    try_divide(CAST(sum(f.vehicle_count) AS DOUBLE), count(f.vehicle_count)) AS vehicles
  FROM {p}facts f
  JOIN {p}roads r ON f.road_id = r.road_id
  JOIN {p}time t ON f.time_id = t.time_id
  WHERE r.road_name IS NOT NULL
  GROUP BY t.year, r.road_name
)
SELECT year, road_name, vehicles FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY vehicles DESC) AS rk
  FROM means WHERE vehicles IS NOT NULL)
WHERE rk = 1
ORDER BY year, road_name
"""

REPORTS = {
    "category_by_weekday": CATEGORY_BY_WEEKDAY,
    "motorcycles_by_weather": MOTORCYCLES_BY_WEATHER,
    "busiest_road_per_year": BUSIEST_ROAD_PER_YEAR,
}


def run_report(spark: SparkSession, wh: Warehouse, name: str, prefix: str = "wh_") -> DataFrame:
    """Run one of :data:`REPORTS` over the warehouse ``wh``."""
    wh.register_views(prefix)
    return spark.sql(REPORTS[name].format(p=prefix))


def report_cells(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """All reports, one row per cell, each report being left as a view of its name."""
    for name in REPORTS:
        run_report(spark, wh, name).createOrReplaceTempView(name)
    days = ", ".join(f"'{d}', {d}" for d in WEEKDAYS_BY_NAME)
    return spark.sql(f"""
SELECT 'category_by_weekday' AS report, category AS row_label, column_label, value
FROM category_by_weekday
LATERAL VIEW stack({len(WEEKDAYS_BY_NAME)}, {days}) cells AS column_label, value
UNION ALL
SELECT 'motorcycles_by_weather', description, 'motorcycle_count', motorcycle_count
FROM motorcycles_by_weather
UNION ALL
SELECT 'busiest_road_per_year', CAST(year AS STRING), road_name, vehicles
FROM busiest_road_per_year""")
