"""Reference SQL (DuckDB dialect) for the count row analyses of
:mod:`starmart.plans.counts` and the cross-tab over raw count rows.

Statements read the input tables registered as views under their own names.
``dated`` and ``valid`` come from :data:`starmart.plans.warehouse_sql.COUNT_CTES`;
``uvalid`` is ``valid`` over distinct rows (identical repeats counted once).
"""

from __future__ import annotations

from starmart.plans.warehouse_sql import AUTHORITY_CTES, MOTOR_TOTAL_SQL
from starmart.schema import CATEGORIES, COUNT_COLUMNS, VEHICLES

_DATE = (
    "CASE WHEN regexp_matches(count_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(count_date, 1, 10), '%Y-%m-%d') AS DATE) END"
)

# Distinct count rows with their date and motor total; those with a date and an
# hour 0-23.
DISTINCT_CTES = f"""
WITH udated AS (
  SELECT *, {_DATE} AS cdate, {MOTOR_TOTAL_SQL} AS motor
  FROM (SELECT DISTINCT * FROM traffic_counts)
),
uvalid AS (SELECT * FROM udated WHERE cdate IS NOT NULL AND hour BETWEEN 0 AND 23)
"""

READ_COUNT_FILES_SQL = f"""
SELECT source, count_point_id, direction_of_travel, year, {_DATE} AS count_date, hour,
  local_authority_ons_code, road_name, road_category, road_type,
  {", ".join(COUNT_COLUMNS)}
FROM traffic_counts
"""

UNPIVOT_VEHICLE_COUNTS_SQL = f"""
SELECT count_point_id, direction_of_travel, count_date, hour, local_authority_ons_code, source,
  vehicle_type, CAST(vehicle_count AS INTEGER) AS vehicle_count
FROM traffic_counts
UNPIVOT INCLUDE NULLS (vehicle_count FOR vehicle_type IN ({", ".join(COUNT_COLUMNS)}))
"""

HOURLY_PROFILE_BY_ROAD_CATEGORY_SQL = DISTINCT_CTES + """
SELECT road_category, hour,
  CAST(sum(cars_and_taxis) AS DOUBLE) / count(cars_and_taxis) AS mean_cars,
  count(cars_and_taxis) AS rows
FROM uvalid GROUP BY road_category, hour HAVING count(cars_and_taxis) > 0
"""

MEAN_HOURLY_FLOW_PER_POINT_YEAR_SQL = DISTINCT_CTES + """
SELECT count_point_id, CAST(year(cdate) AS INTEGER) AS year,
  count(DISTINCT (cdate, hour)) AS hours,
  CAST(sum(motor) AS DOUBLE) / count(DISTINCT (cdate, hour)) AS mean_hourly_flow
FROM uvalid GROUP BY count_point_id, year(cdate)
"""

TRAFFIC_INDEX_BY_ROAD_CATEGORY_SQL = DISTINCT_CTES + """
, m AS (
  SELECT road_category, CAST(year(cdate) AS INTEGER) AS year,
    CAST(sum(motor) AS DOUBLE) / count(motor) AS mean_motor
  FROM uvalid WHERE motor IS NOT NULL GROUP BY road_category, year(cdate)
)
SELECT m.road_category, m.year, m.mean_motor,
  CASE WHEN b.mean_motor <> 0 THEN 100.0 * m.mean_motor / b.mean_motor END AS "index"
FROM m LEFT JOIN m b
  ON b.year = 2000 AND m.road_category IS NOT DISTINCT FROM b.road_category
"""

_AUTHORITY_YEAR = """
, m AS (
  SELECT local_authority_ons_code, CAST(year(cdate) AS INTEGER) AS year,
    CAST(sum(motor) AS DOUBLE) / count(motor) AS mean_motor,
    CAST(sum(motor) AS BIGINT) AS motor_vehicles
  FROM uvalid WHERE local_authority_ons_code IS NOT NULL AND motor IS NOT NULL
  GROUP BY local_authority_ons_code, year(cdate)
)
"""

YEAR_OVER_YEAR_CHANGE_BY_AUTHORITY_SQL = DISTINCT_CTES + _AUTHORITY_YEAR + """
, l AS (
  SELECT *,
    lag(year) OVER (PARTITION BY local_authority_ons_code ORDER BY year) AS previous_year,
    lag(mean_motor) OVER (PARTITION BY local_authority_ons_code ORDER BY year) AS prev_mean
  FROM m
)
SELECT local_authority_ons_code, year, mean_motor, previous_year,
  CASE WHEN prev_mean <> 0 THEN 100.0 * (mean_motor - prev_mean) / prev_mean END AS change_pct
FROM l
"""

AUTHORITY_RANK_PER_YEAR_SQL = DISTINCT_CTES + _AUTHORITY_YEAR + """
SELECT local_authority_ons_code, year, motor_vehicles,
  CAST(rank() OVER (PARTITION BY year ORDER BY motor_vehicles DESC) AS INTEGER) AS rank
FROM m
"""

DIRECTION_BALANCE_PER_POINT_SQL = f"""
WITH r AS (
  SELECT *, {MOTOR_TOTAL_SQL} AS motor
  FROM (SELECT DISTINCT * FROM traffic_counts
        WHERE hour BETWEEN 0 AND 23 AND direction_of_travel <> 'C')
),
d AS (
  SELECT count_point_id, direction_of_travel, CAST(sum(motor) AS BIGINT) AS motor_vehicles
  FROM r WHERE motor IS NOT NULL GROUP BY count_point_id, direction_of_travel
),
p AS (
  SELECT *, count(*) OVER (PARTITION BY count_point_id) AS dirs,
    sum(motor_vehicles) OVER (PARTITION BY count_point_id) AS point_total
  FROM d
)
SELECT count_point_id, direction_of_travel, motor_vehicles,
  CASE WHEN point_total <> 0 THEN motor_vehicles / point_total END AS share
FROM p WHERE dirs >= 2
"""

PEAK_HOUR_PER_COUNT_POINT_SQL = f"""
WITH m AS (
  SELECT count_point_id, hour,
    CAST(sum({MOTOR_TOTAL_SQL}) AS DOUBLE) / count({MOTOR_TOTAL_SQL}) AS mean_motor_vehicles
  FROM traffic_counts
  WHERE hour BETWEEN 0 AND 23 AND {MOTOR_TOTAL_SQL} IS NOT NULL
  GROUP BY count_point_id, hour
)
SELECT count_point_id, hour, mean_motor_vehicles FROM (
  SELECT *, rank() OVER (PARTITION BY count_point_id ORDER BY mean_motor_vehicles DESC) AS rk
  FROM m)
WHERE rk = 1
"""

COUNT_DAY_COMPLETENESS_SQL = f"""
WITH d AS (
  SELECT count_point_id, direction_of_travel, cdate AS "date",
    coalesce(list_sort(array_agg(DISTINCT hour) FILTER (WHERE hour BETWEEN 7 AND 18)),
             []) AS present
  FROM (SELECT *, {_DATE} AS cdate FROM traffic_counts)
  WHERE cdate IS NOT NULL
  GROUP BY count_point_id, direction_of_travel, cdate
)
SELECT count_point_id, direction_of_travel, "date", CAST(len(present) AS INTEGER) AS hours_present,
  CAST(list_filter(range(7, 19), lambda h: NOT list_contains(present, h)) AS INTEGER[])
    AS missing_hours
FROM d WHERE len(present) < 12
"""


def _mode_cte(column: str) -> str:
    return f"""
m_{column} AS (
  SELECT count_point_id, {column} FROM (
    SELECT count_point_id, {column},
      row_number() OVER (PARTITION BY count_point_id ORDER BY count(*) DESC, {column}) AS rn
    FROM udated WHERE {column} IS NOT NULL GROUP BY count_point_id, {column})
  WHERE rn = 1
)"""


_MODE_COLUMNS = ("road_name", "road_category", "local_authority_ons_code", "source")

COUNT_POINT_REGISTRY_SQL = (
    DISTINCT_CTES
    + ","
    + ",".join(_mode_cte(c) for c in _MODE_COLUMNS)
    + """
, span AS (
  SELECT count_point_id, min(cdate) AS first_date, max(cdate) AS last_date,
    count(DISTINCT cdate) AS count_days
  FROM udated GROUP BY count_point_id
)
SELECT s.count_point_id, a.road_name, b.road_category, c.local_authority_ons_code, d.source,
  s.first_date, s.last_date, s.count_days
FROM span s
LEFT JOIN m_road_name a USING (count_point_id)
LEFT JOIN m_road_category b USING (count_point_id)
LEFT JOIN m_local_authority_ons_code c USING (count_point_id)
LEFT JOIN m_source d USING (count_point_id)
"""
)

VEHICLE_KM_BY_REGION_YEAR_SQL = (
    DISTINCT_CTES
    + ","
    + AUTHORITY_CTES
    + """
, c AS (
  SELECT local_authority_ons_code, year(cdate) AS y,
    CASE WHEN motor IS NOT NULL AND link_length_km IS NOT NULL AND NOT isnan(link_length_km)
         THEN CAST(motor AS DECIMAL(12, 0)) * CAST(link_length_km AS DECIMAL(20, 10)) END AS km
  FROM uvalid
)
SELECT cr.region_name, CAST(c.y AS INTEGER) AS year, CAST(sum(c.km) AS DOUBLE) AS vehicle_km,
  count(c.km) AS rows_used
FROM c LEFT JOIN code_regions cr ON c.local_authority_ons_code = cr.ons_code
GROUP BY cr.region_name, c.y
"""
)


def _category_mean(category: str) -> str:
    cols = [t for _, t, c in VEHICLES if c == category]
    total = " + ".join(f"coalesce(sum(CAST({t} AS BIGINT)), 0)" for t in cols)
    counted = " + ".join(f"count({t})" for t in cols)
    return f"CAST({total} AS DOUBLE) / nullif({counted}, 0) AS {category}"


MEAN_BY_ROAD_AND_VEHICLE_CATEGORY_SQL = f"""
SELECT road_category, {", ".join(_category_mean(c) for c in CATEGORIES)}
FROM traffic_counts GROUP BY road_category
"""

COUNT_DAY_DEVIATION_SQL = DISTINCT_CTES + """
, r AS (
  SELECT *, median(motor) OVER (PARTITION BY count_point_id, direction_of_travel, hour) AS usual
  FROM uvalid WHERE motor IS NOT NULL
),
days AS (
  SELECT count_point_id, cdate AS date, CAST(sum(motor) AS BIGINT) AS motor_vehicles,
    CAST(sum(usual) AS DOUBLE) AS usual_vehicles
  FROM r GROUP BY count_point_id, cdate
)
SELECT *, motor_vehicles / nullif(usual_vehicles, 0) AS ratio,
  count(*) OVER (PARTITION BY count_point_id) - 1 AS other_days
FROM days
"""
