"""Reference SQL (DuckDB dialect) for the fact reports.

Each statement computes a report from the input tables, building on the
fact rows of :mod:`starmart.plans.warehouse_sql` (one row per fact, with its
road, time, vehicle and weather attributes). Means are exact integer sums
divided by the number of non-NULL counts.
"""

from __future__ import annotations

from starmart.plans.warehouse_sql import ALL_CTES, AUTHORITY_CTES

_MEAN = "CAST(sum(vehicle_count) AS DOUBLE) / nullif(count(vehicle_count), 0)"

CATEGORY_BY_WEEKDAY_SQL = ALL_CTES + f"""
SELECT category,
  {", ".join(
      f"CAST(sum(vehicle_count) FILTER (WHERE week_day = '{d}') AS DOUBLE)"
      f" / nullif(count(vehicle_count) FILTER (WHERE week_day = '{d}'), 0) AS {d}"
      for d in ("Fri", "Mon", "Sat", "Sun", "Thu", "Tue", "Wed"))}
FROM facts GROUP BY category
"""

MOTORCYCLES_BY_WEATHER_SQL = ALL_CTES + f"""
SELECT description, {_MEAN} AS motorcycle_count
FROM facts
WHERE vehicle_type = 'two_wheeled_motor_vehicles' AND weather_id IS NOT NULL
GROUP BY description
ORDER BY motorcycle_count DESC NULLS LAST, description
"""

BUSIEST_ROAD_PER_YEAR_SQL = ALL_CTES + f"""
, means AS (
  SELECT year, road_name, {_MEAN} AS vehicles FROM facts
  WHERE road_name IS NOT NULL GROUP BY year, road_name
)
SELECT year, road_name, vehicles FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY vehicles DESC) AS rk
  FROM means WHERE vehicles IS NOT NULL)
WHERE rk = 1 ORDER BY year, road_name
"""

BUSIEST_ROAD_PER_AUTHORITY_SQL = ALL_CTES + f"""
, means AS (
  SELECT local_authority_ons_code AS authority_ons_code, road_name, {_MEAN} AS mean_count
  FROM facts WHERE road_name IS NOT NULL GROUP BY 1, 2
)
SELECT authority_ons_code, road_name, mean_count FROM (
  SELECT *, rank() OVER (PARTITION BY authority_ons_code ORDER BY mean_count DESC) AS rk
  FROM means WHERE mean_count IS NOT NULL)
WHERE rk = 1
"""

PEAK_HOUR_BY_WEEKDAY_SQL = ALL_CTES + f"""
, means AS (
  SELECT week_day, hour, {_MEAN} AS mean_cars FROM facts
  WHERE vehicle_type = 'cars_and_taxis' GROUP BY week_day, hour
)
SELECT week_day, hour, mean_cars FROM (
  SELECT *, rank() OVER (PARTITION BY week_day ORDER BY mean_cars DESC) AS rk
  FROM means WHERE mean_cars IS NOT NULL)
WHERE rk = 1
"""

MONTHLY_TRAFFIC_TREND_SQL = ALL_CTES + f"""
SELECT year, month, category, {_MEAN} AS mean_count, count(*) AS facts
FROM facts GROUP BY year, month, category
"""

QUARTERLY_PROFILE_BY_CATEGORY_SQL = ALL_CTES + f"""
SELECT category,
  {", ".join(
      f"CAST(sum(vehicle_count) FILTER (WHERE quarter = {q}) AS DOUBLE)"
      f" / nullif(count(vehicle_count) FILTER (WHERE quarter = {q}), 0) AS q{q}"
      for q in (1, 2, 3, 4))}
FROM facts GROUP BY category
"""

RAIN_VS_FINE_BY_CATEGORY_SQL = ALL_CTES + """
, g AS (
  SELECT category,
    CAST(sum(vehicle_count) FILTER (WHERE description IN
         ('Raining without high winds', 'Raining with high winds')) AS DOUBLE)
      / nullif(count(vehicle_count) FILTER (WHERE description IN
         ('Raining without high winds', 'Raining with high winds')), 0) AS mean_rain,
    CAST(sum(vehicle_count) FILTER (WHERE description IN
         ('Fine without high winds', 'Fine with high winds')) AS DOUBLE)
      / nullif(count(vehicle_count) FILTER (WHERE description IN
         ('Fine without high winds', 'Fine with high winds')), 0) AS mean_fine
  FROM facts WHERE weather_id IS NOT NULL GROUP BY category
)
SELECT category, mean_rain, mean_fine,
  CASE WHEN mean_fine <> 0 THEN mean_rain / mean_fine END AS ratio
FROM g
"""

WEEKDAY_WEEKEND_RATIO_BY_CATEGORY_SQL = ALL_CTES + """
, g AS (
  SELECT category,
    CAST(sum(vehicle_count) FILTER (WHERE week_day NOT IN ('Sat', 'Sun')) AS DOUBLE)
      / nullif(count(vehicle_count) FILTER (WHERE week_day NOT IN ('Sat', 'Sun')), 0)
      AS mean_weekday,
    CAST(sum(vehicle_count) FILTER (WHERE week_day IN ('Sat', 'Sun')) AS DOUBLE)
      / nullif(count(vehicle_count) FILTER (WHERE week_day IN ('Sat', 'Sun')), 0)
      AS mean_weekend
  FROM facts GROUP BY category
)
SELECT category, mean_weekday, mean_weekend,
  CASE WHEN mean_weekday <> 0 THEN mean_weekend / mean_weekday END AS ratio
FROM g
"""

WEATHER_EFFECT_ON_CYCLING_SQL = ALL_CTES + f"""
, m AS (
  SELECT description, {_MEAN} AS mean_cycles FROM facts
  WHERE vehicle_type = 'pedal_cycles' AND weather_id IS NOT NULL GROUP BY description
)
SELECT m.description, m.mean_cycles,
  CASE WHEN f.mean_cycles <> 0 THEN m.mean_cycles / f.mean_cycles END AS ratio_to_fine
FROM m LEFT JOIN (SELECT mean_cycles FROM m WHERE description = 'Fine without high winds') f
  ON true
"""

WEATHER_MATCH_RATE_SQL = ALL_CTES + """
SELECT source, year, count(*) AS facts, count(weather_id) AS with_weather,
       CAST(count(weather_id) AS DOUBLE) / count(*) AS rate
FROM facts GROUP BY source, year
"""

TOP_ROADS_BY_HGV_PER_YEAR_SQL = ALL_CTES + """
, s AS (
  SELECT year, road_name, CAST(sum(vehicle_count) AS BIGINT) AS hgv_vehicles
  FROM facts WHERE category = 'hgvs' AND road_name IS NOT NULL GROUP BY year, road_name
)
SELECT year, road_name, hgv_vehicles, rk AS rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY hgv_vehicles DESC) AS INTEGER) AS rk
  FROM s WHERE hgv_vehicles IS NOT NULL)
WHERE rk <= 10
"""

TRAFFIC_BY_REGION_AND_YEAR_SQL = ALL_CTES + "," + AUTHORITY_CTES + """
SELECT cr.region_name, f.year, CAST(sum(f.vehicle_count) AS BIGINT) AS vehicles,
       count(*) AS facts
FROM facts f LEFT JOIN code_regions cr ON f.local_authority_ons_code = cr.ons_code
GROUP BY cr.region_name, f.year
"""

VEHICLE_MIX_BY_REGION_SQL = ALL_CTES + "," + AUTHORITY_CTES + """
, per_cat AS (
  SELECT cr.region_name, f.category, CAST(sum(f.vehicle_count) AS BIGINT) AS vehicles
  FROM facts f LEFT JOIN code_regions cr ON f.local_authority_ons_code = cr.ons_code
  GROUP BY cr.region_name, f.category
)
SELECT region_name, category, vehicles,
  CASE WHEN sum(vehicles) OVER (PARTITION BY region_name) <> 0
       THEN vehicles / sum(vehicles) OVER (PARTITION BY region_name) END AS share
FROM per_cat
"""

# The cube over the CTE ``facts``.
CUBE_SELECT = """
SELECT year, road_category, category, description, grouping(description) = 0 AS by_weather,
  count(*) AS facts, CAST(sum(vehicle_count) AS BIGINT) AS vehicles,
  CAST(sum(vehicle_count) AS DOUBLE) / nullif(count(vehicle_count), 0) AS mean_vehicles
FROM facts GROUP BY CUBE (year, road_category, category, description) HAVING count(*) > 0
"""

TRAFFIC_CUBE_SQL = ALL_CTES + CUBE_SELECT
