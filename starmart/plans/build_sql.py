"""Reference SQL (DuckDB dialect) for the warehouse build jobs of
:mod:`starmart.plans.build`: table sizes of a full build and facts per source."""

from __future__ import annotations

from starmart.plans.warehouse_sql import ALL_CTES, AUTHORITY_CTES

BUILD_WAREHOUSE_SQL = (
    ALL_CTES
    + ","
    + AUTHORITY_CTES
    + """
SELECT 'time' AS table_name, count(*) AS row_count FROM time_dim
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'authorities', count(*) FROM authority_dim
UNION ALL SELECT 'roads', count(*) FROM road_dim
UNION ALL SELECT 'weather', count(*) FROM weather_dim
UNION ALL SELECT 'facts', count(*) FROM facts
"""
)

# Facts appended for the NorthEngland source.
APPEND_FACTS_FOR_SOURCE_SQL = ALL_CTES + """
SELECT vehicle_id, time_id, weather_id, road_id, local_authority_ons_code AS authority_ons_code,
  vehicle_count
FROM facts WHERE source = 'NorthEngland'
"""

RESUME_BUILD_AFTER_STOP_SQL = ALL_CTES + """
, sources AS (SELECT DISTINCT source FROM traffic_counts)
SELECT s.source, count(f.vehicle_id) AS fact_rows
FROM sources s LEFT JOIN facts f USING (source)
GROUP BY s.source
"""

WAREHOUSE_KEY_INTEGRITY_SQL = (
    ALL_CTES
    + ","
    + AUTHORITY_CTES
    + """
SELECT 'vehicle_id' AS key, 'vehicles' AS dimension, count(*) AS facts,
  count(*) FILTER (WHERE vehicle_id IS NULL) AS null_keys,
  count(*) FILTER (WHERE vehicle_id IS NOT NULL
                   AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)) AS missing
FROM facts
UNION ALL
SELECT 'time_id', 'time', count(*), count(*) FILTER (WHERE time_id IS NULL),
  count(*) FILTER (WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM time_dim))
FROM facts
UNION ALL
SELECT 'weather_id', 'weather', count(*), count(*) FILTER (WHERE weather_id IS NULL),
  count(*) FILTER (WHERE weather_id IS NOT NULL
                   AND weather_id NOT IN (SELECT weather_id FROM weather_dim))
FROM facts
UNION ALL
SELECT 'road_id', 'roads', count(*), count(*) FILTER (WHERE road_id IS NULL),
  count(*) FILTER (WHERE road_id IS NOT NULL AND road_id NOT IN (SELECT road_id FROM road_dim))
FROM facts
UNION ALL
SELECT 'authority_ons_code', 'authorities', count(*),
  count(*) FILTER (WHERE local_authority_ons_code IS NULL),
  count(*) FILTER (WHERE local_authority_ons_code IS NOT NULL
                   AND local_authority_ons_code NOT IN
                       (SELECT ons_code FROM authority_dim WHERE ons_code IS NOT NULL))
FROM facts
"""
)
