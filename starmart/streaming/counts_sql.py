"""Reference SQL (DuckDB dialect) for the count row stream jobs, stated over
the count rows as a table."""

from __future__ import annotations

from starmart.plans.warehouse_sql import (
    COUNT_CTES,
    COUNTS_ONLY_CTES,
    MOTOR_TOTAL_SQL,
    NEAREST_CTES,
    WEATHER_CTES,
)

STREAM_DAILY_TOTALS_BY_AUTHORITY_SQL = COUNTS_ONLY_CTES + f"""
SELECT local_authority_ons_code, cdate AS "date",
  CAST(sum({MOTOR_TOTAL_SQL}) AS BIGINT) AS motor_vehicles, count(*) AS rows
FROM valid
WHERE local_authority_ons_code IS NOT NULL AND {MOTOR_TOTAL_SQL} IS NOT NULL
GROUP BY local_authority_ons_code, cdate
"""

# After one run over everything available: every count row with a code, a date
# and an hour 0-23, with the nearest staged measurement of its authority.
STREAM_FACTS_WITH_WEATHER_SQL = f"""
WITH {COUNT_CTES.strip()},
{WEATHER_CTES.strip()},
{NEAREST_CTES.strip()}
SELECT v.count_point_id, v.direction_of_travel, v.source, v.local_authority_ons_code,
  v.cdate + v.hour * INTERVAL 1 HOUR AS count_time,
  {MOTOR_TOTAL_SQL} AS motor_vehicles, n.description, n.weather_time, n.gap_seconds
FROM valid v LEFT JOIN nearest n
  ON v.local_authority_ons_code = n.local_authority_ons_code
 AND v.cdate + v.hour * INTERVAL 1 HOUR = n.count_time
WHERE v.local_authority_ons_code IS NOT NULL
"""
