"""Reference SQL (DuckDB dialect) for the weather log jobs of
:mod:`starmart.plans.weather`, building on the parsed lines, candidates,
chosen reports and staged measurements of
:data:`starmart.plans.warehouse_sql.WEATHER_CTES`."""

from __future__ import annotations

from starmart.plans.warehouse_sql import ALL_CTES, AUTHORITY_CTES, WEATHER_CTES

_W = "WITH " + WEATHER_CTES

# Report time of a parsed line: its date at hour:minute (a missing minute is 0).
# Delays are whole seconds, the exact difference truncated toward zero.
_REPORT_TIME = (
    "CAST(report_date AS TIMESTAMP) + hour * INTERVAL 1 HOUR"
    " + coalesce(minute, 0) * INTERVAL 1 MINUTE"
)

QUARANTINE_WEATHER_LINES_SQL = _W + """
, checked AS (
  SELECT p.log_offset, p.value, p.well_formed, p.conditions, q.report_date, q.hour
  FROM parts p LEFT JOIN parsed q USING (log_offset)
)
SELECT log_offset, value, CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN conditions IN ('Unknown', 'null') THEN 'placeholder'
    WHEN report_date IS NULL OR hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_time'
  END AS reason
FROM checked
WHERE NOT well_formed OR conditions IN ('Unknown', 'null') OR report_date IS NULL
   OR hour IS NULL OR hour NOT BETWEEN 0 AND 23
"""

CONFLICTING_WEATHER_REPORTS_SQL = _W + """
SELECT c.local_authority_ons_code, c.time, count(*) AS reports,
  count(DISTINCT c.conditions) AS descriptions, any_value(h.description) AS chosen
FROM cand c JOIN chosen h USING (local_authority_ons_code, time)
GROUP BY c.local_authority_ons_code, c.time
HAVING count(DISTINCT c.conditions) >= 2
"""

LATE_WEATHER_REPORTS_SQL = _W + f"""
, t AS (
  SELECT report_date,
    (epoch_us(received_at) - epoch_us({_REPORT_TIME})) // 1000000 AS delay
  FROM parsed WHERE report_date IS NOT NULL AND hour BETWEEN 0 AND 23
)
SELECT report_date, count(*) AS lines, count(*) FILTER (WHERE delay > 3600) AS late_lines,
  max(delay) AS max_delay_seconds
FROM t GROUP BY report_date
"""

RAIN_EPISODES_BY_AUTHORITY_SQL = _W + """
, r AS (
  SELECT local_authority_ons_code, time,
    CAST(epoch(time) AS BIGINT) // 3600
      - row_number() OVER (PARTITION BY local_authority_ons_code ORDER BY time) AS island
  FROM measurements
  WHERE description IN ('Raining without high winds', 'Raining with high winds')
)
SELECT local_authority_ons_code, min(time) AS start_time, max(time) AS end_time,
  count(*) AS hours
FROM r GROUP BY local_authority_ons_code, island
"""

WEATHER_CONDITION_FREQUENCY_SQL = _W + """
, f AS (
  SELECT description, CAST(year(time) AS INTEGER) AS year, count(*) AS measurements
  FROM measurements GROUP BY description, year(time)
)
SELECT description, year, measurements,
  measurements / sum(measurements) OVER (PARTITION BY year) AS share
FROM f
"""

WEATHER_CONDITION_BY_REGION_SQL = (
    _W
    + ","
    + AUTHORITY_CTES
    + """
, f AS (
  SELECT cr.region_name, m.description, count(*) AS measurements
  FROM measurements m LEFT JOIN code_regions cr ON m.local_authority_ons_code = cr.ons_code
  GROUP BY cr.region_name, m.description
)
SELECT region_name, description, measurements,
  measurements / sum(measurements) OVER (PARTITION BY region_name) AS share
FROM f
"""
)

WEATHER_CANDIDATES_WITHIN_BAND_SQL = ALL_CTES + """
SELECT p.local_authority_ons_code, p.count_time, m.weather_id, m.time AS weather_time,
  CAST(abs(epoch(p.count_time) - epoch(m.time)) AS BIGINT) AS gap_seconds
FROM pairs p LEFT JOIN measurements m
  ON p.local_authority_ons_code = m.local_authority_ons_code
 AND abs(epoch(p.count_time) - epoch(m.time)) < 18000
"""


FILL_WEATHER_FROM_NEIGHBOURS_SQL = ALL_CTES + """
, positions AS (
  SELECT local_authority_ons_code AS code, avg(easting) AS x, avg(northing) AS y
  FROM (SELECT DISTINCT local_authority_ons_code, count_point_id, easting, northing
        FROM traffic_counts WHERE local_authority_ons_code IS NOT NULL)
  GROUP BY ALL HAVING x IS NOT NULL AND y IS NOT NULL
),
unmatched AS (
  SELECT local_authority_ons_code AS own_code, count_time FROM nearest WHERE weather_time IS NULL
),
found AS (
  SELECT u.*, p.code, sqrt((p.x - o.x) * (p.x - o.x) + (p.y - o.y) * (p.y - o.y)) AS distance_m,
    m.time, CAST(abs(epoch(u.count_time) - epoch(m.time)) AS BIGINT) AS gap, m.description
  FROM unmatched u JOIN positions o ON o.code = u.own_code
  JOIN measurements m ON abs(epoch(u.count_time) - epoch(m.time)) < 18000
    AND m.local_authority_ons_code <> u.own_code
  JOIN positions p ON p.code = m.local_authority_ons_code
),
closest AS (
  SELECT * FROM found
  QUALIFY row_number() OVER (PARTITION BY own_code, count_time
                             ORDER BY distance_m, code, gap, time) = 1
)
SELECT u.own_code, u.count_time, b.code, b.distance_m, b.time, b.gap, b.description
FROM unmatched u LEFT JOIN closest b USING (own_code, count_time)
"""
