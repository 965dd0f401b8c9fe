"""Reference SQL (DuckDB dialect) for the warehouse building blocks.

Each constant states in plain SQL what a job computes, over the input tables
registered as views under their own names (``traffic_counts``, ``weather_log``,
``local_authorities``, ``ons_regions``, ``events``). The tests run these
statements in DuckDB and compare them with the Spark jobs. They are written for
clarity, not speed: the nearest weather report, for instance, is found by
joining every report in range and keeping the best.

The ``*_CTES`` constants are ``WITH`` lists that the statements build on.
"""

from __future__ import annotations

from starmart.functions.weather_text import WEATHER_LINE_PATTERN
from starmart.schema import VEHICLES

_P = WEATHER_LINE_PATTERN.replace("'", "''")

_VEHICLE_VALUES = ", ".join(f"({i}, '{t}', '{c}')" for i, t, c in VEHICLES)
_COUNT_CASE = (
    "CASE v.vehicle_id "
    + " ".join(f"WHEN {i} THEN w.{t}" for i, t, _ in VEHICLES)
    + " END"
)
MOTOR_TOTAL_SQL = " + ".join(f"CAST({t} AS BIGINT)" for _, t, _ in VEHICLES[1:])

# Count rows with their leading yyyy-MM-dd date (cdate), and the rows that have
# a date and an hour 0-23.
COUNT_CTES = """
dated AS (
  SELECT *,
    CASE WHEN regexp_matches(count_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(substr(count_date, 1, 10), '%Y-%m-%d') AS DATE) END AS cdate
  FROM traffic_counts
),
valid AS (SELECT * FROM dated WHERE cdate IS NOT NULL AND hour BETWEEN 0 AND 23)
"""

# Parsed weather log lines, the measurement candidates, the chosen report per
# authority hour, the weather dimension and the staged measurements.
WEATHER_CTES = f"""
parts AS (
  SELECT log_offset, received_at, value,
    coalesce(regexp_matches(value, '{_P}')
             AND regexp_matches(regexp_extract(value, '{_P}', 4), ':.'), false) AS well_formed,
    regexp_extract(value, '{_P}', 2) AS code,
    regexp_extract(value, '{_P}', 3) AS date_text,
    regexp_extract(value, '{_P}', 4) AS time_text,
    regexp_extract(value, '{_P}', 5) AS conditions
  FROM weather_log
),
parsed AS (
  SELECT log_offset, received_at, code AS local_authority_ons_code,
    CASE WHEN regexp_matches(date_text, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
         THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS report_date,
    CAST(nullif(regexp_extract(time_text, '^([0-9]{{1,2}}):', 1), '') AS INTEGER) AS hour,
    CAST(nullif(regexp_extract(time_text, '^[^:]*:([0-9]{{2}})', 1), '') AS INTEGER) AS minute,
    conditions
  FROM parts WHERE well_formed
),
cand AS (
  SELECT *, CAST(report_date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS time
  FROM parsed
  WHERE conditions NOT IN ('Unknown', 'null') AND report_date IS NOT NULL
    AND hour BETWEEN 0 AND 23
),
chosen AS (
  SELECT local_authority_ons_code, time, conditions AS description FROM (
    SELECT *, row_number() OVER (PARTITION BY local_authority_ons_code, time
                                 ORDER BY coalesce(minute, 99), conditions) AS rn
    FROM cand) WHERE rn = 1
),
weather_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY description) AS BIGINT) AS weather_id, description
  FROM (SELECT DISTINCT conditions AS description FROM parsed
        WHERE conditions NOT IN ('Unknown', 'null'))
),
measurements AS (
  SELECT w.weather_id, c.local_authority_ons_code, c.time, c.description
  FROM chosen c JOIN weather_dim w USING (description)
)
"""

# Distinct (code, count hour) of the fact rows and their nearest measurement.
NEAREST_CTES = """
pairs AS (
  SELECT DISTINCT local_authority_ons_code, cdate + hour * INTERVAL 1 HOUR AS count_time
  FROM valid WHERE local_authority_ons_code IS NOT NULL
),
in_range AS (
  SELECT p.local_authority_ons_code, p.count_time, m.weather_id, m.time AS weather_time,
         m.description,
         CAST(abs(epoch(p.count_time) - epoch(m.time)) AS BIGINT) AS gap_seconds
  FROM pairs p JOIN measurements m
    ON p.local_authority_ons_code = m.local_authority_ons_code
   AND abs(epoch(p.count_time) - epoch(m.time)) < 18000
),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY local_authority_ons_code, count_time
                                 ORDER BY gap_seconds, weather_time) AS rn
    FROM in_range) WHERE rn = 1
),
nearest AS (
  SELECT p.local_authority_ons_code, p.count_time, b.weather_id, b.weather_time,
         b.gap_seconds, b.description
  FROM pairs p LEFT JOIN best b
    ON p.local_authority_ons_code = b.local_authority_ons_code AND p.count_time = b.count_time
)
"""

# Dimensions with dense ids, the wide enriched count rows and the facts.
FACT_CTES = f"""
road_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY road_name NULLS FIRST, road_category NULLS FIRST,
                                 road_type NULLS FIRST) AS BIGINT) AS road_id, *
  FROM (SELECT DISTINCT road_name, road_category, road_type FROM traffic_counts)
),
time_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY year, cdate, hour) AS BIGINT) AS time_id,
         year, CAST(month(cdate) AS INTEGER) AS month, cdate, hour,
         CAST(quarter(cdate) AS INTEGER) AS quarter, strftime(cdate, '%a') AS week_day
  FROM (SELECT DISTINCT year, cdate, hour FROM valid)
),
vehicles AS (
  SELECT * FROM (VALUES {_VEHICLE_VALUES}) v(vehicle_id, type, category)
),
wide AS (
  SELECT v.* EXCLUDE (road_type, year), r.road_id, r.road_type, t.time_id, t.year, t.month,
         t.quarter, t.week_day, n.weather_id, n.description
  FROM valid v
  JOIN road_dim r ON v.road_name = r.road_name AND v.road_category = r.road_category
  JOIN time_dim t ON v.cdate = t.cdate AND v.hour = t.hour
  LEFT JOIN nearest n ON v.local_authority_ons_code = n.local_authority_ons_code
                     AND v.cdate + v.hour * INTERVAL 1 HOUR = n.count_time
  WHERE v.local_authority_ons_code IS NOT NULL
),
facts AS (
  SELECT w.*, v.vehicle_id, v.type AS vehicle_type, v.category,
         CAST({_COUNT_CASE} AS INTEGER) AS vehicle_count
  FROM wide w CROSS JOIN vehicles v
)
"""

ALL_CTES = "WITH " + ",".join([COUNT_CTES, WEATHER_CTES, NEAREST_CTES, FACT_CTES])
WEATHER_ONLY_CTES = "WITH " + WEATHER_CTES
COUNTS_ONLY_CTES = "WITH " + COUNT_CTES

# Authority dimension: authorities matched to regions of the same source.
AUTHORITY_CTES = """
authority_dim AS (
  SELECT a.local_authority_ons_code AS ons_code, a.local_authority_name AS authority_name,
         r.region_name
  FROM local_authorities a JOIN ons_regions r
    ON a.source = r.source AND a.region_ons_code = r.region_ons_code
),
code_regions AS (SELECT DISTINCT ons_code, region_name FROM authority_dim)
"""

PARSE_WEATHER_LOG_SQL = WEATHER_ONLY_CTES + """
SELECT log_offset, received_at, local_authority_ons_code, report_date, hour, minute, conditions
FROM parsed
"""

LOAD_WEATHER_DIMENSION_SQL = WEATHER_ONLY_CTES + "SELECT weather_id, description FROM weather_dim"

STAGE_WEATHER_MEASUREMENTS_SQL = WEATHER_ONLY_CTES + """
SELECT weather_id, local_authority_ons_code, time FROM measurements
"""

LOAD_ROAD_DIMENSION_SQL = ALL_CTES + """
SELECT road_id, road_name, road_category, road_type FROM road_dim
"""

LOAD_TIME_DIMENSION_SQL = ALL_CTES + """
SELECT time_id, year, month, cdate AS "date", hour, quarter, week_day FROM time_dim
"""

LOAD_AUTHORITY_DIMENSION_SQL = "WITH " + AUTHORITY_CTES + """
SELECT ons_code, authority_name, region_name FROM authority_dim
"""

NEAREST_WEATHER_PER_COUNT_HOUR_SQL = ALL_CTES + """
SELECT local_authority_ons_code, count_time, weather_id, weather_time, gap_seconds
FROM nearest
"""

LOAD_TRAFFIC_FACTS_SQL = ALL_CTES + """
SELECT vehicle_id, time_id, weather_id, road_id, local_authority_ons_code AS authority_ons_code,
       vehicle_count
FROM facts
"""
