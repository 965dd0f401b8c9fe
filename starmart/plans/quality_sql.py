"""Reference SQL (DuckDB dialect) for the data quality checks of
:mod:`starmart.plans.quality`, over the input tables registered as views."""

from __future__ import annotations

from starmart.plans.warehouse_sql import AUTHORITY_CTES, WEATHER_CTES

_DATE = (
    "CASE WHEN regexp_matches(count_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(count_date, 1, 10), '%Y-%m-%d') AS DATE) END"
)

DEDUPE_COUNT_ROWS_SQL = "SELECT DISTINCT * FROM traffic_counts"

REPEATED_COUNT_ROWS_SQL = """
SELECT count_point_id, direction_of_travel, count_date, hour, source, copies FROM (
  SELECT *, count(*) AS copies FROM traffic_counts GROUP BY ALL
) WHERE copies > 1
"""

ROAD_TYPE_CONFLICTS_SQL = """
SELECT road_name, road_category, count(DISTINCT road_type) AS type_count,
  count(*) AS count_rows
FROM traffic_counts
WHERE road_name IS NOT NULL AND road_category IS NOT NULL
GROUP BY road_name, road_category HAVING count(DISTINCT road_type) >= 2
"""

YEAR_DATE_CONFLICTS_SQL = f"""
SELECT source, count_point_id, cdate AS count_date_day, year, count(*) AS rows
FROM (SELECT *, {_DATE} AS cdate FROM traffic_counts)
WHERE cdate IS NOT NULL AND year <> year(cdate)
GROUP BY source, count_point_id, cdate, year
"""

VALIDATE_COUNT_ROWS_SQL = f"""
WITH known AS (SELECT DISTINCT local_authority_ons_code AS code FROM local_authorities),
r AS (
  SELECT t.*, {_DATE} AS cdate, k.code AS known_code
  FROM traffic_counts t LEFT JOIN known k ON t.local_authority_ons_code = k.code
),
c AS (
  SELECT *, CASE
    WHEN cdate IS NULL THEN 'bad_date'
    WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
    WHEN local_authority_ons_code IS NULL THEN 'missing_authority'
    WHEN known_code IS NULL THEN 'unknown_authority'
    WHEN year IS NULL OR year <> year(cdate) THEN 'year_mismatch'
    WHEN road_name IS NULL OR road_category IS NULL THEN 'missing_road'
  END AS reason
  FROM r
)
SELECT count_point_id, direction_of_travel, count_date, hour, local_authority_ons_code, source,
  reason
FROM c WHERE reason IS NOT NULL
"""

ORPHAN_AUTHORITY_CODES_SQL = (
    "WITH "
    + WEATHER_CTES
    + ","
    + AUTHORITY_CTES
    + """
, fc AS (
  SELECT local_authority_ons_code AS code, count(*) AS n FROM traffic_counts
  WHERE local_authority_ons_code IS NOT NULL GROUP BY 1
),
fl AS (
  SELECT local_authority_ons_code AS code, count(*) AS n FROM parsed
  WHERE local_authority_ons_code IS NOT NULL GROUP BY 1
),
used AS (
  SELECT coalesce(fc.code, fl.code) AS code, coalesce(fc.n, 0) AS count_rows,
    coalesce(fl.n, 0) AS weather_lines
  FROM fc FULL JOIN fl ON fc.code = fl.code
)
SELECT code, count_rows, weather_lines FROM used
WHERE code NOT IN (SELECT ons_code FROM authority_dim WHERE ons_code IS NOT NULL)
"""
)

AUTHORITIES_WITHOUT_REGION_SQL = """
SELECT a.local_authority_ons_code, a.local_authority_name, a.region_ons_code, a.source,
  coalesce(EXISTS (SELECT 1 FROM ons_regions o
                   WHERE o.region_ons_code = a.region_ons_code AND o.source <> a.source),
           false) AS in_other_source
FROM local_authorities a
WHERE NOT EXISTS (SELECT 1 FROM ons_regions r
                  WHERE r.source = a.source AND r.region_ons_code = a.region_ons_code)
"""

# Rows of a determinant's groups without the commonest value of the dependent column;
# column numbers in alphabetical order, single columns as pairs of a column with itself.
COLUMN_DEPENDENCIES_SQL = """
WITH numbered AS (
  SELECT row_number() OVER () AS row_id, count_point_id, direction_of_travel, year,
    count_date, hour, local_authority_ons_code, road_name, road_category, road_type,
    start_junction_road_name, end_junction_road_name, easting, northing, latitude + 0 AS latitude,
    longitude + 0 AS longitude, link_length_km + 0 AS link_length_km,
    link_length_miles + 0 AS link_length_miles, source
  FROM traffic_counts
), cells AS (
  SELECT row_id, name, nullif(value, '(null)') AS value
  FROM (UNPIVOT (SELECT row_id, coalesce(CAST(COLUMNS(* EXCLUDE row_id) AS VARCHAR), '(null)')
                 FROM numbered) ON COLUMNS(* EXCLUDE row_id) INTO NAME name VALUE value)
), total AS (
  SELECT count(*) / 100 AS allowed FROM traffic_counts
), counted AS (
  SELECT a.name AS column_1, b.name AS column_2, c.name AS dependent,
    a.value AS value_1, b.value AS value_2, count(*) AS n
  FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.name <= b.name
  JOIN cells c ON a.row_id = c.row_id AND c.name NOT IN (a.name, b.name)
  GROUP BY a.name, b.name, c.name, a.value, b.value, c.value
), missed AS (
  SELECT column_1, column_2, dependent, sum(exceptions) AS exceptions
  FROM (SELECT column_1, column_2, dependent, sum(n) - max(n) AS exceptions
        FROM counted GROUP BY column_1, column_2, dependent, value_1, value_2)
  GROUP BY column_1, column_2, dependent
), held AS (
  SELECT missed.* FROM missed, total WHERE exceptions <= allowed
)
SELECT column_1, nullif(column_2, column_1) AS column_2, dependent,
  CAST(exceptions AS BIGINT) AS exceptions
FROM held
WHERE column_1 = column_2 OR NOT EXISTS (
  SELECT 1 FROM held one
  WHERE one.column_1 = one.column_2 AND one.dependent = held.dependent
    AND one.column_1 IN (held.column_1, held.column_2))
"""
