"""Reference SQL (DuckDB dialect) for the delivery jobs of :mod:`starmart.plans.delivery`."""

from __future__ import annotations

from pyspark.sql import types as T

from starmart.plans.reports_sql import CUBE_SELECT, TRAFFIC_CUBE_SQL
from starmart.plans.warehouse_sql import ALL_CTES
from starmart.schema import TRAFFIC_COUNTS_SCHEMA
from starmart.sources.inputs import COUNT_FILE_SCHEMA

_SQL_TYPES = {T.LongType(): "BIGINT", T.IntegerType(): "INTEGER", T.DoubleType(): "DOUBLE"}
_FIELD = '("([^"]|"")*"|[^",][^,]*|)'
_COLUMNS = [
    (n, c.name, _SQL_TYPES.get(c.dataType)) for n, c in enumerate(COUNT_FILE_SCHEMA.fields, 1)
]


def _pattern(kind: str) -> str:
    return "-?[0-9]+" + ("(\\.[0-9]+)?" if kind == "DOUBLE" else "")


# Count lines with their fields, and every fault of these lines.
LINE_CTES = f"""
split AS (
  SELECT *, regexp_full_match(value, '{_FIELD}(,{_FIELD}){{{len(_COLUMNS) - 1}}}') AS whole,
    list_transform(regexp_extract_all(',' || value, ',{_FIELD}', 1),
      lambda f: CASE WHEN starts_with(f, '"')
                     THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM delivery_lines WHERE starts_with(file_name, 'mainData') AND line_number <> 1
),
faults AS (
  SELECT line_id, file_name, CAST(NULL AS VARCHAR) AS column_name, value FROM split WHERE NOT whole
""" + "".join(
    f"""  UNION ALL SELECT line_id, file_name, '{name}', fields[{n}] FROM split
    WHERE whole AND fields[{n}] <> '' AND NOT (regexp_full_match(fields[{n}], '{_pattern(kind)}')
      AND TRY_CAST(fields[{n}] AS {kind}) IS NOT NULL)
"""
    for n, name, kind in _COLUMNS
    if kind
) + ")"

QUARANTINE_DELIVERY_LINES_SQL = "WITH " + LINE_CTES + " SELECT * FROM faults"

_NAMES = ", ".join(f.name for f in TRAFFIC_COUNTS_SCHEMA.fields)
_DATE = (
    "CASE WHEN regexp_matches(count_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND hour BETWEEN 0 AND 23 "
    "THEN CAST(try_strptime(substr(count_date, 1, 10), '%Y-%m-%d') AS DATE) END"
)

# The facts over the counts and reports after the delivery, as the CTE ``facts``.
REFRESHED_CTES = (
    "WITH "
    + LINE_CTES
    + f""",
accepted AS (
  SELECT *, {_DATE} AS day FROM (
    SELECT line_id, replace(replace(file_name, 'mainData', ''), '.csv', '') AS source,
      {", ".join(f"TRY_CAST(nullif(fields[{n}], '') AS {kind or 'VARCHAR'}) AS {name}" for n, name, kind in _COLUMNS)}
    FROM split WHERE whole AND line_id NOT IN (SELECT line_id FROM faults))
),
latest AS (
  SELECT * FROM accepted WHERE day IS NULL
  UNION ALL SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY count_point_id, direction_of_travel, day, hour
                                 ORDER BY line_id DESC) AS n
    FROM accepted WHERE day IS NOT NULL) WHERE n = 1
),
traffic_counts AS (
  SELECT {_NAMES} FROM (SELECT *, {_DATE} AS day FROM main.traffic_counts) c
  WHERE NOT EXISTS (
    FROM latest l WHERE l.day = c.day AND l.hour = c.hour
      AND l.count_point_id IS NOT DISTINCT FROM c.count_point_id
      AND l.direction_of_travel IS NOT DISTINCT FROM c.direction_of_travel)
  UNION ALL SELECT {_NAMES} FROM latest
),
weather_log AS (
  SELECT log_offset, received_at, value FROM main.weather_log
  UNION ALL SELECT line_id, NULL, value FROM delivery_lines WHERE starts_with(file_name, 'weather')
),"""
    + ALL_CTES.removeprefix("WITH ")
)

REFRESH_WAREHOUSE_WITH_DELIVERY_SQL = REFRESHED_CTES + """
SELECT vehicle_id, time_id, weather_id, road_id, local_authority_ons_code AS authority_ons_code,
       vehicle_count
FROM facts
"""
_CELL = "year, road_category, category, description, by_weather"

CUBE_AFTER_DELIVERY_SQL = f"""
SELECT {_CELL}, CAST(sum(b) AS BIGINT) AS facts_before, CAST(sum(a) AS BIGINT) AS facts_after,
  CAST(sum(vb) AS BIGINT) AS vehicles_before, CAST(sum(va) AS BIGINT) AS vehicles_after
FROM (
  SELECT {_CELL}, facts AS b, 0 AS a, vehicles AS vb, NULL AS va FROM ({TRAFFIC_CUBE_SQL})
  UNION ALL SELECT {_CELL}, 0, facts, NULL, vehicles FROM ({REFRESHED_CTES + CUBE_SELECT})
) GROUP BY {_CELL}
"""
