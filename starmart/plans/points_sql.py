"""Reference SQL (DuckDB dialect) for the analyses of :mod:`starmart.plans.points`."""

from __future__ import annotations

from starmart.plans.counts_sql import (
    COUNT_POINT_REGISTRY_SQL,
    DISTINCT_CTES,
    MEAN_HOURLY_FLOW_PER_POINT_YEAR_SQL,
)

_VERSIONED = ("road_name", "road_category", "road_type", "local_authority_ons_code")


def _day_value(column: str) -> str:
    return f"""
d_{column} AS (
  SELECT count_point_id, cdate, arg_min({column}, (-n, {column})) AS {column}
  FROM (SELECT count_point_id, cdate, {column}, count(*) AS n FROM udated
        WHERE cdate IS NOT NULL AND {column} IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)"""


def _known(column: str) -> str:
    return (
        f"coalesce(last_value({column} IGNORE NULLS) OVER before, "
        f"first_value({column} IGNORE NULLS) OVER after) AS {column}"
    )


ROAD_HISTORY_SQL = f"""{DISTINCT_CTES},
{",".join(_day_value(c) for c in _VERSIONED)},
days AS (SELECT DISTINCT count_point_id, cdate FROM udated WHERE cdate IS NOT NULL),
known AS (
  SELECT count_point_id, cdate, {", ".join(_known(c) for c in _VERSIONED)}
  FROM days {" ".join(f"LEFT JOIN d_{c} USING (count_point_id, cdate)" for c in _VERSIONED)}
  WINDOW before AS (PARTITION BY count_point_id ORDER BY cdate ROWS UNBOUNDED PRECEDING),
    after AS (PARTITION BY count_point_id ORDER BY cdate ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
marked AS (
  SELECT *, row({", ".join(_VERSIONED)}) IS DISTINCT FROM
      lag(row({", ".join(_VERSIONED)})) OVER (PARTITION BY count_point_id ORDER BY cdate)
    OR row_number() OVER (PARTITION BY count_point_id ORDER BY cdate) = 1 AS starts
  FROM known
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY count_point_id ORDER BY cdate) AS version FROM marked
),
versions AS (
  SELECT count_point_id, version, min(cdate) AS valid_from, count(*) AS count_days, {", ".join(_VERSIONED)}
  FROM numbered GROUP BY ALL
)
SELECT count_point_id, valid_from,
  CAST(lead(valid_from) OVER (PARTITION BY count_point_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
  {", ".join(_VERSIONED)}, count_days
FROM versions
"""

NEAREST_POINTS_ON_OTHER_ROADS_SQL = f"""
WITH registry AS ({COUNT_POINT_REGISTRY_SQL}),
places AS (
  SELECT count_point_id, arg_min(row(easting, northing), (-n, easting, northing)) AS place
  FROM (SELECT count_point_id, easting, northing, count(*) AS n
        FROM (SELECT DISTINCT * FROM traffic_counts) GROUP BY ALL)
  GROUP BY ALL
),
points AS (
  SELECT count_point_id, CAST(place[1] AS BIGINT) AS x, CAST(place[2] AS BIGINT) AS y, road_name,
    CASE WHEN upper(trim(road_name)) NOT IN ('C', 'U') THEN upper(trim(road_name)) END AS road
  FROM places JOIN registry USING (count_point_id)
),
pairs AS (
  SELECT a.count_point_id, b.count_point_id AS neighbour_id, b.road_name AS neighbour_road,
    (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS square
  FROM points a JOIN points b
    ON a.count_point_id <> b.count_point_id AND NOT coalesce(a.road = b.road, false)
)
SELECT count_point_id,
  CAST(row_number() OVER (PARTITION BY count_point_id ORDER BY square, neighbour_id) AS INTEGER) AS rank,
  neighbour_id, neighbour_road, sqrt(square) AS distance_m
FROM pairs QUALIFY rank <= 5
"""

ESTIMATE_UNCOUNTED_YEARS_SQL = f"""
WITH flows AS (
  SELECT f.count_point_id, road_category, year, mean_hourly_flow AS flow
  FROM ({MEAN_HOURLY_FLOW_PER_POINT_YEAR_SQL}) f JOIN ({COUNT_POINT_REGISTRY_SQL}) r USING (count_point_id)
  WHERE mean_hourly_flow IS NOT NULL
),
years AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM flows),
growth AS (
  SELECT a.road_category, b.year, sum(b.flow) / sum(a.flow) AS growth
  FROM flows a JOIN flows b ON a.count_point_id = b.count_point_id AND b.year = a.year + 1
  GROUP BY a.road_category, b.year HAVING sum(a.flow) <> 0 AND sum(b.flow) <> 0
),
bases AS (
  SELECT f.count_point_id, y.year, f.road_category,
    arg_min(row(f.year, f.flow), (abs(f.year - y.year), f.year)) AS base
  FROM flows f, years y GROUP BY ALL
)
SELECT count_point_id, CAST(b.year AS INTEGER) AS year, b.road_category, CAST(base[1] AS INTEGER) AS base_year,
  base[2] * coalesce(product(growth) FILTER (g.year > base[1] AND g.year <= b.year), 1)
    / coalesce(product(growth) FILTER (g.year > b.year AND g.year <= base[1]), 1) AS flow
FROM bases b LEFT JOIN growth g ON b.road_category IS NOT DISTINCT FROM g.road_category
GROUP BY count_point_id, b.year, b.road_category, base
"""
