"""Reference SQL (DuckDB dialect) for the time-tolerance joins over ``events``
of :mod:`starmart.plans.events`: every in-range pair is formed and the best kept,
which states the answer plainly (the Spark jobs never form the pairs). Gaps are
compared to the microsecond and reported in whole seconds, truncated."""

from __future__ import annotations

_SIDES = """
WITH p AS (
  SELECT row_number() OVER () AS pid, event_id, ts, user_id
  FROM events WHERE event_type = 'purchase'
),
v AS (
  SELECT event_id AS view_event_id, ts AS view_ts, user_id
  FROM events WHERE event_type = 'view'
)
"""

NEAREST_VIEW_FOR_PURCHASE_SQL = _SIDES + """
, dv AS (
  SELECT DISTINCT view_event_id, view_ts, user_id FROM v
  WHERE user_id IS NOT NULL AND view_ts IS NOT NULL
),
pairs AS (
  SELECT p.pid, dv.view_event_id, dv.view_ts,
    abs(epoch_us(dv.view_ts) - epoch_us(p.ts)) AS gap_us
  FROM p JOIN dv ON p.user_id = dv.user_id
   AND abs(epoch_us(dv.view_ts) - epoch_us(p.ts)) < CAST(18000 AS BIGINT) * 1000000
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY gap_us, view_ts, view_event_id)
      AS rn
    FROM pairs) WHERE rn = 1
)
SELECT p.event_id, p.ts, p.user_id, b.view_event_id, b.view_ts,
  b.gap_us // 1000000 AS gap_seconds
FROM p LEFT JOIN best b USING (pid)
"""

VIEWS_WITHIN_BAND_OF_PURCHASE_SQL = _SIDES + """
SELECT p.event_id, p.ts, p.user_id, v.view_event_id, v.view_ts,
  abs(epoch_us(v.view_ts) - epoch_us(p.ts)) // 1000000 AS gap_seconds
FROM p LEFT JOIN v ON p.user_id = v.user_id
 AND abs(epoch_us(v.view_ts) - epoch_us(p.ts)) < CAST(18000 AS BIGINT) * 1000000
"""
