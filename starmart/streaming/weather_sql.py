"""Reference SQL (DuckDB dialect) for the weather log stream jobs: what each
returns once the whole log has been read, stated over the log as a table."""

from __future__ import annotations

from starmart.plans.warehouse_sql import WEATHER_CTES

_W = "WITH " + WEATHER_CTES

_REPORT_TIME = (
    "CAST(report_date AS TIMESTAMP) + hour * INTERVAL 1 HOUR"
    " + coalesce(minute, 0) * INTERVAL 1 MINUTE"
)

STREAM_WEATHER_MEASUREMENTS_SQL = _W + """
SELECT local_authority_ons_code, time, description FROM chosen
"""

STREAM_DEDUP_RESENT_LINES_SQL = """
SELECT log_offset, received_at, value, copies FROM (
  SELECT log_offset, received_at, value,
    count(*) OVER (PARTITION BY value) AS copies,
    row_number() OVER (PARTITION BY value ORDER BY received_at, log_offset) AS rn
  FROM weather_log)
WHERE rn = 1
"""

STREAM_LATE_REPORT_MONITOR_SQL = _W + f"""
, t AS (
  SELECT log_offset, epoch_us(received_at) - epoch_us({_REPORT_TIME}) > 3600000000 AS late
  FROM parsed WHERE report_date IS NOT NULL AND hour BETWEEN 0 AND 23
)
SELECT date_trunc('hour', w.received_at) AS window_start, count(*) AS lines,
  count(t.log_offset) AS parsed, count(*) FILTER (WHERE t.late) AS late
FROM weather_log w LEFT JOIN t USING (log_offset)
GROUP BY date_trunc('hour', w.received_at)
"""

STREAM_DAILY_REPORT_COUNTS_SQL = _W + f"""
, t AS (
  SELECT local_authority_ons_code, report_date, received_at, log_offset,
    epoch_us({_REPORT_TIME}) AS rt
  FROM parsed WHERE report_date IS NOT NULL AND hour BETWEEN 0 AND 23
),
m AS (
  SELECT *, max(rt) OVER (ORDER BY received_at, log_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM t
)
SELECT local_authority_ons_code, report_date, count(*) AS reports
FROM m WHERE before IS NULL OR before - rt <= CAST(86400 AS BIGINT) * 1000000
GROUP BY local_authority_ons_code, report_date
"""
