"""Reference SQL for the staleness alerts, written independently for DuckDB."""

from __future__ import annotations

from formtable.plans.feeds_sql import DECODED_CTE

# Every moment at which an outage may begin, and whether a usable fetch came in time.
STREAM_STALENESS_ALERTS_SQL = "WITH " + DECODED_CTE + """,
moments AS (
  SELECT competition_id, min(requested_at) AS stale_since, NULL AS last_ok_fetch_id, min(requested_at) AS at
  FROM g GROUP BY competition_id
  HAVING min(requested_at) < coalesce(min(requested_at) FILTER (WHERE usable), TIMESTAMPTZ '9999-01-01 00:00:00+00')
  UNION ALL
  SELECT competition_id, requested_at + INTERVAL 7 DAY, max(fetch_id), requested_at
  FROM g WHERE usable GROUP BY competition_id, requested_at)
SELECT competition_id, stale_since, last_ok_fetch_id FROM moments m
WHERE stale_since <= (SELECT max(requested_at) FROM g)
  AND NOT EXISTS (SELECT 1 FROM g WHERE g.usable AND g.competition_id = m.competition_id
                  AND g.requested_at > m.at AND g.requested_at <= m.stale_since)"""
