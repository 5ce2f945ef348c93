"""Reference SQL for the streaming jobs' final results, written independently for DuckDB.

A stream's final stored table equals a batch statement over the whole input.
"""

from __future__ import annotations

from formtable.plans.feeds_sql import FEED_INGEST_SQL
from formtable.plans.reference_sql import CURRENT_CTE, OVERALL_FORM_SQL, kickoff

STREAM_MATCH_STATE_SQL = "WITH " + CURRENT_CTE + """
SELECT match_id, last_updated, status, winner, full_time_home, full_time_away FROM cur"""

STREAM_OVERALL_FORM_SQL = OVERALL_FORM_SQL

STREAM_FETCH_MONITOR_SQL = """
SELECT competition_id, time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start,
       count(*) AS attempts,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures
FROM feed_fetches GROUP BY ALL"""

STREAM_LATE_VERSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT match_id, last_updated, ingested_at FROM fixtures),
p AS (
  SELECT *, {kickoff('last_updated')} AS ev,
         max({kickoff('last_updated')}) OVER (ORDER BY ingested_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS progress
  FROM v)
SELECT match_id, last_updated, ingested_at,
       (epoch_us(progress) - epoch_us(ev)) / 3600000000.0 AS behind_hours
FROM p WHERE (epoch_us(progress) - epoch_us(ev)) / 3600000000.0 > 72"""

STREAM_FEED_INGEST_SQL = FEED_INGEST_SQL
