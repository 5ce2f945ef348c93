"""Reference SQL for the upkeep of stored feeds, written independently for DuckDB."""

from __future__ import annotations

from formtable.plans.feeds_sql import DECODED_CTE, FEED_INGEST_SQL

FEED_RETENTION_SQL = "WITH " + DECODED_CTE + f""",
served AS (SELECT fetch_id, count(*) AS n FROM ({FEED_INGEST_SQL}) GROUP BY fetch_id),
latest AS (SELECT arg_max(fetch_id, (requested_at, fetch_id)) AS fetch_id FROM g WHERE usable GROUP BY competition_id)
SELECT fetch_id, competition_id, usable, coalesce(n, 0) AS matches_served,
       n IS NOT NULL OR fetch_id IN (SELECT fetch_id FROM latest) AS keep
FROM g LEFT JOIN served USING (fetch_id)"""
