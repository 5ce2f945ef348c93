"""Reference SQL for the document jobs, written independently for DuckDB."""

from __future__ import annotations

from formtable.plans.reference_sql import CURRENT_CTE, kickoff

FIXTURES_TO_DOCUMENTS_SQL = "WITH " + CURRENT_CTE + r"""
SELECT competition_id, season_id, strftime(date_trunc('week', """ + kickoff('utc_date') + r"""), '%Y-%m-%d')
         AS date_from, count(*) AS match_count,
       count(*) FILTER (WHERE status = 'FINISHED') AS played,
       min(CASE WHEN regexp_matches(utc_date, '^\d{4}-\d{2}-\d{2}') THEN left(utc_date, 10) END)
         AS first,
       max(CASE WHEN regexp_matches(utc_date, '^\d{4}-\d{2}-\d{2}') THEN left(utc_date, 10) END)
         AS last
FROM cur GROUP BY ALL"""

FEED_SINK_SQL = f"SELECT competition_id, season_id, date_from, match_count FROM ({FIXTURES_TO_DOCUMENTS_SQL})"
