"""Reference SQL for the upkeep jobs: the stored table equals current matches."""

from __future__ import annotations

from formtable.plans.reference_sql import CURRENT_CTE

FIXTURES_UPSERT_SQL = "WITH " + CURRENT_CTE + """
SELECT match_id, last_updated, status, winner, full_time_home, full_time_away, ingested_at
FROM cur"""
