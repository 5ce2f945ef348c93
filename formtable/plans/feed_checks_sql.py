"""Reference SQL for the checks of fetched feeds, written independently for DuckDB."""

from __future__ import annotations

from formtable.plans.feeds_sql import DECODED_CTE

# Day by day: every date of the window that no usable fetch holds, then runs of neighbouring dates.
FETCH_COVERAGE_GAPS_SQL = "WITH " + DECODED_CTE + """,
days AS (SELECT CAST(unnest(generate_series(DATE '2024-06-30', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
missing AS (
  SELECT c.competition_id, d.day
  FROM (SELECT DISTINCT competition_id FROM feed_fetches) c CROSS JOIN days d
  WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.usable AND g.competition_id = c.competition_id
                    AND d.day BETWEEN try_cast(g.date_from AS DATE) AND try_cast(g.date_to AS DATE))),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY competition_id ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT competition_id, strftime(min(day), '%Y-%m-%d') AS gap_from, strftime(max(day), '%Y-%m-%d') AS gap_to,
       CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY competition_id, run"""
