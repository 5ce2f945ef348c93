"""Reference SQL for the unified matches, written independently for DuckDB."""

from __future__ import annotations

from formtable.plans.feeds_sql import FEED_INGEST_SQL
from formtable.plans.reference_sql import CURRENT_CTE, kickoff

_COLUMNS = "competition_id, utc_date, status, last_updated, home_id, away_id, winner, home_goals, away_goals"


def _numbered(source: str) -> str:
    return f"""SELECT *, CAST(k AT TIME ZONE 'UTC' AS DATE) AS day, row_number() OVER (
    PARTITION BY competition_id, home_id, away_id, CAST(k AT TIME ZONE 'UTC' AS DATE) ORDER BY k, match_id) AS place
  FROM (SELECT match_id, {_COLUMNS}, {kickoff('utc_date')} AS k FROM {source})"""


def _pick(column: str) -> str:
    return f"CASE WHEN newer THEN f_{column} ELSE h_{column} END AS {column}"


_NAMES = _COLUMNS.split(", ")
UNIFIED_MATCHES_SQL = "WITH " + CURRENT_CTE + f""",
past AS (SELECT * EXCLUDE (full_time_home, full_time_away), full_time_home AS home_goals, full_time_away AS away_goals FROM cur),
feed AS ({FEED_INGEST_SQL}),
h AS ({_numbered('past')}),
f AS ({_numbered('feed')}),
j AS (
  SELECT h.match_id AS history_id, CAST(f.match_id AS BIGINT) AS feed_id, {', '.join(f'h.{c} AS h_{c}, f.{c} AS f_{c}' for c in _NAMES)},
         h.match_id IS NULL OR coalesce(f.last_updated, '') > coalesce(h.last_updated, '') AS newer
  FROM h FULL JOIN f ON h.competition_id = f.competition_id AND h.home_id = f.home_id AND h.away_id = f.away_id
    AND h.day = f.day AND h.place = f.place)
SELECT history_id, feed_id, {', '.join(map(_pick, _NAMES))} FROM j"""
