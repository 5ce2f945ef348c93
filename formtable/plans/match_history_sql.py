"""Reference SQL for the match history reports, written independently for DuckDB."""

from __future__ import annotations

from formtable.plans.reference_sql import APPEARANCES_CTE, _overall, _selected, kickoff
from formtable.plans.timelines_sql import ROLLING_FORM_SQL

_FIELDS = ("utc_date", "status", "winner", "full_time_home", "full_time_away")


def _changes(field: str) -> str:
    same = f"({kickoff('a.utc_date')}) IS DISTINCT FROM ({kickoff('b.utc_date')})" if field == "utc_date" \
        else f"a.{field} IS DISTINCT FROM b.{field}"
    return f"""SELECT b.match_id, b.last_updated, '{field}' AS field, CAST(a.{field} AS VARCHAR) AS old_value,
       CAST(b.{field} AS VARCHAR) AS new_value
FROM v a JOIN v b ON a.match_id = b.match_id AND a.place + 1 = b.place WHERE {same}"""


MATCH_CHANGE_LOG_SQL = f"""WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated) AS place
  FROM (SELECT DISTINCT match_id, last_updated, {', '.join(_FIELDS)} FROM fixtures))
""" + "\nUNION ALL ".join(map(_changes, _FIELDS))

_AS_OF = "WHERE kickoff < TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_THEN = APPEARANCES_CTE.replace("FROM fixtures)", "FROM fixtures WHERE ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')")


def _side(appearances: str) -> str:
    return "(WITH " + appearances + _selected(_AS_OF) + "\nSELECT team_id, match_id, venue, outcome FROM sel)"


FORM_RESTATEMENTS_SQL = f"""
WITH p AS {_side(_THEN)},
r AS {_side(APPEARANCES_CTE)},
pf AS (SELECT team_id, count(*) AS n, 100 * (3 * count(*) FILTER (WHERE outcome = 'W')
         + count(*) FILTER (WHERE outcome = 'D')) / (3 * count(*)) AS pctg FROM p GROUP BY team_id),
rf AS (SELECT team_id, count(*) AS n, 100 * (3 * count(*) FILTER (WHERE outcome = 'W')
         + count(*) FILTER (WHERE outcome = 'D')) / (3 * count(*)) AS pctg FROM r GROUP BY team_id)
SELECT team_id, pf.n AS published_played, rf.n AS restated_played, pf.pctg AS published_pctg, rf.pctg AS restated_pctg,
       (SELECT count(*) FROM r WHERE r.team_id = t.team_id AND NOT EXISTS (
          SELECT 1 FROM p WHERE p.team_id = r.team_id AND p.match_id = r.match_id AND p.venue = r.venue)) AS missed
FROM (SELECT team_id FROM pf UNION SELECT team_id FROM rf) t LEFT JOIN pf USING (team_id) LEFT JOIN rf USING (team_id)"""

_NOW = "TIMESTAMPTZ '2025-06-21 00:00:00+00'"
MATCH_PREVIEWS_SQL = "WITH " + APPEARANCES_CTE + _selected(f"WHERE kickoff < {_NOW}") + _overall() + f""",
up AS (
  SELECT match_id, competition_id, {kickoff('utc_date')} AS kickoff, home_id, away_id FROM cur
  WHERE upper(status) IN ('TIMED', 'SCHEDULED') AND {kickoff('utc_date')} >= {_NOW}),
past AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY kickoff DESC, match_id DESC, venue DESC) AS r
  FROM app WHERE kickoff < {_NOW}),
runs AS (SELECT team_id, string_agg(outcome, '' ORDER BY r) AS last5 FROM past WHERE r <= 5 GROUP BY team_id),
met AS (
  SELECT h.match_id, h.kickoff, h.team_id AS a, w.team_id AS b,
         CASE h.outcome WHEN 'W' THEN h.team_id WHEN 'L' THEN w.team_id END AS winner_id
  FROM past h JOIN past w ON h.match_id = w.match_id AND h.venue = 'home' AND w.venue = 'away'),
last AS (
  SELECT up.match_id, arg_max(met.match_id, (met.kickoff, met.match_id)) AS last_meeting_id
  FROM up JOIN met ON (a = home_id AND b = away_id) OR (a = away_id AND b = home_id) GROUP BY up.match_id)
SELECT up.match_id, up.competition_id, up.kickoff, home_id, away_id, h.pctg AS home_pctg, a.pctg AS away_pctg,
       hr.last5 AS home_last5, ar.last5 AS away_last5, last_meeting_id, met.winner_id AS last_meeting_winner_id
FROM up LEFT JOIN overall h ON h.team_id = home_id LEFT JOIN overall a ON a.team_id = away_id
LEFT JOIN runs hr ON hr.team_id = home_id LEFT JOIN runs ar ON ar.team_id = away_id
LEFT JOIN last ON last.match_id = up.match_id LEFT JOIN met ON met.match_id = last_meeting_id"""

FORM_BACKTEST_SQL = f"""WITH r AS ({ROLLING_FORM_SQL}),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) AS rn FROM fixtures) WHERE rn = 1)
SELECT CAST(3 * h.prior_wins + h.prior_draws - 3 * a.prior_wins - a.prior_draws AS INTEGER) AS points_gap, count(*) AS matches,
       count(*) FILTER (WHERE winner = 'HOME_TEAM') AS home_wins, count(*) FILTER (WHERE winner = 'DRAW') AS draws,
       count(*) FILTER (WHERE winner = 'AWAY_TEAM') AS away_wins,
       count(*) FILTER (WHERE winner = 'HOME_TEAM') / count(*) AS home_win_share, avg(full_time_home - full_time_away) AS avg_goal_diff
FROM r h JOIN r a ON h.match_id = a.match_id AND h.venue = 'home' AND a.venue = 'away' JOIN m ON m.match_id = h.match_id
WHERE h.prior_played = 5 AND a.prior_played = 5 GROUP BY points_gap"""
