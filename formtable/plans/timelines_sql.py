"""Reference SQL for the appearance-sequence reports, written independently for DuckDB.

Form at past moments is stated by brute force here: every appearance is paired
with every instant and the latest five are ranked per instant.
"""

from __future__ import annotations

from formtable.plans.reference_sql import APPEARANCES_CTE, _overall, _selected

APP = "WITH " + APPEARANCES_CTE

REST_DAYS_SQL = APP + """
SELECT match_id, venue, team_id, kickoff,
       lag(match_id) OVER w AS previous_match_id,
       (epoch_us(kickoff) - epoch_us(lag(kickoff) OVER w)) / 3600000000.0 AS rest_hours,
       coalesce((epoch_us(kickoff) - epoch_us(lag(kickoff) OVER w)) / 3600000000.0 < 72, false)
         AS congested
FROM app WHERE kickoff IS NOT NULL
WINDOW w AS (PARTITION BY team_id ORDER BY kickoff, match_id, venue)"""

ROLLING_FORM_SQL = APP + """,
p AS (
  SELECT match_id, venue, team_id, kickoff,
    CAST(count(*) OVER w AS INTEGER) AS prior_played,
    CAST(coalesce(sum(CASE WHEN outcome = 'W' THEN 1 ELSE 0 END) OVER w, 0) AS INTEGER)
      AS prior_wins,
    CAST(coalesce(sum(CASE WHEN outcome = 'D' THEN 1 ELSE 0 END) OVER w, 0) AS INTEGER)
      AS prior_draws,
    CAST(coalesce(sum(CASE WHEN outcome = 'L' THEN 1 ELSE 0 END) OVER w, 0) AS INTEGER)
      AS prior_losses
  FROM app WHERE kickoff IS NOT NULL
  WINDOW w AS (PARTITION BY team_id, venue ORDER BY kickoff, match_id
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN prior_played > 0
               THEN 100 * (3 * prior_wins + prior_draws) / (3 * prior_played) END AS prior_pctg
FROM p"""

# Walk each team's sequence from the end: a run is the trailing rows equal to
# the last one; the longest winning run is the largest group of consecutive wins.
CURRENT_STREAKS_SQL = APP + """,
s AS (
  SELECT team_id, outcome,
         row_number() OVER (PARTITION BY team_id
                            ORDER BY kickoff ASC NULLS FIRST, match_id, venue) AS rn,
         count(*) OVER (PARTITION BY team_id) AS n
  FROM app),
last AS (SELECT team_id, outcome AS last_outcome, n FROM s WHERE rn = n),
islands AS (
  SELECT team_id, rn - row_number() OVER (PARTITION BY team_id ORDER BY rn) AS g
  FROM s WHERE outcome = 'W'),
longest AS (
  SELECT team_id, max(c) AS longest_win_run
  FROM (SELECT team_id, g, count(*) AS c FROM islands GROUP BY team_id, g) GROUP BY team_id)
SELECT l.team_id, l.n AS appearances, l.last_outcome,
  CAST(l.n - coalesce((SELECT max(rn) FROM s WHERE s.team_id = l.team_id
                                              AND s.outcome <> l.last_outcome), 0) AS BIGINT)
    AS streak_length,
  CAST(l.n - coalesce((SELECT max(rn) FROM s WHERE s.team_id = l.team_id
                                              AND s.outcome = 'L'), 0) AS BIGINT) AS unbeaten_run,
  CAST(coalesce(g.longest_win_run, 0) AS BIGINT) AS longest_win_run
FROM last l LEFT JOIN longest g USING (team_id)"""

OPPONENT_STRENGTH_SQL = ("WITH " + APPEARANCES_CTE.replace(
    "full_time_home AS goals_for, full_time_away AS goals_against,",
    "full_time_home AS goals_for, full_time_away AS goals_against, away_id AS opponent_id,")
    .replace("full_time_away AS goals_for, full_time_home AS goals_against,",
             "full_time_away AS goals_for, full_time_home AS goals_against, "
             "home_id AS opponent_id,")
    + _selected() + _overall() + """
SELECT o.team_id, o.pctg,
       count(op.pctg) AS opponents_rated,
       avg(op.pctg) AS opponent_pctg,
       o.pctg - avg(op.pctg) + 50 AS adjusted
FROM overall o
LEFT JOIN sel s ON s.team_id = o.team_id
LEFT JOIN overall op ON op.team_id = s.opponent_id
GROUP BY o.team_id, o.pctg""")

FORM_WITH_DETAILS_SQL = APP + _selected() + _overall() + """
SELECT o.team_id, o.pctg, t.tla, t.name AS club_name, c.name AS competition_name,
       a.name AS country
FROM overall o
LEFT JOIN teams t ON t.team_id = o.team_id
LEFT JOIN competitions c ON c.competition_id = t.competition_id
LEFT JOIN areas a ON a.area_id = t.area_id"""


def _as_of(ts: str, name: str) -> str:
    return f""",
{name}_sel AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, venue
                                 ORDER BY kickoff DESC, match_id DESC) AS rk
    FROM app WHERE kickoff < TIMESTAMPTZ '{ts}') WHERE rk <= 5),
{name} AS (
  SELECT team_id, count(*) AS played,
    100 * (3 * count(*) FILTER (WHERE outcome = 'W') + count(*) FILTER (WHERE outcome = 'D'))
      / (3 * count(*)) AS pctg
  FROM {name}_sel GROUP BY team_id)"""


FORM_MOVERS_SQL = (APP + _as_of("2025-03-01 00:00:00+00", "b")
                   + _as_of("2025-06-01 00:00:00+00", "a") + """
SELECT CAST(row_number() OVER (ORDER BY a.pctg - b.pctg DESC, team_id) AS INTEGER) AS rank,
       team_id, b.pctg AS pctg_before, a.pctg AS pctg_after, a.pctg - b.pctg AS change
FROM b JOIN a USING (team_id)
WHERE a.played >= 5 AND b.played >= 5
ORDER BY change DESC, team_id LIMIT 20""")

WEEKLY_FORM_SNAPSHOTS_SQL = APP + """,
t AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-06 00:00:00+00',
                                    TIMESTAMPTZ '2025-06-30 00:00:00+00',
                                    INTERVAL 7 DAYS)) AS week_start),
r AS (
  SELECT * FROM (
    SELECT t.week_start, app.*,
           row_number() OVER (PARTITION BY t.week_start, team_id, venue
                              ORDER BY kickoff DESC, match_id DESC) AS rk
    FROM t JOIN app ON app.kickoff < t.week_start) WHERE rk <= 5)
SELECT week_start, team_id, count(*) AS played,
       count(*) FILTER (WHERE outcome = 'W') AS wins,
       count(*) FILTER (WHERE outcome = 'D') AS draws,
       count(*) FILTER (WHERE outcome = 'L') AS losses,
       100 * (3 * count(*) FILTER (WHERE outcome = 'W') + count(*) FILTER (WHERE outcome = 'D'))
         / (3 * count(*)) AS pctg
FROM r GROUP BY week_start, team_id"""
