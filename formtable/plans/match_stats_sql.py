"""Reference SQL for the match statistics, written independently for DuckDB.

Same conventions as ``reference_sql``: tables are views under their own names
and each constant is one statement.
"""

from __future__ import annotations

from formtable.plans.reference_sql import APPEARANCES_CTE, CURRENT_CTE, PLAYED_CTE, kickoff

PLAYED = "WITH " + CURRENT_CTE + ",\n" + PLAYED_CTE

VENUE_SPLIT_SQL = PLAYED + """
SELECT competition_id, season_id, count(*) AS matches,
       count(*) FILTER (WHERE winner = 'HOME_TEAM') AS home_wins,
       count(*) FILTER (WHERE winner = 'DRAW') AS draws,
       count(*) FILTER (WHERE winner = 'AWAY_TEAM') AS away_wins,
       CAST(sum(full_time_home) AS BIGINT) AS home_goals,
       CAST(sum(full_time_away) AS BIGINT) AS away_goals,
       count(*) FILTER (WHERE winner = 'HOME_TEAM') / count(*) AS home_win_share
FROM played GROUP BY competition_id, season_id"""

HOME_ADVANTAGE_TREND_SQL = PLAYED + """,
per_season AS (
  SELECT competition_id, season_id, min(season_start) AS season_start, count(*) AS matches,
         avg(CASE WHEN winner = 'HOME_TEAM' THEN 1.0 ELSE 0.0 END)::DOUBLE AS home_win_share,
         avg(CASE WHEN winner = 'DRAW' THEN 1.0 ELSE 0.0 END)::DOUBLE AS draw_share,
         avg(CASE WHEN winner = 'AWAY_TEAM' THEN 1.0 ELSE 0.0 END)::DOUBLE AS away_win_share,
         avg(full_time_home - full_time_away)::DOUBLE AS home_goal_diff
  FROM played GROUP BY competition_id, season_id)
SELECT *,
       lag(season_id) OVER w AS prev_season_id,
       home_win_share - lag(home_win_share) OVER w AS home_win_share_change,
       home_goal_diff - lag(home_goal_diff) OVER w AS home_goal_diff_change
FROM per_season
WINDOW w AS (PARTITION BY competition_id ORDER BY season_start ASC NULLS LAST, season_id)"""

GOALS_BY_COMPETITION_SQL = PLAYED + """
SELECT competition_id, count(*) AS matches,
       CAST(sum(full_time_home + full_time_away) AS BIGINT) AS goals,
       sum(full_time_home + full_time_away) / count(*) AS avg_goals,
       count(*) FILTER (WHERE full_time_home + full_time_away >= 3) / count(*) AS over_2_5_share,
       CAST(max(full_time_home + full_time_away) AS INTEGER) AS max_goals
FROM played GROUP BY competition_id"""

SCORELINE_COUNTS_SQL = PLAYED + """
SELECT competition_id, full_time_home, full_time_away, count(*) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY competition_id) AS share
FROM played GROUP BY competition_id, full_time_home, full_time_away"""

STATUS_SUMMARY_SQL = "WITH " + CURRENT_CTE + """
SELECT competition_id, upper(trim(status)) AS status, count(*) AS matches,
       count(*) FILTER (WHERE winner IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')
                        AND full_time_home IS NOT NULL AND full_time_away IS NOT NULL)
         AS with_result
FROM cur GROUP BY competition_id, upper(trim(status))"""

SEASON_FORM_SQL = "WITH " + APPEARANCES_CTE + """
SELECT season_id, team_id, count(*) AS played,
       count(*) FILTER (WHERE outcome = 'W') AS wins,
       count(*) FILTER (WHERE outcome = 'D') AS draws,
       count(*) FILTER (WHERE outcome = 'L') AS losses,
       CAST(sum(goals_for) AS BIGINT) AS scored,
       CAST(sum(goals_against) AS BIGINT) AS conceded,
       CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_diff,
       3 * count(*) FILTER (WHERE outcome = 'W') + count(*) FILTER (WHERE outcome = 'D') AS points,
       100 * (3 * count(*) FILTER (WHERE outcome = 'W') + count(*) FILTER (WHERE outcome = 'D'))
         / (3 * count(*)) AS pctg
FROM app GROUP BY season_id, team_id"""

_LEAGUE_APP = APPEARANCES_CTE.replace(
    "WHERE winner IN", "WHERE stage = 'REGULAR_SEASON' AND winner IN").replace(
    "SELECT match_id, competition_id, season_id,",
    "SELECT match_id, competition_id, season_id, matchday,")

LEAGUE_TABLE_SQL = "WITH " + _LEAGUE_APP + """,
rec AS (
  SELECT competition_id, season_id, team_id, count(*) AS played,
         count(*) FILTER (WHERE outcome = 'W') AS wins,
         count(*) FILTER (WHERE outcome = 'D') AS draws,
         count(*) FILTER (WHERE outcome = 'L') AS losses,
         CAST(sum(goals_for) AS BIGINT) AS scored,
         CAST(sum(goals_against) AS BIGINT) AS conceded
  FROM app GROUP BY competition_id, season_id, team_id)
SELECT competition_id, season_id, team_id,
       CAST(row_number() OVER (PARTITION BY competition_id, season_id
            ORDER BY 3 * wins + draws DESC, scored - conceded DESC, scored DESC, team_id)
            AS INTEGER) AS position,
       played, wins, draws, losses, scored, conceded, scored - conceded AS goal_diff,
       3 * wins + draws AS points
FROM rec"""

# For each matchday a team played, its totals then and its place among every
# team of the season that had played by then (a correlated count of better
# teams, each compared with its own latest totals).
STANDINGS_PROGRESSION_SQL = "WITH " + _LEAGUE_APP + """,
day AS (
  SELECT competition_id, season_id, matchday, team_id, count(*) AS n,
         sum(CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS pts,
         sum(goals_for - goals_against) AS gd
  FROM app WHERE matchday IS NOT NULL
  GROUP BY competition_id, season_id, matchday, team_id),
run AS (
  SELECT competition_id, season_id, matchday, team_id,
    CAST(sum(n) OVER w AS BIGINT) AS cum_played,
    CAST(sum(pts) OVER w AS BIGINT) AS cum_points,
    CAST(sum(gd) OVER w AS BIGINT) AS cum_goal_diff
  FROM day
  WINDOW w AS (PARTITION BY competition_id, season_id, team_id ORDER BY matchday)),
days AS (SELECT DISTINCT competition_id, season_id, matchday FROM run),
state AS (
  SELECT d.competition_id, d.season_id, d.matchday, r.team_id, r.cum_points, r.cum_goal_diff
  FROM days d JOIN run r
    ON r.competition_id = d.competition_id AND r.season_id = d.season_id
   AND r.matchday = (SELECT max(r2.matchday) FROM run r2
                     WHERE r2.competition_id = d.competition_id AND r2.season_id = d.season_id
                       AND r2.team_id = r.team_id AND r2.matchday <= d.matchday))
SELECT competition_id, season_id, matchday, team_id, cum_played, cum_points, cum_goal_diff,
       CAST(pos AS INTEGER) AS position
FROM (
  SELECT s.competition_id, s.season_id, s.matchday, s.team_id,
         row_number() OVER (PARTITION BY s.competition_id, s.season_id, s.matchday
                            ORDER BY s.cum_points DESC, s.cum_goal_diff DESC, s.team_id) AS pos
  FROM state s) ranked
JOIN run USING (competition_id, season_id, matchday, team_id)"""

HEAD_TO_HEAD_SQL = PLAYED + f"""
SELECT least(home_id, away_id) AS team_a, greatest(home_id, away_id) AS team_b,
       count(*) AS matches,
       count(*) FILTER (WHERE (home_id < away_id AND winner = 'HOME_TEAM')
                           OR (home_id > away_id AND winner = 'AWAY_TEAM')) AS wins_a,
       count(*) FILTER (WHERE winner = 'DRAW') AS draws,
       count(*) FILTER (WHERE (home_id < away_id AND winner = 'AWAY_TEAM')
                           OR (home_id > away_id AND winner = 'HOME_TEAM')) AS wins_b,
       CAST(sum(CASE WHEN home_id < away_id THEN full_time_home ELSE full_time_away END)
            AS BIGINT) AS goals_a,
       CAST(sum(CASE WHEN home_id < away_id THEN full_time_away ELSE full_time_home END)
            AS BIGINT) AS goals_b,
       max({kickoff('utc_date')}) AS last_kickoff
FROM played
WHERE home_id IS NOT NULL AND away_id IS NOT NULL AND home_id <> away_id
GROUP BY least(home_id, away_id), greatest(home_id, away_id)"""

HALFTIME_TURNAROUNDS_SQL = PLAYED + """
SELECT match_id, competition_id, season_id, ht_leader, half_time_home, half_time_away,
       full_time_home, full_time_away, winner,
       CASE WHEN winner = 'DRAW' THEN 'draw' ELSE 'reversed' END AS result
FROM (SELECT *, CASE WHEN half_time_home > half_time_away THEN 'home'
                     WHEN half_time_home < half_time_away THEN 'away' END AS ht_leader
      FROM played WHERE half_time_home IS NOT NULL AND half_time_away IS NOT NULL)
WHERE ht_leader IS NOT NULL
  AND winner <> CASE ht_leader WHEN 'home' THEN 'HOME_TEAM' ELSE 'AWAY_TEAM' END"""

REFEREE_APPEARANCES_SQL = "WITH " + CURRENT_CTE + """
SELECT match_id, competition_id, CAST(position AS INTEGER) AS position,
       ref.id AS referee_id, ref.name AS referee_name, ref.type AS role,
       ref.nationality AS nationality
FROM (SELECT match_id, competition_id,
             generate_subscripts(referees, 1) AS position, unnest(referees) AS ref
      FROM cur WHERE referees IS NOT NULL AND len(referees) > 0)"""

# The referee's name is open in the report, so this checks every other column.
REFEREE_STATS_SQL = PLAYED + """,
refs AS (
  SELECT DISTINCT r.id AS referee_id, p.match_id, p.winner,
         p.full_time_home + p.full_time_away AS goals
  FROM played p, unnest(p.referees) AS t(r)
  WHERE r.type = 'REFEREE' AND r.id IS NOT NULL)
SELECT referee_id, count(*) AS matches,
       count(*) FILTER (WHERE winner = 'HOME_TEAM') AS home_wins,
       count(*) FILTER (WHERE winner = 'DRAW') AS draws,
       count(*) FILTER (WHERE winner = 'AWAY_TEAM') AS away_wins,
       avg(goals) AS avg_goals
FROM refs GROUP BY referee_id"""
