"""Reference SQL for the data-quality reports, written independently for DuckDB."""

from __future__ import annotations

from formtable.plans.reference_sql import CURRENT_CTE, kickoff

FIXTURE_VALIDATION_SQL = f"""
WITH v AS (SELECT DISTINCT match_id, last_updated, utc_date, winner, full_time_home,
                  full_time_away, duration, home_id, away_id, home_name, away_name,
                  competition_code FROM fixtures),
r AS (
  SELECT match_id, last_updated, 'bad_date' AS rule FROM v
   WHERE utc_date IS NOT NULL AND ({kickoff('utc_date')}) IS NULL
  UNION ALL SELECT match_id, last_updated, 'no_date' FROM v WHERE utc_date IS NULL
  UNION ALL SELECT match_id, last_updated, 'bad_winner' FROM v
   WHERE winner IS NOT NULL AND winner NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')
  UNION ALL SELECT match_id, last_updated, 'missing_score' FROM v
   WHERE winner IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')
     AND (full_time_home IS NULL OR full_time_away IS NULL)
  UNION ALL SELECT match_id, last_updated, 'winner_conflict' FROM v
   WHERE full_time_home IS NOT NULL AND full_time_away IS NOT NULL AND duration = 'REGULAR'
     AND ((winner = 'HOME_TEAM' AND full_time_home <= full_time_away)
       OR (winner = 'AWAY_TEAM' AND full_time_away <= full_time_home)
       OR (winner = 'DRAW' AND full_time_home <> full_time_away))
  UNION ALL SELECT match_id, last_updated, 'no_team' FROM v
   WHERE home_id IS NULL OR away_id IS NULL
  UNION ALL SELECT match_id, last_updated, 'no_name' FROM v
   WHERE home_name IS NULL OR away_name IS NULL
  UNION ALL SELECT match_id, last_updated, 'code_case' FROM v
   WHERE competition_code <> upper(competition_code))
SELECT DISTINCT * FROM r"""

LATE_ARRIVALS_SQL = f"""
WITH v AS (SELECT DISTINCT match_id, competition_id, last_updated, ingested_at FROM fixtures),
d AS (
  SELECT *, (epoch_us(ingested_at) - epoch_us({kickoff('last_updated')})) / 3600000000.0
              AS delay_hours,
         max(last_updated) OVER (PARTITION BY match_id) > last_updated AS superseded
  FROM v)
SELECT match_id, competition_id, last_updated, ingested_at, CAST(delay_hours AS DOUBLE)
       AS delay_hours, superseded
FROM d WHERE delay_hours > 48"""

UNKNOWN_TEAMS_SQL = """
WITH s AS (
  SELECT home_id AS team_id, home_name AS name, last_updated, match_id FROM fixtures
  UNION ALL
  SELECT away_id, away_name, last_updated, match_id FROM fixtures)
SELECT team_id, count(*) AS appearances,
       arg_max(name, (last_updated, match_id)) FILTER (WHERE name IS NOT NULL) AS last_name
FROM s WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams
                                                     WHERE team_id IS NOT NULL)
GROUP BY team_id"""

_HISTORY = "WITH " + CURRENT_CTE + f""",
s AS (
  SELECT home_id AS team_id, trim(home_name) AS name, match_id, utc_date FROM cur
  WHERE home_id IS NOT NULL AND home_name IS NOT NULL
  UNION ALL
  SELECT away_id, trim(away_name), match_id, utc_date FROM cur
  WHERE away_id IS NOT NULL AND away_name IS NOT NULL),
hist AS (
  SELECT team_id, name, count(DISTINCT match_id) AS matches,
         min({kickoff('utc_date')}) AS first_kickoff, max({kickoff('utc_date')}) AS last_kickoff
  FROM s GROUP BY team_id, name)"""

TEAM_NAME_HISTORY_SQL = _HISTORY + "\nSELECT * FROM hist"

TEAM_LATEST_NAME_SQL = _HISTORY + """,
feed AS (
  SELECT team_id, name AS feed_name FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id
      ORDER BY last_kickoff DESC NULLS LAST, matches DESC, name COLLATE "C" ASC) AS rn
    FROM hist) WHERE rn = 1)
SELECT coalesce(f.team_id, t.team_id) AS team_id, f.feed_name, t.name AS catalog_name,
       NOT coalesce(lower(trim(f.feed_name)) = lower(trim(t.name)), false) AS differs
FROM feed f FULL JOIN teams t ON f.team_id = t.team_id"""

NAMESAKE_TEAMS_SQL = """
SELECT lower(trim(name)) AS name_key, count(DISTINCT team_id) AS n_teams,
       list_sort(list(DISTINCT team_id)) AS team_ids
FROM teams GROUP BY lower(trim(name)) HAVING count(DISTINCT team_id) >= 2"""
