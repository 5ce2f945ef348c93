"""Reference SQL for the reports, written independently for DuckDB.

Each constant states, in plain SQL over the tables registered as views under
their own names (``fixtures``, ``feed_fetches``, ``teams``, ...), what one
report returns. The tests run them in DuckDB and compare with the Spark
reports. Shared pieces (current matches, kick-off parsing, appearances) are
common table expressions composed below; each constant is one statement.
Timestamps are ``TIMESTAMPTZ`` and DuckDB runs with ``TimeZone = 'UTC'``.
"""

from __future__ import annotations

# Kick-off text to a UTC instant; the accepted shapes of the feed.
KICKOFF_EXPR = """CASE
  WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
    THEN try_cast({s} AS TIMESTAMPTZ)
  WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN try_cast({s} || '+00:00' AS TIMESTAMPTZ)
  WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
    THEN try_cast({s} || ' 00:00:00+00:00' AS TIMESTAMPTZ)
END"""


def kickoff(s: str) -> str:
    return KICKOFF_EXPR.format(s=s)


CURRENT_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) AS rn
    FROM fixtures) WHERE rn = 1)"""

PLAYED_CTE = """played AS (
  SELECT * FROM cur
  WHERE winner IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')
    AND full_time_home IS NOT NULL AND full_time_away IS NOT NULL)"""

APPEARANCES_CTE = CURRENT_CTE + ",\n" + PLAYED_CTE + f""",
app AS (
  SELECT match_id, competition_id, season_id, {kickoff('utc_date')} AS kickoff,
         'home' AS venue, home_id AS team_id, home_name AS team,
         full_time_home AS goals_for, full_time_away AS goals_against,
         CASE winner WHEN 'HOME_TEAM' THEN 'W' WHEN 'DRAW' THEN 'D' ELSE 'L' END AS outcome
  FROM played WHERE home_id IS NOT NULL
  UNION ALL
  SELECT match_id, competition_id, season_id, {kickoff('utc_date')} AS kickoff,
         'away' AS venue, away_id AS team_id, away_name AS team,
         full_time_away AS goals_for, full_time_home AS goals_against,
         CASE winner WHEN 'AWAY_TEAM' THEN 'W' WHEN 'DRAW' THEN 'D' ELSE 'L' END AS outcome
  FROM played WHERE away_id IS NOT NULL)"""

LITERAL_RANKED_CTE = """lit AS (
  SELECT 'home' AS venue, home_name AS team, match_id, utc_date, last_updated, winner,
         full_time_home, full_time_away FROM fixtures
  UNION ALL
  SELECT 'away' AS venue, away_name AS team, match_id, utc_date, last_updated, winner,
         full_time_home, full_time_away FROM fixtures),
ranked AS (
  SELECT venue, team,
         CAST(row_number() OVER (PARTITION BY venue, team
                                 ORDER BY utc_date DESC NULLS LAST, match_id DESC,
                                          last_updated DESC NULLS LAST) AS INTEGER)
           AS recency,
         match_id, utc_date, winner, full_time_home, full_time_away
  FROM lit)"""

LITERAL_VENUE_CTE = LITERAL_RANKED_CTE + """,
vform AS (
  SELECT venue, team,
    count(*) FILTER (WHERE winner = CASE venue WHEN 'home' THEN 'HOME_TEAM' ELSE 'AWAY_TEAM' END) AS wins,
    count(*) FILTER (WHERE winner = 'DRAW') AS draws,
    count(*) FILTER (WHERE winner = CASE venue WHEN 'home' THEN 'AWAY_TEAM' ELSE 'HOME_TEAM' END) AS losses,
    CAST(sum(full_time_home) AS BIGINT) AS goals_scored,
    CAST(sum(full_time_away) AS BIGINT) AS goals_conceded,
    avg(full_time_home) AS avg_scored,
    avg(full_time_away) AS avg_conceded
  FROM ranked WHERE recency <= 5 GROUP BY venue, team)"""

LITERAL_OVERALL_CTE = LITERAL_VENUE_CTE + """,
overall AS (
  SELECT team, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(draws) AS BIGINT) AS draws,
         CAST(sum(losses) AS BIGINT) AS losses, CAST(sum(goals_scored) AS BIGINT) AS scored,
         CAST(sum(goals_conceded) AS BIGINT) AS conceded, sum(avg_scored) AS avg_scored,
         sum(avg_conceded) AS avg_conceded, pctg
  FROM (SELECT *, (300 * wins + draws) / 15 AS pctg FROM vform)
  GROUP BY team, pctg)"""


def _selected(where: str = "", by: str = "") -> str:
    keys = f"{by}, " if by else ""
    return f""",
sel AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys}team_id, venue
                                 ORDER BY kickoff DESC NULLS LAST, match_id DESC) AS rk
    FROM app {where}) WHERE rk <= 5)"""


def _overall(by: str = "", source: str = "sel") -> str:
    keys = f"{by}, " if by else ""
    return f""",
overall AS (
  SELECT {keys}team_id,
    arg_max(team, (coalesce(kickoff, TIMESTAMPTZ '0001-01-01 00:00:00+00'), match_id))
      FILTER (WHERE team IS NOT NULL) AS team,
    count(*) FILTER (WHERE outcome = 'W') AS wins,
    count(*) FILTER (WHERE outcome = 'D') AS draws,
    count(*) FILTER (WHERE outcome = 'L') AS losses,
    CAST(sum(goals_for) AS BIGINT) AS scored,
    CAST(sum(goals_against) AS BIGINT) AS conceded,
    sum(goals_for) / count(*) AS avg_scored,
    sum(goals_against) / count(*) AS avg_conceded,
    100 * (3 * count(*) FILTER (WHERE outcome = 'W') + count(*) FILTER (WHERE outcome = 'D'))
      / (3 * count(*)) AS pctg
  FROM {source} GROUP BY {keys}team_id)"""


def _venue_form(venue: str) -> str:
    return "WITH " + APPEARANCES_CTE + _selected(f"WHERE venue = '{venue}'") + """
SELECT team_id,
  arg_max(team, (coalesce(kickoff, TIMESTAMPTZ '0001-01-01 00:00:00+00'), match_id))
    FILTER (WHERE team IS NOT NULL) AS team,
  count(*) FILTER (WHERE outcome = 'W') AS wins,
  count(*) FILTER (WHERE outcome = 'D') AS draws,
  count(*) FILTER (WHERE outcome = 'L') AS losses,
  CAST(sum(goals_for) AS BIGINT) AS goals_scored,
  CAST(sum(goals_against) AS BIGINT) AS goals_conceded,
  sum(goals_for) / count(*) AS avg_scored,
  sum(goals_against) / count(*) AS avg_conceded
FROM sel GROUP BY team_id"""


FIXTURES_CURRENT_SQL = "WITH " + CURRENT_CTE + "\nSELECT * FROM cur"

KICKOFF_PARSE_SQL = f"""
SELECT DISTINCT match_id, last_updated, utc_date, {kickoff('utc_date')} AS kickoff
FROM fixtures"""

COMPETITION_FILTER_SQL = """
SELECT match_id, last_updated, competition_id, competition_code
FROM fixtures WHERE upper(trim(competition_code)) IN ('HLX')"""

TRAILING_WINDOW_SQL = f"""
SELECT match_id, last_updated, utc_date, '2024-06-30' AS date_from, '2025-06-30' AS date_to
FROM fixtures
WHERE CAST(({kickoff('utc_date')}) AT TIME ZONE 'UTC' AS DATE)
      BETWEEN DATE '2024-06-30' AND DATE '2025-06-30'"""

RECENCY_RANK_SQL = "WITH " + LITERAL_RANKED_CTE + "\nSELECT * FROM ranked"

RECENT_MATCHES_SQL = "WITH " + LITERAL_RANKED_CTE + "\nSELECT * FROM ranked WHERE recency <= 5"

HOME_FORM_LITERAL_SQL = "WITH " + LITERAL_VENUE_CTE + """
SELECT team, wins, draws, losses, goals_scored, goals_conceded, avg_scored, avg_conceded
FROM vform WHERE venue = 'home'"""

AWAY_FORM_LITERAL_SQL = "WITH " + LITERAL_VENUE_CTE + """
SELECT team, wins, draws, losses, goals_scored, goals_conceded, avg_scored, avg_conceded
FROM vform WHERE venue = 'away'"""

OVERALL_FORM_LITERAL_SQL = "WITH " + LITERAL_OVERALL_CTE + "\nSELECT * FROM overall"

TOP_TEAMS_LITERAL_SQL = "WITH " + LITERAL_OVERALL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY pctg DESC, team ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM overall ORDER BY pctg DESC, team ASC NULLS FIRST LIMIT 100"""

LITERAL_SPLIT_TEAMS_SQL = "WITH " + LITERAL_VENUE_CTE + """
SELECT h.team, (300 * h.wins + h.draws) / 15 AS pctg_home_row,
       (300 * a.wins + a.draws) / 15 AS pctg_away_row
FROM (SELECT * FROM vform WHERE venue = 'home') h
JOIN (SELECT * FROM vform WHERE venue = 'away') a ON h.team IS NOT DISTINCT FROM a.team
WHERE (300 * h.wins + h.draws) / 15 <> (300 * a.wins + a.draws) / 15"""

FORM_VIEWS_SQL_SQL = "WITH " + LITERAL_VENUE_CTE + """
SELECT venue, team, wins, draws, losses, goals_scored, goals_conceded, avg_scored, avg_conceded
FROM vform"""

TEAM_APPEARANCES_SQL = "WITH " + APPEARANCES_CTE + "\nSELECT * FROM app"

HOME_FORM_SQL = _venue_form("home")
AWAY_FORM_SQL = _venue_form("away")

OVERALL_FORM_SQL = "WITH " + APPEARANCES_CTE + _selected() + _overall() + "\nSELECT * FROM overall"

POINTS_PERCENTAGE_SQL = "WITH " + APPEARANCES_CTE + _selected() + """
SELECT venue, team_id, wins, draws, played, (300 * wins + draws) / 15 AS pctg_literal,
       100 * (3 * wins + draws) / (3 * played) AS pctg_corrected
FROM (SELECT venue, team_id,
        count(*) FILTER (WHERE outcome = 'W') AS wins,
        count(*) FILTER (WHERE outcome = 'D') AS draws,
        count(*) AS played
      FROM sel GROUP BY venue, team_id)"""

TOP_TEAMS_SQL = "WITH " + APPEARANCES_CTE + _selected() + _overall() + """
SELECT CAST(row_number() OVER (ORDER BY pctg DESC, team_id) AS INTEGER) AS rank,
       team_id, team, wins + draws + losses AS played, pctg
FROM overall ORDER BY pctg DESC, team_id LIMIT 100"""

FORM_BY_COMPETITION_SQL = ("WITH " + APPEARANCES_CTE + _selected(by="competition_id")
                           + _overall(by="competition_id") + "\nSELECT * FROM overall")

TOP_TEAMS_BY_COMPETITION_SQL = ("WITH " + APPEARANCES_CTE + _selected(by="competition_id")
                                + _overall(by="competition_id") + """
SELECT * FROM (
  SELECT competition_id,
         CAST(row_number() OVER (PARTITION BY competition_id
                                 ORDER BY pctg DESC, wins + draws + losses DESC, team_id)
              AS INTEGER) AS rank,
         team_id, wins + draws + losses AS played, pctg
  FROM overall) WHERE rank <= 3""")

FORM_AS_OF_SQL = ("WITH " + APPEARANCES_CTE
                  + _selected("WHERE kickoff < TIMESTAMPTZ '2025-01-01 00:00:00+00'")
                  + _overall() + "\nSELECT * FROM overall")

TRAILING_FORM_SQL = ("WITH " + APPEARANCES_CTE.replace(
    "WHERE winner IN", "WHERE upper(trim(competition_code)) IN ('HLX') AND winner IN")
    + _selected("WHERE CAST(kickoff AT TIME ZONE 'UTC' AS DATE) "
                "BETWEEN DATE '2024-06-30' AND DATE '2025-06-30'")
    + _overall() + "\nSELECT * FROM overall")
