"""Reference SQL for the feed reports, written independently for DuckDB.

Bodies are read with DuckDB's JSON functions: a body is a document when it is
not blank and is one valid JSON object; a field whose value has the wrong type
reads as null through ``TRY_CAST``.
"""

from __future__ import annotations

from formtable.plans.reference_sql import kickoff as _kick

DECODED_CTE = r"""f AS (
  SELECT *,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN false
         WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
         ELSE false END AS decoded
  FROM feed_fetches),
b AS (SELECT *, CASE WHEN decoded THEN payload END AS body FROM f),
g AS (
  SELECT *, coalesce(http_status = 200 AND json_type(body, '$.matches') = 'ARRAY', false)
              AS usable
  FROM b)"""


def _int(doc: str, path: str) -> str:
    """An integer field: only a JSON integer counts; text such as "31" reads as null."""
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS INTEGER) END")


def _str(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


FEED_SCAN_SQL = "WITH " + DECODED_CTE + f"""
SELECT fetch_id, decoded,
  CASE WHEN decoded THEN {_int('body', '$.competition.id')} END AS competition_id,
  CASE WHEN decoded THEN {_str('body', '$.competition.code')} END AS competition_code,
  CASE WHEN decoded THEN {_int('body', '$.resultSet.count')} END AS result_count,
  CASE WHEN decoded THEN {_int('body', '$.resultSet.played')} END AS result_played,
  CASE WHEN decoded THEN {_str('body', '$.resultSet.first')} END AS result_first,
  CASE WHEN decoded THEN {_str('body', '$.resultSet.last')} END AS result_last,
  CASE WHEN decoded AND json_type(body, '$.matches') = 'ARRAY'
       THEN CAST(json_array_length(body, '$.matches') AS INTEGER) END AS n_matches
FROM g WHERE payload IS NOT NULL"""

PAYLOAD_QUARANTINE_SQL = "WITH " + DECODED_CTE + r"""
SELECT fetch_id, competition_id, requested_at, reason,
       CAST(coalesce(length(payload), 0) AS INTEGER) AS body_chars
FROM (SELECT *, CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
        WHEN NOT decoded THEN 'malformed'
        WHEN coalesce(json_type(body, '$.matches'), 'NULL') <> 'ARRAY' THEN 'no_matches'
      END AS reason
      FROM g WHERE http_status = 200)
WHERE reason IS NOT NULL"""

RESULTSET_CHECK_SQL = "WITH " + DECODED_CTE + f"""
SELECT fetch_id, competition_id, declared_count, actual_count FROM (
  SELECT fetch_id, competition_id, {_int('body', '$.resultSet.count')} AS declared_count,
         CAST(json_array_length(body, '$.matches') AS INTEGER) AS actual_count
  FROM g WHERE http_status = 200 AND usable)
WHERE declared_count IS NULL OR declared_count <> actual_count"""

FETCH_HEALTH_SQL = "WITH " + DECODED_CTE + """
SELECT competition_id, count(*) AS attempts,
  count(*) FILTER (WHERE http_status = 200) AS ok,
  count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
  count(*) FILTER (WHERE http_status = 429) AS rate_limited,
  count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE http_status <> 200 AND http_status <> 429
                   AND NOT http_status BETWEEN 500 AND 599) AS other_errors,
  count(*) FILTER (WHERE http_status = 200 AND NOT usable) AS unusable,
  max(requested_at) FILTER (WHERE usable) AS last_usable_at,
  coalesce(max(gap), 0.0) AS max_gap_days
FROM (SELECT *, (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (
                   PARTITION BY competition_id ORDER BY requested_at))) / 86400000000.0 AS gap
      FROM g)
GROUP BY competition_id"""

SNAPSHOT_STALENESS_SQL = "WITH " + DECODED_CTE + """,
seen AS (SELECT * FROM g WHERE requested_at <= TIMESTAMPTZ '2025-06-22 12:00:00+00'),
last_ok AS (
  SELECT competition_id, fetch_id AS last_ok_fetch_id, requested_at AS last_ok_at FROM (
    SELECT *, row_number() OVER (PARTITION BY competition_id
                                 ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM seen WHERE usable) WHERE rn = 1)
SELECT c.competition_id, l.last_ok_fetch_id, l.last_ok_at,
       l.last_ok_at IS NULL OR l.last_ok_at <= TIMESTAMPTZ '2025-06-15 12:00:00+00' AS stale
FROM (SELECT DISTINCT competition_id FROM seen) c LEFT JOIN last_ok l USING (competition_id)"""

SNAPSHOT_REFRESH_SQL = "WITH " + DECODED_CTE + """,
c AS (
  SELECT competition_id, fetch_id, requested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY competition_id
                                 ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM g WHERE usable AND requested_at < TIMESTAMPTZ '2025-06-15 00:00:00+00') WHERE rn = 1),
i AS (
  SELECT competition_id, fetch_id, requested_at, usable FROM (
    SELECT *, row_number() OVER (PARTITION BY competition_id
                                 ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM g WHERE requested_at >= TIMESTAMPTZ '2025-06-15 00:00:00+00'
             AND requested_at <= TIMESTAMPTZ '2025-06-22 12:00:00+00') WHERE rn = 1),
d AS (
  SELECT coalesce(c.competition_id, i.competition_id) AS competition_id,
         c.fetch_id AS c_id, c.requested_at AS c_at, i.fetch_id AS i_id,
         i.requested_at AS i_at,
         CASE WHEN c.fetch_id IS NOT NULL
                   AND c.requested_at > TIMESTAMPTZ '2025-06-15 12:00:00+00' THEN 'fresh'
              WHEN coalesce(i.usable, false) THEN 'refreshed'
              WHEN c.fetch_id IS NOT NULL THEN 'kept_stale'
              ELSE 'missing' END AS action
  FROM c FULL JOIN i ON c.competition_id = i.competition_id)
SELECT competition_id,
       CASE WHEN action IN ('fresh', 'kept_stale') THEN c_id
            WHEN action = 'refreshed' THEN i_id END AS snapshot_id,
       CASE WHEN action IN ('fresh', 'kept_stale') THEN c_at
            WHEN action = 'refreshed' THEN i_at END AS fetched_at,
       action
FROM d"""

MATCHES_FLAT_SQL = "WITH " + DECODED_CTE + f""",
e AS (
  SELECT fetch_id, requested_at, unnest(json_extract(body, '$.matches[*]')) AS m
  FROM g WHERE http_status = 200 AND decoded AND json_type(body, '$.matches') = 'ARRAY')
SELECT fetch_id, requested_at, {_int('m', '$.id')} AS match_id,
  {_int('m', '$.competition.id')} AS competition_id,
  {_str('m', '$.competition.code')} AS competition_code,
  {_int('m', '$.season.id')} AS season_id, {_str('m', '$.utcDate')} AS utc_date,
  {_str('m', '$.status')} AS status, {_int('m', '$.matchday')} AS matchday,
  {_str('m', '$.stage')} AS stage, {_str('m', '$.lastUpdated')} AS last_updated,
  {_int('m', '$.homeTeam.id')} AS home_id, {_str('m', '$.homeTeam.name')} AS home_team,
  {_int('m', '$.awayTeam.id')} AS away_id, {_str('m', '$.awayTeam.name')} AS away_team,
  {_str('m', '$.score.winner')} AS winner,
  {_int('m', '$.score.fullTime.home')} AS home_goals,
  {_int('m', '$.score.fullTime.away')} AS away_goals,
  CASE WHEN json_type(m, '$.referees') = 'ARRAY'
       THEN CAST(json_array_length(m, '$.referees') AS INTEGER) END AS n_referees
FROM e WHERE json_type(m) <> 'NULL'"""

FEED_INGEST_SQL = "WITH " + DECODED_CTE + f""",
e AS (
  SELECT fetch_id, requested_at, unnest(json_extract(body, '$.matches[*]')) AS m
  FROM g WHERE http_status = 200 AND decoded AND json_type(body, '$.matches') = 'ARRAY'),
x AS (
  SELECT {_int('m', '$.id')} AS match_id, {_int('m', '$.competition.id')} AS competition_id,
    {_str('m', '$.utcDate')} AS utc_date, {_str('m', '$.status')} AS status,
    {_str('m', '$.lastUpdated')} AS last_updated,
    {_int('m', '$.homeTeam.id')} AS home_id, {_str('m', '$.homeTeam.name')} AS home_team,
    {_int('m', '$.awayTeam.id')} AS away_id, {_str('m', '$.awayTeam.name')} AS away_team,
    {_int('m', '$.score.fullTime.home')} AS home_goals,
    {_int('m', '$.score.fullTime.away')} AS away_goals,
    {_str('m', '$.score.winner')} AS winner, fetch_id, requested_at
  FROM e WHERE json_type(m) <> 'NULL')
SELECT * EXCLUDE (rn, requested_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id
    ORDER BY last_updated DESC NULLS LAST, requested_at DESC NULLS LAST, fetch_id DESC) AS rn
  FROM x WHERE match_id IS NOT NULL) WHERE rn = 1"""


def _elements(where: str) -> str:
    return f""",
e AS (
  SELECT fetch_id, competition_id AS feed_competition, requested_at,
         unnest(json_extract(body, '$.matches[*]')) AS m
  FROM chosen {where}),
x AS (
  SELECT feed_competition, fetch_id, requested_at,
    {_int('m', '$.id')} AS match_id, {_str('m', '$.utcDate')} AS utc_date,
    {_str('m', '$.lastUpdated')} AS last_updated,
    {_int('m', '$.homeTeam.id')} AS home_id, {_str('m', '$.homeTeam.name')} AS home_name,
    {_int('m', '$.awayTeam.id')} AS away_id, {_str('m', '$.awayTeam.name')} AS away_name,
    {_str('m', '$.score.winner')} AS winner,
    {_int('m', '$.score.fullTime.home')} AS full_time_home,
    {_int('m', '$.score.fullTime.away')} AS full_time_away,
    json_type(m) = 'NULL' AS null_element
  FROM e)"""


FEED_FORM_LITERAL_SQL = "WITH " + DECODED_CTE + """,
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY competition_id
                   ORDER BY requested_at DESC, fetch_id DESC) AS rn FROM g WHERE usable)
  WHERE rn = 1)""" + _elements("") + """,
lit AS (
  SELECT feed_competition, 'home' AS venue, home_name AS team, match_id, utc_date, last_updated,
         winner, full_time_home, full_time_away FROM x
  UNION ALL
  SELECT feed_competition, 'away', away_name, match_id, utc_date, last_updated, winner,
         full_time_home, full_time_away FROM x),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed_competition, venue, team
    ORDER BY utc_date DESC NULLS LAST, match_id DESC, last_updated DESC NULLS LAST) AS recency
  FROM lit),
vform AS (
  SELECT feed_competition, venue, team,
    count(*) FILTER (WHERE winner = CASE venue WHEN 'home' THEN 'HOME_TEAM' ELSE 'AWAY_TEAM' END) AS wins,
    count(*) FILTER (WHERE winner = 'DRAW') AS draws,
    count(*) FILTER (WHERE winner = CASE venue WHEN 'home' THEN 'AWAY_TEAM' ELSE 'HOME_TEAM' END) AS losses,
    sum(full_time_home) AS gs, sum(full_time_away) AS gc,
    avg(full_time_home) AS avs, avg(full_time_away) AS avc
  FROM ranked WHERE recency <= 5 GROUP BY feed_competition, venue, team)
SELECT CAST(feed_competition AS BIGINT) AS competition_id, team,
       CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(draws) AS BIGINT) AS draws,
       CAST(sum(losses) AS BIGINT) AS losses, CAST(sum(gs) AS BIGINT) AS scored,
       CAST(sum(gc) AS BIGINT) AS conceded, sum(avs) AS avg_scored, sum(avc) AS avg_conceded,
       pctg
FROM (SELECT *, (300 * wins + draws) / 15 AS pctg FROM vform)
GROUP BY feed_competition, team, pctg"""

REFRESH_AND_PUBLISH_SQL = "WITH " + SNAPSHOT_REFRESH_SQL.split("WITH ", 1)[1].rsplit(
    "SELECT competition_id,", 1)[0].rstrip().rstrip(",") + """,
picked AS (
  SELECT CASE WHEN action IN ('fresh', 'kept_stale') THEN c_id ELSE i_id END AS fetch_id
  FROM d WHERE action <> 'missing'),
chosen AS (SELECT g.* FROM g JOIN picked USING (fetch_id))""" + _elements("") + f""",
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id
    ORDER BY last_updated DESC NULLS LAST, requested_at DESC NULLS LAST, fetch_id DESC) AS rn
    FROM x WHERE NOT null_element AND match_id IS NOT NULL) WHERE rn = 1),
played AS (
  SELECT * FROM cur WHERE winner IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')
    AND full_time_home IS NOT NULL AND full_time_away IS NOT NULL),
app AS (
  SELECT match_id, {_kick('utc_date')} AS kickoff, 'home' AS venue, home_id AS team_id,
         home_name AS team, full_time_home AS gf, full_time_away AS ga,
         CASE winner WHEN 'HOME_TEAM' THEN 'W' WHEN 'DRAW' THEN 'D' ELSE 'L' END AS outcome
  FROM played WHERE home_id IS NOT NULL
  UNION ALL
  SELECT match_id, {_kick('utc_date')}, 'away', away_id, away_name, full_time_away,
         full_time_home,
         CASE winner WHEN 'AWAY_TEAM' THEN 'W' WHEN 'DRAW' THEN 'D' ELSE 'L' END
  FROM played WHERE away_id IS NOT NULL),
sel AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_id, venue
          ORDER BY kickoff DESC NULLS LAST, match_id DESC) AS rk FROM app) WHERE rk <= 5)
SELECT CAST(team_id AS BIGINT) AS team_id,
  arg_max(team, (coalesce(kickoff, TIMESTAMPTZ '0001-01-01 00:00:00+00'), match_id))
    FILTER (WHERE team IS NOT NULL) AS team,
  count(*) FILTER (WHERE outcome = 'W') AS wins, count(*) FILTER (WHERE outcome = 'D') AS draws,
  count(*) FILTER (WHERE outcome = 'L') AS losses,
  CAST(sum(gf) AS BIGINT) AS scored, CAST(sum(ga) AS BIGINT) AS conceded,
  sum(gf) / count(*) AS avg_scored, sum(ga) / count(*) AS avg_conceded,
  100 * (3 * count(*) FILTER (WHERE outcome = 'W') + count(*) FILTER (WHERE outcome = 'D'))
    / (3 * count(*)) AS pctg
FROM sel GROUP BY team_id"""
