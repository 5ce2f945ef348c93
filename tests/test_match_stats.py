"""Match statistics and data-quality reports against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from formtable.plans import data_quality as Q
from formtable.plans import data_quality_sql as QS
from formtable.plans import match_stats as M
from formtable.plans import match_stats_sql as MS
from tests.compare import assert_same, duck

CASES = [
    ("venue_split", M.venue_split, MS.VENUE_SPLIT_SQL),
    ("goals_by_competition", M.goals_by_competition, MS.GOALS_BY_COMPETITION_SQL),
    ("home_advantage_trend", M.home_advantage_trend, MS.HOME_ADVANTAGE_TREND_SQL),
    ("scoreline_counts", M.scoreline_counts, MS.SCORELINE_COUNTS_SQL),
    ("status_summary", M.status_summary, MS.STATUS_SUMMARY_SQL),
    ("season_form", M.season_form, MS.SEASON_FORM_SQL),
    ("league_table", M.league_table, MS.LEAGUE_TABLE_SQL),
    ("standings_progression", M.standings_progression, MS.STANDINGS_PROGRESSION_SQL),
    ("head_to_head", M.head_to_head, MS.HEAD_TO_HEAD_SQL),
    ("halftime_turnarounds", M.halftime_turnarounds, MS.HALFTIME_TURNAROUNDS_SQL),
    ("referee_appearances", M.referee_appearances, MS.REFEREE_APPEARANCES_SQL),
    ("referee_stats", lambda s, d: M.referee_stats(s, d).drop("referee_name"),
     MS.REFEREE_STATS_SQL),
    ("fixture_validation", Q.fixture_validation, QS.FIXTURE_VALIDATION_SQL),
    ("late_arrivals", Q.late_arrivals, QS.LATE_ARRIVALS_SQL),
    ("unknown_teams", Q.unknown_teams, QS.UNKNOWN_TEAMS_SQL),
    ("team_name_history", Q.team_name_history, QS.TEAM_NAME_HISTORY_SQL),
    ("team_latest_name", Q.team_latest_name, QS.TEAM_LATEST_NAME_SQL),
    ("namesake_teams", Q.namesake_teams, QS.NAMESAKE_TEAMS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_team_count_within_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in M.approx_team_count(spark, tables_dir).collect()}
    exact = dict(duck(tables_dir).execute("""
        SELECT competition_id, count(DISTINCT t) FROM (
          SELECT competition_id, home_id AS t FROM fixtures
          UNION ALL SELECT competition_id, away_id FROM fixtures) GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_goal_quantiles_within_rank_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = M.approx_goal_quantiles(spark, tables_dir).collect()
    values = {}
    for cid, goals in duck(tables_dir).execute(f"""{MS.PLAYED}
            SELECT competition_id, full_time_home + full_time_away FROM played""").fetchall():
        values.setdefault(cid, []).append(goals)
    assert {r["competition_id"] for r in rows} == values.keys()
    for r in rows:
        v = sorted(values[r["competition_id"]])
        n = len(v)
        assert r["matches"] == n
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"])):
            # Ranks (0-based) holding the returned value must come within 1% of n.
            lo = v.index(got)
            hi = n - 1 - v[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (q, got, lo, hi, n)
