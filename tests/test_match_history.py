"""Changes, restatements and previews of matches: against reference SQL and on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from formtable.plans import match_history as H
from formtable.plans import match_history_sql as S
from tests.compare import assert_same, duck

CASES = [(H.match_change_log, S.MATCH_CHANGE_LOG_SQL), (H.form_restatements, S.FORM_RESTATEMENTS_SQL),
         (H.match_previews, S.MATCH_PREVIEWS_SQL), (H.form_backtest, S.FORM_BACKTEST_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)


SCHEMA = ("match_id long, competition_id long, season_id long, status string, utc_date string, last_updated string, "
          "home_id long, home_name string, away_id long, away_name string, winner string, full_time_home int, "
          "full_time_away int, ingested_at timestamp")


def table(spark, path, rows):
    """Made-up versions: (match, status, kick-off, last update, home, away, winner, goals, landed)."""
    full = [(m, 1, 1, s, k, u, h, f"T{h}", a, f"T{a}", w, g and g[0], g and g[1], at) for m, s, k, u, h, a, w, g, at in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{path}/fixtures.parquet")
    return str(path)


DAY = dt.datetime(2024, 12, 1)
LATE = dt.datetime(2025, 3, 1)


def test_one_late_row_restates_one_team(spark, tmp_path):
    known = [(m, "FINISHED", f"2024-11-{m:02}T12:00:00Z", "u1", 1 + m % 2, None, "HOME_TEAM", (1, 0), DAY) for m in range(1, 15)]
    rows = known + [(20, "FINISHED", "2024-12-20T12:00:00Z", "u1", 1, None, "AWAY_TEAM", (0, 1), LATE)]
    got = {r.team_id: tuple(r)[1:] for r in H.form_restatements(spark, table(spark, tmp_path / "late", rows)).collect()}
    assert got == {1: (5, 5, 100.0, 80.0, 1), 2: (5, 5, 100.0, 100.0, 0)}
    got = H.form_restatements(spark, table(spark, tmp_path / "known", known)).collect()
    assert all(r.published_pctg == r.restated_pctg and r.missed == 0 for r in got)
    new = [(1, "FINISHED", "2024-11-01", "u1", 3, 4, "DRAW", (0, 0), LATE)]
    got = {tuple(r) for r in H.form_restatements(spark, table(spark, tmp_path / "new", new)).collect()}
    assert got == {(3, None, 1, None, 100 / 3, 1), (4, None, 1, None, 100 / 3, 1)}


def test_changes_between_odd_versions(spark, tmp_path):
    rows = [(1, "TIMED", "2025-01-01T12:00:00Z", "a", 1, 2, None, None, DAY),
            (1, "TIMED", "2025-01-01T14:00:00+02:00", "b", 1, 2, None, None, LATE),  # the same moment
            (1, "FINISHED", "2025-01-01 12:00:00", "c", 1, 2, "DRAW", (0, 0), DAY),
            (1, "FINISHED", "TBD", "d", 1, 2, "draw", (0, 0), DAY), (1, "FINISHED", None, "e", 1, 2, "draw", (0, 0), DAY)]
    got = sorted(tuple(r)[1:] for r in H.match_change_log(spark, table(spark, tmp_path, rows + rows[:3])).collect())
    assert got == [("c", "full_time_away", None, "0"), ("c", "full_time_home", None, "0"), ("c", "status", "TIMED", "FINISHED"),
                   ("c", "winner", None, "DRAW"), ("d", "utc_date", "2025-01-01 12:00:00", "TBD"), ("d", "winner", "DRAW", "draw")]


def test_no_upcoming_match_is_lost(spark, tmp_path):
    rows = [(1, "timed", "2025-06-22", "a", None, 2, None, None, DAY), (2, "SCHEDULED", "2025-06-21T00:00:00Z", "a", 8, 9, None, None, DAY),
            (3, "TIMED", "2025-06-20", "a", 1, 2, None, None, DAY), (4, "FINISHED", "2025-06-01", "a", 2, 3, "AWAY_TEAM", (0, 1), DAY),
            (5, "FINISHED", "2025-06-02", "a", 3, 2, "DRAW", (1, 1), DAY), (6, "TIMED", "2025-06-30", "a", 2, 3, None, None, DAY)]
    got = {r.match_id: tuple(r)[5:] for r in H.match_previews(spark, table(spark, tmp_path, rows)).collect()}
    assert got == {1: (None, 100 / 6, None, "DL", None, None), 2: (None,) * 6, 6: (100 / 6, 400 / 6, "DL", "DW", 5, None)}
