"""Form reports against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from formtable.plans import form_reports as R
from formtable.plans import reference_sql as S
from formtable.plans import views
from tests.compare import assert_same, duck

CASES = [
    ("fixtures_current", R.fixtures_current, S.FIXTURES_CURRENT_SQL),
    ("kickoff_parse", R.kickoff_parse, S.KICKOFF_PARSE_SQL),
    ("competition_filter", R.competition_filter, S.COMPETITION_FILTER_SQL),
    ("trailing_window", R.trailing_window, S.TRAILING_WINDOW_SQL),
    ("recency_rank", R.recency_rank, S.RECENCY_RANK_SQL),
    ("recent_matches", R.recent_matches, S.RECENT_MATCHES_SQL),
    ("home_form_literal", R.home_form_literal, S.HOME_FORM_LITERAL_SQL),
    ("away_form_literal", R.away_form_literal, S.AWAY_FORM_LITERAL_SQL),
    ("overall_form_literal", R.overall_form_literal, S.OVERALL_FORM_LITERAL_SQL),
    ("top_teams_literal", R.top_teams_literal, S.TOP_TEAMS_LITERAL_SQL),
    ("literal_split_teams", R.literal_split_teams, S.LITERAL_SPLIT_TEAMS_SQL),
    ("form_views_sql", views.form_views_sql, S.FORM_VIEWS_SQL_SQL),
    ("team_appearances", R.team_appearances, S.TEAM_APPEARANCES_SQL),
    ("home_form", R.home_form, S.HOME_FORM_SQL),
    ("away_form", R.away_form, S.AWAY_FORM_SQL),
    ("overall_form", R.overall_form, S.OVERALL_FORM_SQL),
    ("points_percentage", R.points_percentage, S.POINTS_PERCENTAGE_SQL),
    ("top_teams", R.top_teams, S.TOP_TEAMS_SQL),
    ("form_by_competition", R.form_by_competition, S.FORM_BY_COMPETITION_SQL),
    ("top_teams_by_competition", R.top_teams_by_competition, S.TOP_TEAMS_BY_COMPETITION_SQL),
    ("form_as_of", R.form_as_of, S.FORM_AS_OF_SQL),
    ("trailing_form", R.trailing_form, S.TRAILING_FORM_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)
