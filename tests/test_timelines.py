"""Appearance-sequence reports against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from formtable.plans import timelines as T
from formtable.plans import timelines_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("rest_days", T.rest_days, S.REST_DAYS_SQL),
    ("rolling_form", T.rolling_form, S.ROLLING_FORM_SQL),
    ("current_streaks", T.current_streaks, S.CURRENT_STREAKS_SQL),
    ("opponent_strength", T.opponent_strength, S.OPPONENT_STRENGTH_SQL),
    ("form_with_details", T.form_with_details, S.FORM_WITH_DETAILS_SQL),
    ("form_movers", T.form_movers, S.FORM_MOVERS_SQL),
    ("weekly_form_snapshots", T.weekly_form_snapshots, S.WEEKLY_FORM_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)
