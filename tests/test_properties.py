"""Properties of form over generated leagues (made-up teams and results)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formtable.operators import form
from formtable.operators.appearances import team_appearances

SCHEMA = ("match_id long, competition_id long, season_id long, utc_date string, "
          "home_id long, home_name string, away_id long, away_name string, "
          "full_time_home int, full_time_away int, winner string")

match = st.tuples(
    st.integers(1, 6), st.integers(1, 6), st.integers(0, 4), st.integers(0, 4),
    st.sampled_from(["HOME_TEAM", "AWAY_TEAM", "DRAW", None, "Draw"]),
    st.integers(0, 40))

leagues = st.lists(match, min_size=1, max_size=40)


def to_rows(league):
    rows = []
    for i, (h, a, hg, ag, w, day) in enumerate(league):
        if h == a:
            continue
        rows.append((i + 1, 1, 1, f"2024-01-{1 + day % 28:02d}T{day % 24:02d}:00:00Z",
                     h, f"T{h}", a, f"T{a}", hg, ag, w))
    return rows


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(leagues)
def test_counts_and_percentage_bounds(spark, league):
    rows = to_rows(league)
    if not rows:
        return
    app = team_appearances(spark.createDataFrame(rows, SCHEMA))
    for r in form.venue_form(form.select_recent(app, 5)).collect():
        assert r["wins"] + r["draws"] + r["losses"] <= 5
    for r in form.overall_form_of(app, 5).collect():
        assert 0.0 <= r["pctg"] <= 100.0


@SETTINGS
@given(leagues)
def test_everything_counted_when_n_exceeds_matches(spark, league):
    rows = to_rows(league)
    if not rows:
        return
    app = team_appearances(spark.createDataFrame(rows, SCHEMA))
    totals = form.overall_form_of(app, 1000).agg(
        F.sum("wins"), F.sum("losses"), F.sum("scored"), F.sum("conceded")).first()
    assert totals[0] == totals[1]
    assert totals[2] == totals[3]


@SETTINGS
@given(leagues)
def test_order_and_partitioning_change_nothing(spark, league):
    rows = to_rows(league)
    if not rows:
        return
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(5)
    one = sorted(form.overall_form_of(team_appearances(a), 3).collect())
    two = sorted(form.overall_form_of(team_appearances(b), 3).collect())
    assert one == two
