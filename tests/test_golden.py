"""A ten-match mini-league with hand-computed literal and corrected form tables.

The league, the team names and the results are made up for this test. Match 6
is unplayed; in the literal rules it still takes one of Alder's five home
slots, pushing out match 1.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formtable.operators import form
from formtable.operators.appearances import team_appearances
from formtable.plans.form_reports import literal_venue_forms_of

IDS = {"Alder": 1, "Birch": 2, "Cedar": 3, "Dune": 4, "Elm": 5}
MATCHES = [
    (1, "2024-01-01T15:00:00Z", "Alder", "Birch", 9, 0, "HOME_TEAM"),
    (2, "2024-01-08T15:00:00Z", "Alder", "Cedar", 2, 1, "HOME_TEAM"),
    (3, "2024-01-15T15:00:00Z", "Alder", "Birch", 1, 1, "DRAW"),
    (4, "2024-01-22T15:00:00Z", "Alder", "Cedar", 0, 2, "AWAY_TEAM"),
    (5, "2024-01-29T15:00:00Z", "Alder", "Birch", 3, 0, "HOME_TEAM"),
    (6, "2024-02-05T15:00:00Z", "Alder", "Elm", None, None, None),
    (7, "2024-02-12T15:00:00Z", "Birch", "Alder", 1, 2, "AWAY_TEAM"),
    (8, "2024-02-19T15:00:00Z", "Cedar", "Alder", 0, 0, "DRAW"),
    (9, "2024-02-26T15:00:00Z", "Dune", "Birch", 2, 0, "HOME_TEAM"),
    (10, "2024-03-04T15:00:00Z", "Cedar", "Dune", 1, 3, "AWAY_TEAM"),
]

LITERAL_VENUE = {
    ("home", "Alder"): (2, 1, 1, 6, 4, 1.5, 1.0),
    ("home", "Birch"): (0, 0, 1, 1, 2, 1.0, 2.0),
    ("home", "Cedar"): (0, 1, 1, 1, 3, 0.5, 1.5),
    ("home", "Dune"): (1, 0, 0, 2, 0, 2.0, 0.0),
    ("away", "Alder"): (1, 1, 0, 1, 2, 0.5, 1.0),
    ("away", "Birch"): (0, 1, 3, 15, 1, 3.75, 0.25),
    ("away", "Cedar"): (1, 0, 1, 2, 3, 1.0, 1.5),
    ("away", "Dune"): (1, 0, 0, 1, 3, 1.0, 3.0),
    ("away", "Elm"): (0, 0, 0, None, None, None, None),
}
LITERAL_OVERALL = [
    ("Alder", 2, 1, 1, 6, 4, 1.5, 1.0, 40.0667),
    ("Alder", 1, 1, 0, 1, 2, 0.5, 1.0, 20.0667),
    ("Cedar", 1, 0, 1, 2, 3, 1.0, 1.5, 20.0),
    ("Dune", 2, 0, 0, 3, 3, 3.0, 3.0, 20.0),
    ("Birch", 0, 1, 3, 15, 1, 3.75, 0.25, 0.0667),
    ("Cedar", 0, 1, 1, 1, 3, 0.5, 1.5, 0.0667),
    ("Birch", 0, 0, 1, 1, 2, 1.0, 2.0, 0.0),
    ("Elm", 0, 0, 0, None, None, None, None, 0.0),
]
CORRECTED_VENUE = {
    ("home", "Alder"): (3, 1, 1, 15, 4, 3.0, 0.8),
    ("home", "Birch"): (0, 0, 1, 1, 2, 1.0, 2.0),
    ("home", "Cedar"): (0, 1, 1, 1, 3, 0.5, 1.5),
    ("home", "Dune"): (1, 0, 0, 2, 0, 2.0, 0.0),
    ("away", "Alder"): (1, 1, 0, 2, 1, 1.0, 0.5),
    ("away", "Birch"): (0, 1, 3, 1, 15, 0.25, 3.75),
    ("away", "Cedar"): (1, 0, 1, 3, 2, 1.5, 1.0),
    ("away", "Dune"): (1, 0, 0, 3, 1, 3.0, 1.0),
}
CORRECTED_OVERALL = {
    "Dune": (2, 0, 0, 5, 1, 2.5, 0.5, 100.0),
    "Alder": (4, 2, 1, 17, 5, 2.4286, 0.7143, 66.6667),
    "Cedar": (1, 1, 2, 4, 5, 1.0, 1.25, 33.3333),
    "Birch": (0, 1, 4, 2, 17, 0.4, 3.4, 6.6667),
}


def close(got, want):
    if want is None or got is None:
        return got is want
    return abs(got - want) < 1e-4


def same_row(got, want):
    return len(got) == len(want) and all(close(g, w) for g, w in zip(got, want))


@pytest.fixture()
def league(spark):
    rows = [(m, 1, 1, d, d, IDS[h], h, IDS[a], a, hg, ag, w) for m, d, h, a, hg, ag, w in MATCHES]
    return spark.createDataFrame(rows, (
        "match_id long, competition_id long, season_id long, utc_date string, "
        "last_updated string, home_id long, home_name string, away_id long, away_name string, "
        "full_time_home int, full_time_away int, winner string"))


def test_literal_venue_form(league):
    got = {(r["venue"], r["team"]): tuple(r[c] for c in form.VENUE_FORM_COLUMNS[1:])
           for r in literal_venue_forms_of(league).collect()}
    assert got.keys() == LITERAL_VENUE.keys()
    for k, want in LITERAL_VENUE.items():
        assert same_row(got[k], want), (k, got[k], want)


def test_literal_overall_form_in_order(league):
    overall = form.literal_overall_form(literal_venue_forms_of(league), 5)
    got = [tuple(r) for r in overall.orderBy(F.col("pctg").desc(), F.col("team")).collect()]
    assert len(got) == len(LITERAL_OVERALL)
    for g, w in zip(got, LITERAL_OVERALL):
        assert g[0] == w[0] and same_row(g[1:], w[1:]), (g, w)


def test_corrected_venue_form(league):
    selected = form.select_recent(team_appearances(league), 5)
    got = {(r["venue"], r["team"]): tuple(r[c] for c in form.VENUE_FORM_COLUMNS[1:])
           for r in form.venue_form(selected).collect()}
    assert got.keys() == CORRECTED_VENUE.keys()
    for k, want in CORRECTED_VENUE.items():
        assert same_row(got[k], want), (k, got[k], want)


def test_corrected_overall_form(league):
    got = {r["team"]: tuple(r[c] for c in form.OVERALL_COLUMNS[1:])
           for r in form.overall_form_of(team_appearances(league), 5).collect()}
    assert got.keys() == CORRECTED_OVERALL.keys()
    for k, want in CORRECTED_OVERALL.items():
        assert same_row(got[k], want), (k, got[k], want)
