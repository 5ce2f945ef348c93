"""Network ratings against a direct solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from formtable.plans.inputs import played_matches
from formtable.plans.network_rating import network_ratings, points_taken, team_network_rating


def solved(matches):
    """Ratings from ``(home, away, winner)`` by solving the equations at once."""
    teams = sorted({t for m in matches for t in m[:2]})
    place = {t: i for i, t in enumerate(teams)}
    took = np.zeros((len(teams), len(teams)))
    for home, away, winner in matches:
        h, a = place[home], place[away]
        took[h, a] += {"HOME_TEAM": 3, "DRAW": 1}.get(winner, 0)
        took[a, h] += {"AWAY_TEAM": 3, "DRAW": 1}.get(winner, 0)
    share = took / np.maximum(took.sum(axis=0), 1)
    return dict(zip(teams, np.linalg.solve(np.eye(len(teams)) - 0.85 * share, np.full(len(teams), 0.15))))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_within_a_millionth_of_the_solution(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    matches = [(r.home_id, r.away_id, r.winner) for r in played_matches(spark, tables_dir).collect()
               if r.home_id is not None and r.away_id is not None and r.home_id != r.away_id]
    want = solved(matches)
    got = {r.team_id: r for r in team_network_rating(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[t].rating / want[t] - 1) < 1e-6 for t in want)
    assert sum(r.matches for r in got.values()) == 2 * len(matches)
    assert min(r.rating for r in got.values()) >= 0.15 and np.mean([r.rating for r in got.values()]) <= 1 + 1e-9


def test_chains_circles_and_groups_that_never_met(spark):
    # 1 beat 2 beat 3 and so on; 20 to 22 beat each other in a circle; 30 and 31 only drew.
    matches = [(i, i + 1, "HOME_TEAM") for i in range(1, 12)] + [(20, 21, "HOME_TEAM"), (21, 22, "HOME_TEAM"), (20, 22, "AWAY_TEAM")]
    matches += [(30, 31, "DRAW")] * 2
    rows = spark.createDataFrame(matches, "home_id long, away_id long, winner string")
    teams = spark.createDataFrame([(t,) for t in solved(matches)], "team_id long")
    got = {r.team_id: r.rating for r in network_ratings(teams, points_taken(rows)).collect()}
    want = solved(matches)
    assert got.keys() == want.keys() and all(abs(got[t] / want[t] - 1) < 1e-6 for t in want)
    assert network_ratings(teams.limit(0), points_taken(rows.limit(0))).count() == 0
