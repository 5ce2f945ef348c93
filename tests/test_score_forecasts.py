"""Score forecasts against a plain solution of the same balance, and chances against sums over all scores."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from formtable.functions.kickoff import parse_kickoff
from formtable.plans import score_forecasts as forecasts
from formtable.plans.inputs import played_matches
from formtable.plans.match_history import match_previews
from formtable.plans.score_forecasts import goals_expected, result_chances, score_forecasts, team_strengths
from formtable.session import checkpointed


def solved(matches, home_mean, away_mean):
    """Attacks and defences by balancing one team after the other until nothing moves."""
    games = defaultdict(list)
    for home, away, home_goals, away_goals in matches:
        games[home].append((away, home_mean, home_goals, away_mean, away_goals))
        games[away].append((home, away_mean, away_goals, home_mean, home_goals))
    attack, defence = dict.fromkeys(games, 1.0), dict.fromkeys(games, 1.0)
    for _ in range(5000):
        before = dict(defence)
        for team, own in games.items():
            attack[team] = (1 + sum(g[2] for g in own)) / (1 + sum(g[1] * defence[g[0]] for g in own))
        for team, own in games.items():
            defence[team] = (1 + sum(g[4] for g in own)) / (1 + sum(g[3] * attack[g[0]] for g in own))
        if max(abs(defence[t] / before[t] - 1) for t in games) < 1e-10:
            break
    return attack, defence


def chances(home, away):
    """Home win, draw and away win, summed over every score up to 60 goals a side."""
    def exactly(mean, k):
        return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
    scores = [(h, a, exactly(home, h) * exactly(away, a)) for h in range(60) for a in range(60)]
    return (sum(p for h, a, p in scores if h > a), sum(p for h, a, p in scores if h == a),
            sum(p for h, a, p in scores if h < a))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_forecasts_follow_from_the_balance(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    until = dt.datetime(2025, 6, 21)
    rows = played_matches(spark, tables_dir).withColumn("kickoff", parse_kickoff("utc_date").cast("timestamp_ntz")).collect()
    past = [(r.home_id, r.away_id, r.full_time_home, r.full_time_away) for r in rows
            if r.kickoff and until - dt.timedelta(days=365) <= r.kickoff < until
            and None not in (r.home_id, r.away_id) and r.home_id != r.away_id]
    means = [sum(m[i] for m in past) / len(past) for i in (2, 3)]
    attack, defence = solved(past, *means)
    got = {r.match_id: r for r in score_forecasts(spark, tables_dir).collect()}
    upcoming = match_previews(spark, tables_dir).collect()
    assert got.keys() == {m.match_id for m in upcoming} and got
    for match in upcoming:
        row = got[match.match_id]
        if match.home_id is None or match.away_id is None:
            assert set(row[1:]) == {None}
            continue
        home = means[0] * attack.get(match.home_id, 1) * defence.get(match.away_id, 1)
        away = means[1] * attack.get(match.away_id, 1) * defence.get(match.home_id, 1)
        assert row[1:] == pytest.approx((home, away, *chances(home, away)), rel=1e-3)


def test_strengths_of_leagues_that_never_met_and_of_goalless_teams(spark):
    matches = [(i, j, (i * j) % 4, (i + j) % 3) for i in range(1, 8) for j in range(1, 8) if i != j] * 4
    matches += [(20, 21, 9, 0), (21, 20, 0, 7), (30, 31, 0, 0)]
    past = spark.createDataFrame(matches, "home_id long, away_id long, full_time_home int, full_time_away int")
    attack, defence = solved(matches, 1.5, 1.0)
    got = {r.team_id: (r.attack, r.defence) for r in team_strengths(goals_expected(past, 1.5, 1.0)).collect()}
    assert got.keys() == attack.keys()
    assert all(got[t] == pytest.approx((attack[t], defence[t]), rel=2e-4) for t in got)
    assert team_strengths(goals_expected(past.limit(0), 0.0, 0.0)).count() == 0


def test_chances_of_even_lopsided_and_goalless_matches(spark):
    means = [(1.4, 1.4), (0.01, 6.0), (12.0, 0.3), (0.0, 0.0), (None, 1.0)]
    rows = spark.createDataFrame([(i, *m) for i, m in enumerate(means)], "i int, home double, away double")
    got = [tuple(r.c) if r.c else None for r in rows.select("i", result_chances(rows.home, rows.away).alias("c")).orderBy("i").collect()]
    for have, (home, away) in zip(got[:3], means):
        assert have == pytest.approx(chances(home, away), rel=1e-6)
    assert got[3] == (0.0, 1.0, 0.0)
    assert got[4] is None or set(got[4]) == {None}


@pytest.mark.parametrize("cups, most, passes", [(0, 40, 1), (4, 40, 6), (4, 20, 12)])
def test_leagues_are_solved_at_once_and_cups_or_split_leagues_take_a_few_looks(spark, monkeypatch, cups, most, passes):
    # Made-up matches: two leagues of six teams, and cup matches between them.
    looks = []
    monkeypatch.setattr(forecasts, "checkpointed", lambda df: looks.append(1) or checkpointed(df))
    rows = [(10 * league + i, 10 * league + j, (i * j + league) % 4, (i + j) % 3, league)
            for league in (0, 1) for i in range(6) for j in range(6) if i != j] * 4
    rows += [(i, 10 + i, 2, i % 2, 9) for i in range(3)] * cups
    attack, defence = solved([r[:4] for r in rows], 1.5, 1.0)
    past = spark.createDataFrame(rows, "home_id long, away_id long, full_time_home int, full_time_away int, competition_id long")
    got = {r.team_id: (r.attack, r.defence) for r in team_strengths(goals_expected(past, 1.5, 1.0, most)).collect()}
    assert got == {t: (pytest.approx(attack[t], rel=2e-4), pytest.approx(defence[t], rel=2e-4)) for t in attack}
    assert len(looks) <= passes, len(looks)
