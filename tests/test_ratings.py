"""Ratings against a plain sequential pass over the same matches."""

from __future__ import annotations

import datetime as dt

import pytest

from formtable.plans import ratings
from formtable.plans.match_stats_sql import PLAYED
from formtable.plans.reference_sql import kickoff
from formtable.session import checkpointed
from tests.compare import duck


def sequential(rows):
    rating, played = {}, {}
    for _, _, home, away, s in sorted(rows, key=lambda r: (r[1], r[0])):
        h, a = rating.get(home, 1500.0), rating.get(away, 1500.0)
        d = 20.0 * (s - 1.0 / (1.0 + 10.0 ** ((a - h) / 400.0)))
        rating[home], rating[away] = h + d, a - d
        played[home] = played.get(home, 0) + 1
        played[away] = played.get(away, 0) + 1
    return {t: (rating[t], played[t]) for t in rating}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_ratings_equal_sequential_pass(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = duck(tables_dir).execute(f"""{PLAYED}
        SELECT match_id, {kickoff('utc_date')} AS k, home_id, away_id,
               CAST(CASE winner WHEN 'HOME_TEAM' THEN 1.0 WHEN 'DRAW' THEN 0.5 ELSE 0.0 END AS DOUBLE)
        FROM played WHERE home_id IS NOT NULL AND away_id IS NOT NULL
          AND {kickoff('utc_date')} IS NOT NULL""").fetchall()
    want = sequential(rows)
    got = {r["team_id"]: (r["rating"], r["matches"])
           for r in ratings.team_ratings(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for team, (rating, n) in want.items():
        assert got[team][1] == n
        assert abs(got[team][0] - rating) < 1e-6


def test_ratings_of_long_chains_ties_and_odd_matches(spark):
    # Made-up matches: three teams in 240 close games, two at the same moment, and a pair linked with nobody.
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(days=i // 2), 1 + i % 3, 1 + (i + 1 + i % 2) % 3, (i * 7 % 3) / 2) for i in range(240)]
    rows += [(900, start, 7, 8, 1.0), (901, start, 8, 7, 1.0)]
    rows = [r for r in rows if r[2] != r[3]]
    itself = (902, start, 9, 9, 1.0)
    matches = spark.createDataFrame([*rows, itself], "match_id long, kickoff timestamp, home_id long, away_id long, score double")
    got = {r.team_id: (r.rating, r.matches) for r in ratings.ratings_of(matches).collect()}
    want = sequential(rows) | {9: (1500.0, 2)}
    assert got.keys() == want.keys()
    for team, (rating, n) in want.items():
        assert got[team] == (pytest.approx(rating, abs=1e-8), n)
    assert ratings.ratings_of(matches.limit(0)).count() == 0


def test_one_pass_rates_leagues_and_cups_take_a_few(spark, monkeypatch):
    # Made-up matches: two leagues of six teams, without and with a cup match between them every tenth time.
    start, looks = dt.datetime(2024, 1, 1), []
    monkeypatch.setattr(ratings, "checkpointed", lambda df: looks.append(1) or checkpointed(df))
    for cup in (False, True):
        rows = []
        for i in range(600):
            league, home = i % 2, i // 2 % 6
            away = (home + 1 + i % 5) % 6
            other = 1 - league if cup and i % 10 == 0 else league
            rows.append((i, start + dt.timedelta(hours=i), 10 * league + home, 10 * other + away, (i * 7 % 3) / 2, 9 if other != league else league))
        schema = "match_id long, kickoff timestamp, home_id long, away_id long, score double, competition_id long"
        want = sequential([r[:5] for r in rows])
        for most in (10_000, 100):  # the second time, each league is split
            looks.clear()
            got = {r.team_id: (r.rating, r.matches) for r in ratings.ratings_of(spark.createDataFrame(rows, schema), most=most).collect()}
            assert got == {team: (pytest.approx(rating, abs=1e-7), n) for team, (rating, n) in want.items()}
            assert cup or most == 100 or len(looks) == 2  # the input, and one pass


def test_rank_descending_equals_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from formtable.operators.ranking import rank_descending

    # Made-up values: one value held by a third of the rows, other ties, nulls.
    values = [7.0] * 300 + [float(i % 97) for i in range(600)] + [None] * 25 + [-1.5, 1e9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double") \
        .repartition(13)
    got = {r.id: r.rank for r in rank_descending(df, "v").collect()}
    want = {r.id: (r.rank if r.v is not None else None) for r in df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_form_vs_rating_joins_and_ranks(spark, request, which):
    from formtable.plans import form_reports

    tables_dir = request.getfixturevalue(which)
    rows = ratings.form_vs_rating(spark, tables_dir).collect()
    form = {r.team_id: r.pctg for r in form_reports.overall_form(spark, tables_dir).collect()}
    rated = {r.team_id: (r.rating, r.matches)
             for r in ratings.team_ratings(spark, tables_dir).collect()}
    assert sorted(r.team_id for r in rows) == sorted(set(form) & set(rated))
    for r in rows:
        assert r.pctg == form[r.team_id]
        assert (r.rating, r.matches) == rated[r.team_id]
        assert r.form_rank == 1 + sum(x.pctg > r.pctg for x in rows)
        assert r.rating_rank == 1 + sum(x.rating > r.rating for x in rows)
        assert r.rank_gap == r.rating_rank - r.form_rank


def test_form_vs_rating_ranks_finished_rows(spark, mid_dir):
    assert not ratings.form_vs_rating(spark, mid_dir).inputFiles()  # the ranks do not read the matches again
