"""Forecast the scores of upcoming matches from the goals of the past year.

Every team has an attack and a defence, both 1 for an average side. A side's expected
goals are the mean of its venue, times its attack, times its opponent's defence. The
strengths are those for which a team's expected goals agree with its goals; one goal more
on both sides of that balance keeps teams with few matches near 1.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.functions.kickoff import parse_kickoff, utc_literal
from formtable.operators.team_groups import MOST, with_groups
from formtable.plans.inputs import played_matches, upcoming_matches
from formtable.session import checkpointed

PASSES_AT_ONCE = 8  # at most, between two looks at how near the strengths are


def goals_expected(past: DataFrame, home_mean: float, away_mean: float, most: int = MOST) -> DataFrame:
    """A row for each two teams that met, with ``scorer_id, conceder_id`` and the groups of both teams.

    ``expected`` is what an average scorer would have scored against an average conceder, and
    ``goals`` what it did score. ``competition_id``, if known, decides how teams are
    grouped, with about ``most`` pairs of teams in a group at most.
    """
    def side(scorer: str, conceder: str, mean: float, goals: str) -> Column:
        return F.struct(F.col(f"{scorer}_id").cast("long").alias("scorer_id"), F.col(f"{conceder}_id").cast("long").alias("conceder_id"),
                        F.col(f"{scorer}_group").alias("scorer_group"), F.col(f"{conceder}_group").alias("conceder_group"),
                        (F.lit(mean) * F.col("n")).alias("expected"), F.col(goals).cast("double").alias("goals"))

    if "competition_id" not in past.columns:
        past = past.withColumn("competition_id", F.lit(0))
    met = past.groupBy("home_id", "away_id", "competition_id").agg(
        F.count("*").alias("n"), F.sum("full_time_home").alias("full_time_home"), F.sum("full_time_away").alias("full_time_away"))
    sides = F.array(side("home", "away", home_mean, "full_time_home"), side("away", "home", away_mean, "full_time_away"))
    return with_groups(met, most).select(F.inline(sides)).groupBy("scorer_id", "conceder_id", "scorer_group", "conceder_group").agg(
        F.sum("expected").alias("expected"), F.sum("goals").alias("goals"))


def _conjugate_gradients(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The vector whose ``product`` with a positive definite matrix is ``right``."""
    found, rest = np.zeros_like(right), right
    step = rest / diagonal
    size = first = rest @ step
    for _ in range(len(right) + 10):
        if size <= 1e-20 * first:
            break
        pushed = product(step)
        by = size / (step @ pushed)
        found, rest = found + by * step, rest - by * pushed
        size, before = rest @ (rest / diagonal), size
        step = rest / diagonal + size / before * step
    return found


def _balanced(pairs: pd.DataFrame, relax: float) -> pd.DataFrame:
    """Solve the strengths of one group, given those of other groups' teams as last told.

    Newton steps on the logarithms, which also settle what plain balancing leaves almost
    free: attacks that all grow while defences shrink. A pair with a team of another group
    then goes to that group, with the own strength moved ``relax`` times as far as it should.
    ``response`` is the most by which a strength changes if all those told change by 1.
    """
    group, scorer_group, conceder_group = (pairs[c].to_numpy() for c in ("team_group", "scorer_group", "conceder_group"))
    scores, concedes = scorer_group == group, conceder_group == group
    expected, goals = pairs["expected"].to_numpy(), pairs["goals"].to_numpy()
    attack, defence = np.log(pairs["attack"].to_numpy()), np.log(pairs["defence"].to_numpy())
    attackers, a = np.unique(pairs["scorer_id"].to_numpy(), return_inverse=True)
    defenders, d = np.unique(pairs["conceder_id"].to_numpy(), return_inverse=True)
    d = d + len(attackers)
    n = len(attackers) + len(defenders)
    own, strength = np.zeros(n), np.zeros(n)
    own[a], own[d], strength[a], strength[d] = scores, concedes, attack, defence

    def sums(for_attack: np.ndarray, for_defence: np.ndarray) -> np.ndarray:
        return own * (np.bincount(a, for_attack, n) + np.bincount(d, for_defence, n))

    for _ in range(100):
        flow = expected * np.exp(strength[a] + strength[d])
        total = np.exp(strength) + sums(flow, flow)
        step = _conjugate_gradients(lambda x: total * x + sums(flow * x[d], flow * x[a]), total, own * (1 + sums(goals, goals) - total))
        size = 2 * np.abs(step).max()
        if size:
            strength = strength + step * np.log1p(size) / size  # shortened so that it never leads away
        if size < 1e-6:
            break
    told = sums(flow * (1 - own[d]), flow * (1 - own[a]))
    response = _conjugate_gradients(lambda x: total * x - sums(flow * x[d], flow * x[a]), total, told).max()
    apart = scores != concedes
    moved = np.where(apart, np.where(scores, strength[a] - attack, strength[d] - defence), 0.0)
    beyond = (relax - 1) * moved
    return pairs.assign(
        team_group=np.where(scores, conceder_group, scorer_group), attack=np.exp(np.where(scores, strength[a] + beyond, attack)),
        defence=np.exp(np.where(concedes, strength[d] + beyond, defence)), earlier=pairs["moved"], moved=np.abs(moved), response=response)


def _balancing(relax: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda pairs: _balanced(pairs, relax)


def team_strengths(met: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """``(team_id, attack, defence)``, each within ``tolerance`` of the one solution, relatively.

    Each pass solves all groups of teams side by side, and then tells other groups the
    strengths of the teams they met. Groups that only play among themselves are right after one
    pass. Otherwise, passes end when the last changes and the response to them bound the error.
    The response also tells how far a pass should go beyond the balance, which takes about
    the square root of the passes needed otherwise.
    """
    groups = F.explode(F.array_distinct(F.array("scorer_group", "conceder_group"))).alias("team_group")
    one, none = F.lit(1.0), F.lit(0.0)
    told = met.select(groups, "*", one.alias("attack"), one.alias("defence"), none.alias("moved"), none.alias("earlier"), none.alias("response"))
    schema, relax, passes = told.schema, 1.0, 1
    while True:
        for _ in range(passes):
            told = told.groupBy("team_group").applyInPandas(_balancing(relax), schema)
        told = checkpointed(told)
        moved, response = told.agg(F.max(F.greatest("moved", "earlier")), F.max("response")).first()
        if not moved:
            break
        response = min(response, 1 - 1e-9)
        beyond = relax - 1
        if moved * (response * (response + beyond) / (1 - response ** 2) + beyond) <= tolerance:
            break
        relax = 2 / (1 + math.sqrt(1 - response ** 2))
        passes = min(2 * passes, PASSES_AT_ONCE)
    # A pair is now with the group that did not solve it last, unless both teams are in one.
    attack = F.when(F.col("team_group") == F.col("conceder_group"), F.col("attack"))
    defence = F.when(F.col("team_group") == F.col("scorer_group"), F.col("defence"))
    unknown = F.lit(None).cast("double")
    strengths = told.select(F.inline(F.array(
        F.struct(F.col("scorer_id").alias("team_id"), attack.alias("attack"), unknown.alias("defence")),
        F.struct(F.col("conceder_id").alias("team_id"), unknown.alias("attack"), defence.alias("defence")))))
    return strengths.groupBy("team_id").agg(F.max("attack").alias("attack"), F.max("defence").alias("defence"))


def result_chances(home: Column, away: Column) -> Column:
    """Chances ``(home_win, draw, away_win)`` if both scores are independent Poisson counts with these means."""
    def counted(sums: Column, k: Column) -> Column:
        h, a = sums["h"], sums["a"]  # chances of exactly k goals; below_h and below_a: of fewer
        return F.struct((h * home / (k + 1)).alias("h"), (a * away / (k + 1)).alias("a"),
                        (sums["below_h"] + h).alias("below_h"), (sums["below_a"] + a).alias("below_a"),
                        (sums["home_win"] + h * sums["below_a"]).alias("home_win"), (sums["draw"] + h * a).alias("draw"),
                        (sums["away_win"] + a * sums["below_h"]).alias("away_win"))

    zero = F.lit(0.0)
    first = F.struct(F.exp(-home).alias("h"), F.exp(-away).alias("a"), zero.alias("below_h"), zero.alias("below_a"),
                     zero.alias("home_win"), zero.alias("draw"), zero.alias("away_win"))
    most = F.greatest(home, away)
    goals = F.sequence(F.lit(0), F.ceil(most + 10 * F.sqrt(most) + 20).cast("int"))  # what lies beyond is below 1e-12
    return F.aggregate(goals, first, counted, lambda sums: F.struct(sums["home_win"], sums["draw"], sums["away_win"]))


def score_forecasts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 6, 21), days: int = 365) -> DataFrame:
    """Expected goals of both sides and the chances of each result, for every match still to be played.

    A team without matches in the past ``days`` counts as average. A match with an unknown
    team has nulls, and so has every match if there is no past at all.
    """
    moment = utc_literal(as_of)
    past = played_matches(spark, tables_dir).withColumn("kickoff", parse_kickoff("utc_date")).where(
        (F.col("kickoff") >= utc_literal(as_of - dt.timedelta(days=days))) & (F.col("kickoff") < moment)
        & (F.col("home_id") != F.col("away_id")))
    past = checkpointed(past.select("home_id", "away_id", "competition_id", "full_time_home", "full_time_away"))
    means = past.agg(F.avg("full_time_home"), F.avg("full_time_away")).first()
    strengths = team_strengths(goals_expected(past, *(m or 0.0 for m in means)))

    upcoming = upcoming_matches(spark, tables_dir, moment).select("match_id", "home_id", "away_id")
    for side in ("home", "away"):
        own = strengths.select(F.col("team_id").alias(f"{side}_id"), F.col("attack").alias(f"{side}_attack"),
                               F.col("defence").alias(f"{side}_defence"))
        upcoming = upcoming.join(own, f"{side}_id", "left")

    def expected(mean: float | None, side: str, other: str) -> Column:
        known = F.col("home_id").isNotNull() & F.col("away_id").isNotNull()
        average = F.lit(1.0)
        return F.when(known, F.lit(mean).cast("double") * F.coalesce(f"{side}_attack", average) * F.coalesce(f"{other}_defence", average))

    forecast = upcoming.select("match_id", expected(means[0], "home", "away").alias("home_goals"),
                               expected(means[1], "away", "home").alias("away_goals"))
    return forecast.withColumn("chances", result_chances(F.col("home_goals"), F.col("away_goals"))).select(
        "match_id", "home_goals", "away_goals", "chances.home_win", "chances.draw", "chances.away_win")
