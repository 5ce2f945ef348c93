"""Elo-style strength ratings from played matches.

Every team starts at 1500. Matches are applied one at a time in (kickoff,
match_id) order: with home rating h and away rating a, the expected home
score is e = 1 / (1 + 10^((a - h) / 400)); the home side gains K (s - e) and
the away side loses the same, where s is 1, 0.5 or 0 for a home win, draw or
away win.

Teams are rated in groups that mostly play among themselves, such as leagues. A pass goes
through all groups side by side, each match by match, and then tells every opponent from
another group what the rating was. Matches within a group are right at once. For the others
the rating that the opponent had in the pass before is used; errors fade quickly, as a match
passes on less than 3 % of an error in the opponent's rating. Groups are bounded in size, and
a task reads them as a stream and keeps one number for each team.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.functions.kickoff import parse_kickoff
from formtable.functions.results import AWAY_WIN, DRAW, HOME_WIN
from formtable.operators.ranking import rank_descending
from formtable.operators.team_groups import with_groups
from formtable.plans.form_reports import overall_form_of_matches
from formtable.plans.inputs import played_matches
from formtable.session import checkpointed

START = 1500.0
K = 20.0
SCALE = 400.0
MOST = 10_000_000  # matches in a group; they are read as a stream, so this bounds a task's time, and a split costs many passes
PASSES_AT_ONCE = 8  # at most, between two looks at how much the ratings still move
MATCH = ("team_group long, kickoff long, match_id long, team_id long, other_id long, other_group long, "
         "score double, other double, own double")
RATED = f"{MATCH}, moved double, after double, other_after double"


def _rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rate the teams of each group match by match.

    A match with a team of another group is turned round for that group to read: ``other`` is
    the opponent's rating before the match, and ``own`` the team's own one, both as last told.
    ``moved`` is how far the latter was from what it is now. ``after`` and ``other_after`` are
    the ratings after the match, where known.
    """
    group, ratings = None, {}
    for batch in batches:
        inside = (batch["other_group"] == batch["team_group"]).to_numpy()
        before, after, other_after = (np.full(len(batch), np.nan) for _ in range(3))
        rows = zip(batch["team_group"].tolist(), batch["team_id"].tolist(), batch["other_id"].tolist(), batch["score"].tolist(),
                   batch["other"].tolist(), inside.tolist())
        for i, (row_group, team, opponent, score, other, both) in enumerate(rows):
            if row_group != group:
                group, ratings = row_group, {}
            rating = ratings.get(team, START)
            if both:
                other = ratings.get(opponent, START)
            gain = K * (score - 1.0 / (1.0 + 10.0 ** ((other - rating) / SCALE)))
            before[i] = rating
            after[i] = ratings[team] = rating + gain
            if both:
                other_after[i] = ratings[opponent] = other - gain
        told = batch.assign(moved=np.where(inside, 0.0, np.abs(before - batch["own"])), after=after, other_after=other_after)
        turned = told[~inside]
        yield told[inside]
        yield turned.assign(
            team_group=turned["other_group"], other_group=turned["team_group"], team_id=turned["other_id"], other_id=turned["team_id"],
            score=1.0 - turned["score"], other=before[~inside], own=turned["other"], after=np.nan, other_after=turned["after"])


def ratings_of(matches: DataFrame, tolerance: float = 1e-9, most: int = MOST) -> DataFrame:
    """Ratings after the last match of every team in ``matches``.

    Input columns: ``match_id, kickoff, home_id, away_id, score`` (1, 0.5, 0), none null, and
    ``competition_id`` if known, which decides with ``most`` how teams are grouped.
    Passes end when no rating moves by more than ``tolerance``. A match of a team against
    itself counts for both sides and leaves the rating as it is.
    """
    def side(own: str, other: str, score: Column) -> Column:
        return F.struct(F.col(f"{own}_group").alias("team_group"), F.unix_micros("kickoff").alias("kickoff"),
                        F.col("match_id").cast("long").alias("match_id"), F.col(f"{own}_id").cast("long").alias("team_id"),
                        F.col(f"{other}_id").cast("long").alias("other_id"), F.col(f"{other}_group").alias("other_group"),
                        score.cast("double").alias("score"), F.lit(START).alias("other"), F.lit(START).alias("own"))

    if "competition_id" not in matches.columns:
        matches = matches.withColumn("competition_id", F.lit(0))
    sides = F.array(side("home", "away", F.col("score")), side("away", "home", 1 - F.col("score")))
    grouped = with_groups(matches.where("home_id <> away_id"), most)
    # Both sides of a match within a group are one row.
    told = checkpointed(grouped.select("home_id", F.inline(sides)).where("other_group <> team_group or team_id = home_id").drop("home_id"))
    columns, passes = told.columns, 1
    while True:
        for _ in range(passes):
            in_order = told.select(columns).repartition("team_group").sortWithinPartitions("team_group", "kickoff", "match_id")
            told = in_order.mapInPandas(_rated, RATED)
        told = checkpointed(told)
        moved = told.agg(F.max("moved")).first()[0]
        if moved is None or moved <= tolerance:
            break
        passes = min(2 * passes, PASSES_AT_ONCE)
    both = F.array(F.struct("team_id", "after"), F.struct(F.col("other_id").alias("team_id"), F.col("other_after").alias("after")))
    rated = told.select(F.struct("kickoff", "match_id").alias("at"), F.lit(1).alias("n"), F.inline(both)).where(
        "after is not null and not isnan(after)").select("team_id", "at", "after", "n")
    alone = matches.where("home_id = away_id").select(
        F.col("home_id").cast("long").alias("team_id"), F.lit(None).alias("at"), F.lit(START).alias("after"), F.lit(2).alias("n"))
    return rated.unionByName(alone).groupBy("team_id").agg(
        F.coalesce(F.max_by("after", "at"), F.lit(START)).alias("rating"), F.sum("n").alias("matches"))


def _played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current played matches with what form and ratings need of them, worked out once."""
    return checkpointed(played_matches(spark, tables_dir).select(
        "match_id", "competition_id", parse_kickoff("utc_date").alias("kickoff"), "home_id", "home_name", "away_id", "away_name",
        "winner", "full_time_home", "full_time_away"))


def _ratings_of_played(played: DataFrame) -> DataFrame:
    score = (F.when(F.col("winner") == HOME_WIN, 1.0).when(F.col("winner") == DRAW, 0.5)
             .when(F.col("winner") == AWAY_WIN, 0.0))
    return ratings_of(played.where("home_id is not null and away_id is not null and kickoff is not null").select(
        "match_id", "kickoff", "home_id", "away_id", "competition_id", score.alias("score")))


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo ratings of every team from current played matches with both ids and a kick-off."""
    return _ratings_of_played(_played(spark, tables_dir))


def form_vs_rating(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each team's corrected overall form next to its Elo rating, with both ranks.

    Teams with both a form row and a rating are ranked by form percentage and
    by rating, each descending with ties sharing a rank. ``rank_gap`` is the
    rating rank minus the form rank: large positive values are teams whose
    recent form runs ahead of their long-run strength, large negative values
    teams playing below it. The join is on the unique team id; both ranks are
    distributed running sums, never a window over all teams.
    """
    played = _played(spark, tables_dir)
    recent = overall_form_of_matches(played, n).select("team_id", "team", "pctg")
    strength = _ratings_of_played(played).select("team_id", "rating", "matches")
    both = checkpointed(recent.join(strength, "team_id"))  # else each rank would work out form and ratings anew
    ranked = rank_descending(rank_descending(both, "pctg", "form_rank"), "rating", "rating_rank")
    return ranked.select("team_id", "team", "pctg", "form_rank", "rating", "rating_rank",
                         (F.col("rating_rank") - F.col("form_rank")).alias("rank_gap"),
                         "matches")
