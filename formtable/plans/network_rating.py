"""Rate all teams together by whom they took points from.

A team hands its rating on to those that took points from it, in proportion to the points:
``rating(i) = 0.15 + 0.85 * sum of rating(j) * share of j's lost points that i took``. A
pass over all pairs of teams that met gives the next ratings, and each pass brings them
nearer to the one solution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.functions.results import AWAY_WIN, DRAW, HOME_WIN
from formtable.plans.inputs import played_matches
from formtable.session import checkpointed

DAMPING = 0.85
PASSES_AT_ONCE = 6  # between two looks at how near the ratings are


def points_taken(matches: DataFrame) -> DataFrame:
    """``(team_id, loser_id, share)``: which share of all points lost by ``loser_id`` went to ``team_id``."""
    def took(team: str, other: str, win: str):
        points = F.when(F.col("winner") == win, 3).when(F.col("winner") == DRAW, 1)
        return F.struct(F.col(team).alias("team_id"), F.col(other).alias("loser_id"), points.alias("points"))

    sides = F.inline(F.array(took("home_id", "away_id", HOME_WIN), took("away_id", "home_id", AWAY_WIN)))
    pairs = matches.select(sides).where("points > 0").groupBy("team_id", "loser_id").agg(F.sum("points").alias("points"))
    lost = pairs.groupBy("loser_id").agg(F.sum("points").alias("lost"))
    return pairs.join(lost, "loser_id").select("team_id", "loser_id", (F.col("points") / F.col("lost")).alias("share"))


def network_ratings(teams: DataFrame, taken: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """``(team_id, rating)`` for all ``teams``, each within ``tolerance`` of its true value, relatively.

    A pass shrinks the sum of all errors to ``DAMPING`` times itself or less. So the error left
    is at most ``DAMPING / (1 - DAMPING)`` times what the last pass changed, and no rating is
    below ``1 - DAMPING``. Every few passes the ratings are checkpointed and the change is summed.
    """
    # A team also stands in a row of its own, with nothing taken, so that a pass keeps those without points.
    links = checkpointed(taken.unionByName(teams.select("team_id", F.col("team_id").alias("loser_id"), F.lit(0.0).alias("share"))))
    ratings = checkpointed(teams.select("team_id", F.lit(1.0).alias("rating"), F.lit(None).cast("double").alias("before")))
    while True:
        for _ in range(PASSES_AT_ONCE):
            given = ratings.select(F.col("team_id").alias("loser_id"), "rating")
            ratings = links.join(given, "loser_id").groupBy("team_id").agg(
                (F.lit(1 - DAMPING) + F.lit(DAMPING) * F.sum(F.col("share") * F.col("rating"))).alias("rating"),
                F.max(F.when(F.col("team_id") == F.col("loser_id"), F.col("rating"))).alias("before"))
        ratings = checkpointed(ratings)
        changed = ratings.agg(F.coalesce(F.sum(F.abs(F.col("rating") - F.col("before"))), F.lit(0.0))).first()[0]
        if changed * DAMPING / (1 - DAMPING) <= tolerance * (1 - DAMPING):
            return ratings.select("team_id", "rating")


def team_network_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's rating by the points that it took, and the number of its matches."""
    matches = played_matches(spark, tables_dir).where("home_id != away_id").select("home_id", "away_id", "winner")
    teams = checkpointed(matches.select(F.explode(F.array("home_id", "away_id")).alias("team_id"))
                         .groupBy("team_id").agg(F.count(F.lit(1)).alias("matches")))
    return network_ratings(teams, points_taken(matches)).join(teams, "team_id").select("team_id", "rating", "matches")
