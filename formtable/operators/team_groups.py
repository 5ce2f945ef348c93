"""Put teams that mostly meet each other into one group, so that one task can go through their matches.

A team belongs where it plays most of its matches. A competition with very many matches
is split, so no group holds much more than ``most`` of them. Jobs that use groups must be
right for any grouping; a good one only saves passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 1_000_000


def team_groups(matches: DataFrame, most: int = MOST) -> DataFrame:
    """``(team_id, team_group)`` for every team in ``matches``, which have ``home_id, away_id, competition_id``."""
    home = F.coalesce("competition_id", F.lit(-1)).alias("competition")
    played = matches.select(home, F.explode(F.array("home_id", "away_id")).alias("team_id")).groupBy("team_id", "competition").count()
    teams = played.groupBy("team_id").agg(F.max_by("competition", F.struct("count", "competition")).alias("competition"), F.sum("count").alias("n"))
    parts = teams.groupBy("competition").agg(F.ceil(F.sum("n") / F.lit(2 * most)).alias("parts"))
    return teams.join(parts, "competition").select(
        "team_id", F.xxhash64("competition", F.pmod(F.xxhash64("team_id"), "parts")).alias("team_group"))


def with_groups(matches: DataFrame, most: int = MOST) -> DataFrame:
    """``matches`` with the ``home_group`` and ``away_group`` of their teams."""
    groups = team_groups(matches, most)
    for side in ("home", "away"):
        matches = matches.join(groups.select(F.col("team_id").alias(f"{side}_id"), F.col("team_group").alias(f"{side}_group")), f"{side}_id")
    return matches
