"""Venue form and overall form tables.

Two rule sets produce the same columns:

* **literal** -- the numbers of the legacy single-league report: teams keyed
  by name, every delivered row takes a recency slot, "scored" is always the
  home side's goals, the percentage is ``(300 W + D) / (3 N)`` per venue row,
  and the combined table groups by (team, percentage), so a team whose home and
  away percentages differ appears twice with its averages added when merged.
* **corrected** -- what the column names mean: teams keyed by id, only played
  matches count, the team's own goals, averages over matches played and one
  overall row per team with ``100 (3 W + D) / (3 played)``.

Both venues are computed in one pass with ``venue`` as a grouping column; the
aggregation groups on the recency window's keys, so it reuses that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtable.functions.results import AWAY_WIN, DRAW, HOME_WIN, literal_pctg, points_pctg
from formtable.operators.recency import (kickoff_order, latest_n, literal_order,
                                         number_recent_spread)

VENUE_FORM_COLUMNS = ["team", "wins", "draws", "losses", "goals_scored", "goals_conceded",
                      "avg_scored", "avg_conceded"]
OVERALL_COLUMNS = ["team", "wins", "draws", "losses", "scored", "conceded", "avg_scored",
                   "avg_conceded", "pctg"]


# ---------------------------------------------------------------- literal rules

def literal_ranked(appearances: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Literal appearances numbered per (by..., venue, team name), newest date text first.

    Every row is numbered, and names may be null or shared by many rows, so the
    numbering is spread over tasks rather than done in one window per name.
    """
    return number_recent_spread(appearances, list(by or []) + ["venue", "team"],
                                literal_order())


def literal_recent(appearances: DataFrame, n: int = 5, by: list[str] | None = None) -> DataFrame:
    """The latest ``n`` literal appearances per (by..., venue, team name)."""
    return latest_n(appearances, list(by or []) + ["venue", "team"], literal_order(), n)


def literal_venue_form(recent: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per (venue, team): wins/draws/losses by winner code, goals as the home side's.

    Counts are never null; goal sums and averages skip nulls and are null when
    every value is null. The away table keeps the legacy swap: its
    ``goals_scored`` is the home side's goals.
    """
    own_win = F.when(F.col("venue") == "home", F.lit(HOME_WIN)).otherwise(F.lit(AWAY_WIN))
    own_loss = F.when(F.col("venue") == "home", F.lit(AWAY_WIN)).otherwise(F.lit(HOME_WIN))
    return (recent.groupBy(*(by or []), "venue", "team").agg(
        F.count_if(F.col("winner") == own_win).alias("wins"),
        F.count_if(F.col("winner") == F.lit(DRAW)).alias("draws"),
        F.count_if(F.col("winner") == own_loss).alias("losses"),
        F.sum("full_time_home").cast("bigint").alias("goals_scored"),
        F.sum("full_time_away").cast("bigint").alias("goals_conceded"),
        F.avg("full_time_home").alias("avg_scored"),
        F.avg("full_time_away").alias("avg_conceded"),
    ))


def literal_overall_form(venue_form: DataFrame, n: int = 5,
                         by: list[str] | None = None) -> DataFrame:
    """The legacy combined ranking from literal venue rows of both venues.

    Each venue row gets its own percentage first; rows merge only when a team's
    two percentages are equal. Merged rows add counts, goals and averages.
    """
    return (venue_form
            .withColumn("pctg", literal_pctg("wins", "draws", n))
            .groupBy(*(by or []), "team", "pctg").agg(
                F.sum("wins").alias("wins"),
                F.sum("draws").alias("draws"),
                F.sum("losses").alias("losses"),
                F.sum("goals_scored").alias("scored"),
                F.sum("goals_conceded").alias("conceded"),
                F.sum("avg_scored").alias("avg_scored"),
                F.sum("avg_conceded").alias("avg_conceded"))
            .select(*(by or []), *OVERALL_COLUMNS))


# -------------------------------------------------------------- corrected rules

def select_recent(appearances: DataFrame, n: int = 5, by: list[str] | None = None) -> DataFrame:
    """Each team's latest ``n`` appearances per venue (and per ``by`` keys).

    Newest parsed kick-off first, undated last, then the higher match id.
    """
    keys = list(by or []) + ["team_id", "venue"]
    return latest_n(appearances, keys, kickoff_order(), n)


def _latest_name() -> Column:
    """The team's latest non-null name among the rows of its group."""
    recency = F.when(F.col("team").isNotNull(), F.struct(F.col("kickoff"), F.col("match_id")))
    return F.max_by("team", recency)


def _counts() -> list[Column]:
    return [
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
        F.sum("goals_for").cast("bigint").alias("scored"),
        F.sum("goals_against").cast("bigint").alias("conceded"),
    ]


def venue_form(selected: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Corrected per-venue form, one row per (by..., venue, team_id)."""
    keys = list(by or []) + ["venue", "team_id"]
    played = F.col("wins") + F.col("draws") + F.col("losses")
    return (selected.groupBy(*keys).agg(_latest_name().alias("team"), *_counts())
            .select(*keys, "team", "wins", "draws", "losses",
                    F.col("scored").alias("goals_scored"),
                    F.col("conceded").alias("goals_conceded"),
                    F.try_divide(F.col("scored"), played).cast("double").alias("avg_scored"),
                    F.try_divide(F.col("conceded"), played).cast("double").alias("avg_conceded")))


def overall_form(selected: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Corrected overall form over the selected home and away appearances.

    One row per (by..., team_id): counts, own goals, averages over matches
    played and ``pctg = 100 (3 W + D) / (3 played)``.
    """
    keys = list(by or []) + ["team_id"]
    played = F.col("wins") + F.col("draws") + F.col("losses")
    return (selected.groupBy(*keys).agg(_latest_name().alias("team"), *_counts())
            .select(*keys, "team", "wins", "draws", "losses", "scored", "conceded",
                    F.try_divide(F.col("scored"), played).cast("double").alias("avg_scored"),
                    F.try_divide(F.col("conceded"), played).cast("double").alias("avg_conceded"),
                    points_pctg("wins", "draws", played).alias("pctg")))


def overall_form_of(appearances: DataFrame, n: int = 5, by: list[str] | None = None) -> DataFrame:
    """Convenience: latest ``n`` per venue, then corrected overall form."""
    return overall_form(select_recent(appearances, n, by), by)
