"""Team appearances: one row per side of a match.

Two perspectives are built from one scan: each match row is turned into a home
row and an away row with ``inline(array(home, away))``, so the venue is a
column rather than a second pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtable.functions.kickoff import parse_kickoff
from formtable.functions.results import AWAY_WIN, DRAW, HOME_WIN, has_known_result


def _side(venue: str, team_id, team, goals_for, goals_against, win_code, loss_code):
    outcome = (F.when(F.col("winner") == win_code, F.lit("W"))
               .when(F.col("winner") == DRAW, F.lit("D"))
               .when(F.col("winner") == loss_code, F.lit("L")))
    return F.struct(
        F.lit(venue).alias("venue"),
        F.col(team_id).alias("team_id"),
        F.col(team).alias("team"),
        F.col(goals_for).alias("goals_for"),
        F.col(goals_against).alias("goals_against"),
        outcome.alias("outcome"),
    )


def team_appearances(current: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per played match, keyed by team id, with the team's own goals.

    Input: current match rows (``match_id, competition_id, season_id, utc_date,
    home_id, home_name, away_id, away_name, winner, full_time_home,
    full_time_away``). A match is played when it has an exact winner code and
    both full-time goals; status is not used. A side with no team id gives no
    row. ``outcome`` is W, D or L from the winner code alone. Columns named in
    ``carry`` are passed through after ``season_id``. ``kickoff`` is parsed from
    ``utc_date`` unless the input already has a ``kickoff`` timestamp.
    """
    played = current.where(has_known_result("winner", "full_time_home", "full_time_away"))
    sides = F.array(
        _side("home", "home_id", "home_name", "full_time_home", "full_time_away", HOME_WIN, AWAY_WIN),
        _side("away", "away_id", "away_name", "full_time_away", "full_time_home", AWAY_WIN, HOME_WIN),
    )
    kickoff = F.col("kickoff") if "kickoff" in current.columns else parse_kickoff("utc_date")
    season = F.col("season_id") if "season_id" in current.columns else F.lit(None).cast("bigint")
    return (played
            .select("match_id", "competition_id", season.alias("season_id"), *carry,
                    kickoff.alias("kickoff"), F.inline(sides))
            .where(F.col("team_id").isNotNull()))


def literal_appearances(matches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match row, keyed by team *name* as given, nothing dropped.

    The legacy report's view of a match: the home side keyed by
    ``home_name`` and the away side by ``away_name`` (case and spaces matter,
    null names form one group), with the row's date text, winner and both
    full-time goals unchanged. Columns named in ``carry`` are passed through.
    """
    sides = F.array(
        F.struct(F.lit("home").alias("venue"), F.col("home_name").alias("team")),
        F.struct(F.lit("away").alias("venue"), F.col("away_name").alias("team")),
    )
    last_updated = (F.col("last_updated") if "last_updated" in matches.columns
                    else F.lit(None).cast("string"))
    return matches.select(*carry, "match_id", "utc_date", last_updated.alias("last_updated"),
                          "winner", "full_time_home", "full_time_away", F.inline(sides))
