"""What became of matches and form over time: changes, restated form, and previews of what is next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formtable.functions.kickoff import parse_kickoff, utc_literal
from formtable.functions.results import AWAY_WIN, HOME_WIN, points_pctg
from formtable.operators import form
from formtable.operators.appearances import team_appearances
from formtable.operators.recency import latest_n
from formtable.operators.versions import distinct_versions, latest_per_key
from formtable.plans.inputs import appearances, played_matches, upcoming_matches
from formtable.plans.timelines import rolling_form_of
from formtable.sources import tables

N = 5


# ------------------------------------------------------------------ changes between versions

def match_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each field that changed from one delivered version of a match to the next, with both values.

    A kick-off written in another format for the same moment is no change.
    """
    kept = ["utc_date", "status", "winner", "full_time_home", "full_time_away"]
    versions = distinct_versions(tables.fixtures(spark, tables_dir).select("match_id", "last_updated", "ingested_at", *kept))
    before = F.lag(F.struct(*kept)).over(Window.partitionBy("match_id").orderBy("last_updated"))
    versions = versions.withColumn("before", before).where("before is not null")

    def change(name: str) -> Column:
        old, new = F.col(f"before.{name}"), F.col(name)
        same = parse_kickoff(old).eqNullSafe(parse_kickoff(new)) if name == "utc_date" else old.eqNullSafe(new)
        return F.when(~same, F.struct(F.lit(name).alias("field"), old.cast("string").alias("old_value"),
                                      new.cast("string").alias("new_value")))

    return versions.select("match_id", "last_updated", F.inline(F.array_compact(F.array(*map(change, kept)))))


# ------------------------------------------------------------------ restated form

def form_restatements(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 1, 1),
                      n: int = N) -> DataFrame:
    """Form at ``as_of`` as it was known then, and as all rows that landed since tell it.

    Both come from one pass: a row that had landed by ``as_of`` takes part in the published
    and the restated side, a later one in the restated side only.
    """
    moment = utc_literal(as_of)
    sides = F.array_compact(F.array(F.lit("restated"), F.when(F.col("ingested_at") < moment, F.lit("published"))))
    rows = tables.fixtures(spark, tables_dir).withColumn("side", F.explode(sides))
    current = latest_per_key(rows, ["match_id", "side"], [F.col("last_updated").desc()])
    eligible = team_appearances(current, carry=("side",)).where(F.col("kickoff") < moment)
    chosen = form.select_recent(eligible, n, by=["side"])
    outcome = {side: F.max(F.when(F.col("side") == side, F.col("outcome"))).alias(side) for side in ("published", "restated")}
    each = chosen.groupBy("team_id", "match_id", "venue").agg(*outcome.values())

    def counted(side: str) -> list[Column]:
        wins, draws, played = F.count_if(F.col(side) == "W"), F.count_if(F.col(side) == "D"), F.count(side)
        return [F.nullif(played, F.lit(0)).alias(f"{side}_played"), points_pctg(wins, draws, played).alias(f"{side}_pctg")]

    missed = F.count_if(F.col("restated").isNotNull() & F.col("published").isNull()).alias("missed")
    return each.groupBy("team_id").agg(*counted("published"), *counted("restated"), missed).select(
        "team_id", "published_played", "restated_played", "published_pctg", "restated_pctg", "missed")


# ------------------------------------------------------------------ does form predict results

def form_backtest(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """How matches ended, by how many more points the home side had from its latest ``n`` home matches
    than the away side from its latest ``n`` away matches, before kick-off.
    """
    app = appearances(spark, tables_dir).where(F.col("kickoff").isNotNull())
    rows = rolling_form_of(app, n, carry=("outcome", "goals_for", "goals_against")).where(F.col("prior_played") == n)
    points = F.struct((3 * F.col("prior_wins") + F.col("prior_draws")).alias("points"), "outcome",
                      (F.col("goals_for") - F.col("goals_against")).alias("goals"))
    sides = rows.groupBy("match_id").agg(*[F.max(F.when(F.col("venue") == v, points)).alias(v) for v in ("home", "away")])
    both = sides.where("home is not null and away is not null").withColumn(
        "points_gap", (F.col("home.points") - F.col("away.points")).cast("int"))
    won = {name: F.count_if(F.col("home.outcome") == o).alias(name) for name, o in (("home_wins", "W"), ("draws", "D"), ("away_wins", "L"))}
    return both.groupBy("points_gap").agg(
        F.count(F.lit(1)).alias("matches"), *won.values(),
        (won["home_wins"] / F.count(F.lit(1))).alias("home_win_share"), F.avg("home.goals").alias("avg_goal_diff"))


# ------------------------------------------------------------------ previews

def _latest_first() -> list[Column]:
    return [F.col("kickoff").desc(), F.col("match_id").desc(), F.col("venue").desc()]


def _pair(a: str, b: str) -> list[Column]:
    return [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), f(a, b)).alias(name)
            for name, f in (("low_id", F.least), ("high_id", F.greatest))]


def match_previews(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 6, 21), n: int = N) -> DataFrame:
    """Every match still to be played, with both sides' form, latest results and last meeting.

    Only the past of the teams that are about to play is sorted.
    """
    moment = utc_literal(as_of)
    upcoming = upcoming_matches(spark, tables_dir, moment).select(
        "match_id", "competition_id", "kickoff", "home_id", "away_id", *_pair("home_id", "away_id"))

    teams = upcoming.select(F.explode(F.array("home_id", "away_id")).alias("team_id")).distinct()
    past = appearances(spark, tables_dir).where(F.col("kickoff") < moment).join(teams, "team_id", "left_semi")
    results = latest_n(past, ["team_id"], _latest_first(), n).groupBy("team_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("recency", "outcome")))["outcome"], "").alias("last"))
    known = form.overall_form_of(past, n).select("team_id", "pctg").join(results, "team_id")

    played = played_matches(spark, tables_dir).select(
        "match_id", parse_kickoff("utc_date").alias("kickoff"), *_pair("home_id", "away_id"),
        F.when(F.col("winner") == HOME_WIN, F.col("home_id")).when(F.col("winner") == AWAY_WIN, F.col("away_id")).alias("winner_id"))
    met = played.where(F.col("kickoff") < moment).join(upcoming.select("low_id", "high_id").distinct(), ["low_id", "high_id"], "left_semi")
    last = latest_per_key(met, ["low_id", "high_id"], [F.col("kickoff").desc(), F.col("match_id").desc()]).select(
        "low_id", "high_id", F.col("match_id").alias("last_meeting_id"), F.col("winner_id").alias("last_meeting_winner_id"))

    for side in ("home", "away"):
        own = known.select(F.col("team_id").alias(f"{side}_id"), F.col("pctg").alias(f"{side}_pctg"), F.col("last").alias(f"{side}_last5"))
        upcoming = upcoming.join(own, f"{side}_id", "left")
    return upcoming.join(last, ["low_id", "high_id"], "left").select(
        "match_id", "competition_id", "kickoff", "home_id", "away_id", "home_pctg", "away_pctg", "home_last5", "away_last5",
        "last_meeting_id", "last_meeting_winner_id")
