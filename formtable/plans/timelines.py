"""Reports over each team's sequence of appearances: rest, rolling form, streaks,
opponents, catalogue details, and form as it stood at past moments.

Sequences are windows partitioned by team (or team and venue); a team's
history is a few hundred rows, and windows keyed by a superset of the team key
reuse the same shuffle. Form at many past moments is computed without pairing
every appearance with every moment: an appearance belongs to a team's latest
five exactly between its own kick-off and the kick-off of the fifth appearance
after it, so each row is expanded only into the weeks it counts for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formtable.functions.kickoff import utc_literal
from formtable.functions.results import points_pctg
from formtable.operators import form
from formtable.operators.appearances import team_appearances as build_appearances
from formtable.operators.ranking import top_k
from formtable.plans.form_reports import form_as_of_frame
from formtable.plans.inputs import appearances, current_matches
from formtable.session import checkpointed
from formtable.sources import tables

N = 5
CONGESTED_HOURS = 72


def _hours(later: Column, earlier: Column) -> Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000)).cast("double")


def rest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rest before every dated appearance since the team's previous one."""
    app = appearances(spark, tables_dir).where(F.col("kickoff").isNotNull())
    w = Window.partitionBy("team_id").orderBy("kickoff", "match_id", "venue")
    rest = _hours(F.col("kickoff"), F.lag("kickoff").over(w))
    return app.select(
        "match_id", "venue", "team_id", "kickoff",
        F.lag("match_id").over(w).alias("previous_match_id"),
        rest.alias("rest_hours")).withColumn(
        "congested", F.coalesce(F.col("rest_hours") < CONGESTED_HOURS, F.lit(False)))


def rolling_form(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Form over the ``n`` previous appearances at the same venue, before each kick-off."""
    app = appearances(spark, tables_dir).where(F.col("kickoff").isNotNull())
    return rolling_form_of(app, n)


def rolling_form_of(app: DataFrame, n: int = N, carry: tuple[str, ...] = ()) -> DataFrame:
    """Prior-form columns for each appearance from a bounded window frame; ``carry`` names columns to keep."""
    prior = (Window.partitionBy("team_id", "venue").orderBy("kickoff", "match_id")
             .rowsBetween(-n, -1))

    def count(outcome: str | None) -> Column:
        hit = F.lit(1) if outcome is None else F.when(F.col("outcome") == outcome, 1).otherwise(0)
        return F.coalesce(F.sum(hit).over(prior), F.lit(0)).cast("int")

    out = app.select("match_id", "venue", "team_id", "kickoff", *carry,
                     count(None).alias("prior_played"), count("W").alias("prior_wins"),
                     count("D").alias("prior_draws"), count("L").alias("prior_losses"))
    return out.withColumn("prior_pctg",
                          points_pctg("prior_wins", "prior_draws", "prior_played"))


def current_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current run of equal results, current unbeaten run and longest winning run."""
    app = appearances(spark, tables_dir)
    order = [F.col("kickoff").asc_nulls_first(), F.col("match_id"), F.col("venue")]
    by_team = Window.partitionBy("team_id").orderBy(*order)
    whole = by_team.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seq = app.select("team_id", "outcome",
                     F.row_number().over(by_team).alias("rn"),
                     F.last("outcome").over(whole).alias("last_outcome"),
                     (F.col("outcome") == "W").alias("won"))
    # Consecutive wins share rn minus their rank among the team's wins; every
    # window below is keyed by team_id first, so they share one shuffle.
    wins = Window.partitionBy("team_id", "won").orderBy("rn")
    seq = seq.withColumn("win_run", F.when(F.col("won"), F.col("rn") - F.row_number().over(wins)))
    seq = seq.withColumn("run_len", F.when(F.col("won"), F.count(F.lit(1)).over(
        Window.partitionBy("team_id", "win_run"))))
    per_team = seq.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.first("last_outcome").alias("last_outcome"),
        F.max("rn").alias("n"),
        F.max(F.when(F.col("outcome") != F.col("last_outcome"), F.col("rn"))).alias("last_other"),
        F.max(F.when(F.col("outcome") == "L", F.col("rn"))).alias("last_loss"),
        F.max("run_len").alias("longest_win_run"))
    return per_team.select(
        "team_id", "appearances", "last_outcome",
        (F.col("n") - F.coalesce("last_other", F.lit(0))).cast("bigint").alias("streak_length"),
        (F.col("n") - F.coalesce("last_loss", F.lit(0))).cast("bigint").alias("unbeaten_run"),
        F.coalesce("longest_win_run", F.lit(0)).cast("bigint").alias("longest_win_run"))


def opponent_strength(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Overall form next to the mean form of the opponents met in the same matches."""
    app = build_appearances(current_matches(spark, tables_dir), carry=("home_id", "away_id"))
    app = app.withColumn("opponent_id", F.when(F.col("venue") == "home", F.col("away_id"))
                         .otherwise(F.col("home_id")))
    # At most 2n rows per team, read by two branches: stored once in the
    # checkpoint folder so the match records are scanned a single time.
    selected = checkpointed(form.select_recent(app, n))
    overall = form.overall_form(selected).select("team_id", "pctg")
    rated = (selected.select("team_id", "opponent_id")
             .join(overall.select(F.col("team_id").alias("opponent_id"),
                                  F.col("pctg").alias("opp_pctg")), "opponent_id")
             .groupBy("team_id").agg(F.count(F.lit(1)).alias("opponents_rated"),
                                     F.avg("opp_pctg").alias("opponent_pctg")))
    out = overall.join(rated, "team_id", "left")
    return out.select(
        "team_id", "pctg",
        F.coalesce("opponents_rated", F.lit(0)).cast("bigint").alias("opponents_rated"),
        F.col("opponent_pctg").cast("double").alias("opponent_pctg"),
        (F.col("pctg") - F.col("opponent_pctg") + F.lit(50)).cast("double").alias("adjusted"))


def form_with_details(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Overall form with the catalogue's club, competition and country names.

    Each lookup is a left join on a unique catalogue key, so no form row is lost
    or repeated; Spark broadcasts a catalogue side only when its measured size
    is under the broadcast threshold.
    """
    overall = form.overall_form_of(appearances(spark, tables_dir), n).select("team_id", "pctg")
    teams = tables.teams(spark, tables_dir).select(
        "team_id", "tla", F.col("name").alias("club_name"),
        F.col("competition_id").alias("club_competition_id"), F.col("area_id").alias("club_area_id"))
    comps = tables.competitions(spark, tables_dir).select(
        F.col("competition_id").alias("club_competition_id"),
        F.col("name").alias("competition_name"))
    areas = tables.areas(spark, tables_dir).select(
        F.col("area_id").alias("club_area_id"), F.col("name").alias("country"))
    return (overall.join(teams, "team_id", "left")
            .join(comps, "club_competition_id", "left")
            .join(areas, "club_area_id", "left")
            .select("team_id", "pctg", "tla", "club_name", "competition_name", "country"))


def form_movers(spark: SparkSession, tables_dir: str,
                before: dt.datetime = dt.datetime(2025, 3, 1),
                after: dt.datetime = dt.datetime(2025, 6, 1), k: int = 20,
                n: int = N, min_played: int = 5) -> DataFrame:
    """The ``k`` teams whose overall percentage rose most between two moments."""
    app = appearances(spark, tables_dir)

    def at(moment: dt.datetime, suffix: str) -> DataFrame:
        f = form_as_of_frame(app, moment, n)
        played = F.col("wins") + F.col("draws") + F.col("losses")
        return f.where(played >= min_played).select("team_id", F.col("pctg").alias(f"pctg_{suffix}"))

    both = at(before, "before").join(at(after, "after"), "team_id")
    both = both.withColumn("change", F.col("pctg_after") - F.col("pctg_before"))
    ranked = top_k(both, [F.col("change").desc(), F.col("team_id").asc()], k)
    return ranked.select("rank", "team_id", "pctg_before", "pctg_after", "change")


def mondays(first: dt.date, last: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The first and last Monday midnight (UTC) of a date range."""
    start = first + dt.timedelta(days=(7 - first.weekday()) % 7)
    end = last - dt.timedelta(days=last.weekday())
    return (dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time()))


def weekly_form(app: DataFrame, first: dt.datetime, last: dt.datetime, n: int = N) -> DataFrame:
    """Overall form at every weekly instant from ``first`` to ``last``.

    With a team's appearances at one venue in (kickoff, match_id) order, the one
    at position p is among the latest ``n`` before instant t exactly when
    kickoff_p < t <= kickoff_(p+n). Each appearance is exploded into the weekly
    instants of that interval only, then counted per (instant, team).
    """
    dated = app.where(F.col("kickoff").isNotNull())
    w = Window.partitionBy("team_id", "venue").orderBy("kickoff", "match_id")
    lo, hi = utc_literal(first), utc_literal(last)
    week = F.expr("INTERVAL 7 DAYS")
    until = F.lead("kickoff", n).over(w)
    spans = dated.select("team_id", "outcome", "kickoff", until.alias("until"))
    # First weekly instant strictly after the kick-off, last one not after `until`.
    weeks_after = F.floor((F.unix_micros("kickoff") - F.unix_micros(lo))
                          / F.lit(7 * 86_400_000_000)) + 1
    start = F.greatest(lo, lo + F.make_dt_interval(
        F.greatest(weeks_after, F.lit(0)).cast("int") * F.lit(7)))
    weeks_until = F.floor((F.unix_micros("until") - F.unix_micros(lo)) / F.lit(7 * 86_400_000_000))
    end = F.least(hi, F.coalesce(lo + F.make_dt_interval(weeks_until.cast("int") * F.lit(7)), hi))
    spans = spans.select("team_id", "outcome", start.alias("s"), end.alias("e"))
    instants = spans.where(F.col("s") <= F.col("e")).select(
        "team_id", "outcome", F.explode(F.sequence("s", "e", week)).alias("week_start"))
    counts = instants.groupBy("week_start", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"))
    return counts.withColumn("pctg", points_pctg("wins", "draws", "played"))


def weekly_form_snapshots(spark: SparkSession, tables_dir: str,
                          first: dt.date = dt.date(2025, 1, 6),
                          last: dt.date = dt.date(2025, 6, 30), n: int = N) -> DataFrame:
    """Overall form per team at each Monday midnight (UTC) from ``first`` to ``last``."""
    start, end = mondays(first, last)
    return weekly_form(appearances(spark, tables_dir), start, end, n)
