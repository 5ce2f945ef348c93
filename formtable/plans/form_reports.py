"""Form reports over the fixtures table.

Literal reports reproduce the legacy single-league report's numbers over
every delivered row; corrected reports work on current, played matches keyed
by team id. See ``formtable.operators.form`` for the two rule sets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.functions.kickoff import kickoff_date, parse_kickoff, utc_literal
from formtable.functions.results import literal_pctg, normalised_code, points_pctg
from formtable.operators import form
from formtable.operators.appearances import literal_appearances
from formtable.operators.appearances import team_appearances as build_appearances
from formtable.operators.ranking import top_k, top_k_per_group
from formtable.plans.inputs import appearances, current_matches, delivered_literal_appearances
from formtable.sources import tables

N = 5
LITERAL_COLUMNS = ["venue", "team", "recency", "match_id", "utc_date", "winner",
                   "full_time_home", "full_time_away"]


# ------------------------------------------------------------ current matches

def fixtures_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match: its version with the greatest ``last_updated``."""
    return current_matches(spark, tables_dir)


def kickoff_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kick-off text of each distinct delivered version, read as a UTC time."""
    fx = tables.fixtures(spark, tables_dir)
    return (fx.select("match_id", "last_updated", "utc_date")
            .dropDuplicates(["match_id", "last_updated"])
            .withColumn("kickoff", parse_kickoff("utc_date")))


def competition_filter(spark: SparkSession, tables_dir: str,
                       codes: tuple[str, ...] = ("HLX",)) -> DataFrame:
    """Delivered rows of the chosen competition codes, ignoring case and spaces."""
    wanted = [c.strip().upper() for c in codes]
    fx = tables.fixtures(spark, tables_dir)
    return (fx.where(normalised_code("competition_code").isin(wanted))
            .select("match_id", "last_updated", "competition_id", "competition_code"))


def trailing_bounds(as_of: dt.date, days: int) -> tuple[str, str]:
    """The trailing range's first and last day as ``yyyy-MM-dd`` text."""
    return (as_of - dt.timedelta(days=days)).isoformat(), as_of.isoformat()


def in_trailing_window(kickoff_col, as_of: dt.date, days: int):
    date_from, date_to = trailing_bounds(as_of, days)
    return kickoff_date(kickoff_col).between(F.lit(date_from).cast("date"),
                                             F.lit(date_to).cast("date"))


def trailing_window(spark: SparkSession, tables_dir: str,
                    as_of: dt.date = dt.date(2025, 6, 30), days: int = 365) -> DataFrame:
    """Delivered rows kicked off within the trailing ``days`` up to ``as_of``, both ends in."""
    date_from, date_to = trailing_bounds(as_of, days)
    fx = tables.fixtures(spark, tables_dir)
    return (fx.where(in_trailing_window(parse_kickoff("utc_date"), as_of, days))
            .select("match_id", "last_updated", "utc_date",
                    F.lit(date_from).alias("date_from"), F.lit(date_to).alias("date_to")))


# ------------------------------------------------------------- literal rules

def recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row numbered per (venue, team name), newest date text first."""
    ranked = form.literal_ranked(delivered_literal_appearances(spark, tables_dir))
    return ranked.select(*LITERAL_COLUMNS)


def recent_matches(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """The ``n`` newest delivered rows per (venue, team name)."""
    recent = form.literal_recent(delivered_literal_appearances(spark, tables_dir), n)
    return recent.select(*LITERAL_COLUMNS)


def literal_venue_forms_of(matches: DataFrame, n: int = N) -> DataFrame:
    """Both literal venue tables, with a ``venue`` column, from flat match rows."""
    return form.literal_venue_form(form.literal_recent(literal_appearances(matches), n))


def home_form_literal_of(matches: DataFrame, n: int = N) -> DataFrame:
    """The legacy home form report over any flat match rows."""
    vf = literal_venue_forms_of(matches, n)
    return vf.where(F.col("venue") == "home").select(*form.VENUE_FORM_COLUMNS)


def overall_form_of_matches(matches: DataFrame, n: int = N) -> DataFrame:
    """Corrected overall form over flat, current match rows."""
    return form.overall_form_of(build_appearances(matches), n)


def literal_venue_forms(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Both literal venue tables in one pass, with a ``venue`` column."""
    recent = form.literal_recent(delivered_literal_appearances(spark, tables_dir), n)
    return form.literal_venue_form(recent)


def home_form_literal(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """The legacy home form report, per home team name."""
    vf = literal_venue_forms(spark, tables_dir, n)
    return vf.where(F.col("venue") == "home").select(*form.VENUE_FORM_COLUMNS)


def away_form_literal(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """The legacy away form report, its swapped goal columns kept."""
    vf = literal_venue_forms(spark, tables_dir, n)
    return vf.where(F.col("venue") == "away").select(*form.VENUE_FORM_COLUMNS)


def overall_form_literal(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """The legacy combined ranking, one row per (team, per-venue percentage)."""
    return form.literal_overall_form(literal_venue_forms(spark, tables_dir, n), n)


def top_teams_literal(spark: SparkSession, tables_dir: str, n: int = N, k: int = 100) -> DataFrame:
    """First ``k`` rows of the legacy combined ranking, best percentage first."""
    ranked = top_k(overall_form_literal(spark, tables_dir, n),
                   [F.col("pctg").desc(), F.col("team").asc_nulls_first()], k)
    return ranked.select("rank", *form.OVERALL_COLUMNS)


def literal_split_teams(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Team names the legacy ranking lists twice: home and away percentages differ."""
    vf = literal_venue_forms(spark, tables_dir, n).withColumn(
        "pctg", literal_pctg("wins", "draws", n))
    per_team = vf.groupBy("team").agg(
        F.max(F.when(F.col("venue") == "home", F.col("pctg"))).alias("pctg_home_row"),
        F.max(F.when(F.col("venue") == "away", F.col("pctg"))).alias("pctg_away_row"))
    return per_team.where(F.col("pctg_home_row") != F.col("pctg_away_row"))


# ----------------------------------------------------------- corrected rules

def team_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per played current match, one per side with a team id."""
    return appearances(spark, tables_dir)


def _venue(spark, tables_dir, venue: str, n: int) -> DataFrame:
    app = appearances(spark, tables_dir).where(F.col("venue") == venue)
    vf = form.venue_form(form.select_recent(app, n))
    return vf.select("team_id", *form.VENUE_FORM_COLUMNS)


def home_form(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Corrected home form per team id over its ``n`` latest played home matches."""
    return _venue(spark, tables_dir, "home", n)


def away_form(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Corrected away form per team id, with the team's own goals as scored."""
    return _venue(spark, tables_dir, "away", n)


def overall_form(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Corrected overall form: one row per team id over its latest n home and n away."""
    return form.overall_form_of(appearances(spark, tables_dir), n)


def points_percentage(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Both percentage formulas side by side on corrected venue form."""
    vf = form.venue_form(form.select_recent(appearances(spark, tables_dir), n))
    played = F.col("wins") + F.col("draws") + F.col("losses")
    return vf.select("venue", "team_id", "wins", "draws", played.alias("played"),
                     literal_pctg("wins", "draws", n).alias("pctg_literal"),
                     points_pctg("wins", "draws", played).alias("pctg_corrected"))


def top_teams(spark: SparkSession, tables_dir: str, n: int = N, k: int = 100) -> DataFrame:
    """The ``k`` best teams by corrected overall percentage."""
    of = overall_form(spark, tables_dir, n).withColumn(
        "played", F.col("wins") + F.col("draws") + F.col("losses"))
    ranked = top_k(of, [F.col("pctg").desc(), F.col("team_id").asc()], k)
    return ranked.select("rank", "team_id", "team", "played", "pctg")


def form_by_competition(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Corrected overall form computed inside each competition separately."""
    return form.overall_form_of(appearances(spark, tables_dir), n, by=["competition_id"])


def top_teams_by_competition(spark: SparkSession, tables_dir: str, n: int = N,
                             k: int = 3) -> DataFrame:
    """The ``k`` best teams of each competition by its own corrected form."""
    fc = form_by_competition(spark, tables_dir, n).withColumn(
        "played", F.col("wins") + F.col("draws") + F.col("losses"))
    ranked = top_k_per_group(fc, ["competition_id"],
                             [F.col("pctg").desc(), F.col("played").desc(),
                              F.col("team_id").asc()], k)
    return ranked.select("competition_id", "rank", "team_id", "played", "pctg")


def form_as_of_frame(app: DataFrame, as_of: dt.datetime, n: int = N) -> DataFrame:
    """Corrected overall form from appearances kicked off strictly before ``as_of``."""
    eligible = app.where(F.col("kickoff") < utc_literal(as_of))
    return form.overall_form_of(eligible, n)


def form_as_of(spark: SparkSession, tables_dir: str,
               as_of: dt.datetime = dt.datetime(2025, 1, 1), n: int = N) -> DataFrame:
    """Corrected overall form as it stood at ``as_of`` (UTC)."""
    return form_as_of_frame(appearances(spark, tables_dir), as_of, n)


def trailing_form(spark: SparkSession, tables_dir: str, codes: tuple[str, ...] = ("HLX",),
                  as_of: dt.date = dt.date(2025, 6, 30), days: int = 365,
                  n: int = N) -> DataFrame:
    """Corrected overall form of chosen competitions over the trailing ``days``."""
    wanted = [c.strip().upper() for c in codes]
    cur = current_matches(spark, tables_dir).where(
        normalised_code("competition_code").isin(wanted)
        & in_trailing_window(parse_kickoff("utc_date"), as_of, days))
    return form.overall_form_of(build_appearances(cur), n)
