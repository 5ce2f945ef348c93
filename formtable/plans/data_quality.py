"""Data-quality reports over delivered match records and the team catalogue.

The feed is not cleaned: dates come in several shapes, winner codes vary,
scores go missing, rows land late, and team ids can be missing from the
catalogue. These reports find such rows so they can be quarantined or fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formtable.functions.kickoff import parse_kickoff
from formtable.functions.results import AWAY_WIN, DRAW, HOME_WIN, RESULT_CODES, trimmed
from formtable.operators.versions import distinct_versions
from formtable.plans.inputs import current_matches
from formtable.session import new_work_dir
from formtable.sources import tables

LATE_AFTER_HOURS = 48


def _hours_between(later, earlier):
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000)).cast("double")


def validation_rules() -> list[tuple[str, F.Column]]:
    """The feed's rules as (name, failing condition) pairs."""
    h, a, w = F.col("full_time_home"), F.col("full_time_away"), F.col("winner")
    known = w.isin(*RESULT_CODES)
    conflict = ((w == HOME_WIN) & ~(h > a)) | ((w == AWAY_WIN) & ~(a > h)) | ((w == DRAW) & (h != a))
    return [
        ("bad_date", F.col("utc_date").isNotNull() & parse_kickoff("utc_date").isNull()),
        ("no_date", F.col("utc_date").isNull()),
        ("bad_winner", w.isNotNull() & ~known),
        ("missing_score", known & (h.isNull() | a.isNull())),
        ("winner_conflict", h.isNotNull() & a.isNotNull() & (F.col("duration") == "REGULAR")
         & conflict),
        ("no_team", F.col("home_id").isNull() | F.col("away_id").isNull()),
        ("no_name", F.col("home_name").isNull() | F.col("away_name").isNull()),
        ("code_case", F.col("competition_code") != F.upper("competition_code")),
    ]


def with_failed_rules(rows: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the names of every rule a row breaks (empty if none)."""
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
             for name, cond in validation_rules()]
    return rows.withColumn("failed_rules", F.filter(F.array(*names), lambda x: x.isNotNull()))


def validate_fixtures(fixtures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct delivered versions into (quarantine, clean).

    The quarantine list has one row per (version, failed rule); clean rows are
    the versions that break no rule, with their columns unchanged.
    """
    checked = with_failed_rules(distinct_versions(fixtures))
    quarantine = checked.select("match_id", "last_updated",
                                F.explode("failed_rules").alias("rule"))
    clean = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
    return quarantine, clean


def run_fixture_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the quarantine list and the clean versions as Parquet tables under ``out_dir``.

    The checked versions are stored once and both outputs are read from that
    copy, so the rules run a single time and a lost executor recomputes from
    stored files rather than from the raw feed.
    """
    paths = {"checked": f"{out_dir}/checked", "quarantine": f"{out_dir}/quarantine",
             "clean": f"{out_dir}/clean"}
    checked = with_failed_rules(distinct_versions(tables.fixtures(spark, tables_dir)))
    checked.write.mode("overwrite").parquet(paths["checked"])
    stored = spark.read.parquet(paths["checked"])
    stored.select("match_id", "last_updated", F.explode("failed_rules").alias("rule")) \
        .write.mode("overwrite").parquet(paths["quarantine"])
    stored.where(F.size("failed_rules") == 0).drop("failed_rules") \
        .write.mode("overwrite").parquet(paths["clean"])
    return paths


def fixture_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list of delivered versions: one row per (version, failed rule)."""
    paths = run_fixture_validation(spark, tables_dir, new_work_dir(spark, "fixture-validation"))
    return spark.read.parquet(paths["quarantine"])


def late_arrivals(spark: SparkSession, tables_dir: str,
                  hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Versions that landed more than ``hours`` after the provider changed them."""
    versions = distinct_versions(tables.fixtures(spark, tables_dir)).select(
        "match_id", "competition_id", "last_updated", "ingested_at")
    newest = F.max("last_updated").over(Window.partitionBy("match_id"))
    delay = _hours_between(F.col("ingested_at"), parse_kickoff("last_updated"))
    return (versions.withColumn("superseded", newest > F.col("last_updated"))
            .withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > F.lit(hours))
            .select("match_id", "competition_id", "last_updated", "ingested_at",
                    "delay_hours", "superseded"))


def _named_sides(rows: DataFrame, *extra: str) -> DataFrame:
    sides = F.array(
        F.struct(F.col("home_id").alias("team_id"), F.col("home_name").alias("name")),
        F.struct(F.col("away_id").alias("team_id"), F.col("away_name").alias("name")))
    return rows.select(*extra, F.inline(sides))


def unknown_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team ids named in match records that the team catalogue lacks.

    Appearances are counted per team first, so one row per team meets the catalogue.
    """
    sides = _named_sides(tables.fixtures(spark, tables_dir), "match_id", "last_updated") \
        .where(F.col("team_id").isNotNull())
    catalogue = tables.teams(spark, tables_dir).select("team_id")
    latest = F.when(F.col("name").isNotNull(), F.struct("last_updated", "match_id"))
    named = sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.max_by("name", latest).alias("last_name"))
    return named.join(catalogue, "team_id", "left_anti")


def team_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trimmed name each team id carried in current match records."""
    sides = _named_sides(current_matches(spark, tables_dir), "match_id", "utc_date") \
        .where(F.col("team_id").isNotNull() & F.col("name").isNotNull())
    sides = sides.select("team_id", trimmed("name").alias("name"), "match_id",
                         parse_kickoff("utc_date").alias("kickoff"))
    return sides.groupBy("team_id", "name").agg(
        F.count_distinct("match_id").alias("matches"),
        F.min("kickoff").alias("first_kickoff"),
        F.max("kickoff").alias("last_kickoff"))


def team_latest_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest name in match records next to the catalogue's current name."""
    hist = team_name_history(spark, tables_dir)
    pick = Window.partitionBy("team_id").orderBy(
        F.col("last_kickoff").desc_nulls_last(), F.col("matches").desc(), F.col("name").asc())
    feed = (hist.withColumn("_pick", F.row_number().over(pick)).where(F.col("_pick") == 1)
            .select("team_id", F.col("name").alias("feed_name")))
    catalogue = tables.teams(spark, tables_dir).select(
        "team_id", F.col("name").alias("catalog_name"))
    both = feed.join(catalogue, "team_id", "full")
    same = (F.col("feed_name").isNotNull() & F.col("catalog_name").isNotNull()
            & (F.lower(trimmed("feed_name")) == F.lower(trimmed("catalog_name"))))
    return both.select("team_id", "feed_name", "catalog_name", (~same).alias("differs"))


def namesake_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, ignoring case and surrounding spaces, that two or more clubs share."""
    teams = tables.teams(spark, tables_dir).select(
        F.lower(trimmed("name")).alias("name_key"), "team_id")
    grouped = teams.groupBy("name_key").agg(
        F.count_distinct("team_id").alias("n_teams"),
        F.sort_array(F.collect_set("team_id")).alias("team_ids"))
    return grouped.where(F.col("n_teams") >= 2)
