"""Shared inputs of the reports: current matches and team appearances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.functions.kickoff import parse_kickoff
from formtable.functions.results import has_known_result
from formtable.operators.appearances import literal_appearances, team_appearances
from formtable.operators.versions import current_versions
from formtable.sources import tables


def current_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every match (all columns of the fixtures table)."""
    return current_versions(tables.fixtures(spark, tables_dir))


def appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per played current match, keyed by team id."""
    return team_appearances(current_matches(spark, tables_dir))


def delivered_literal_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per delivered fixtures row, keyed by team name as given."""
    return literal_appearances(tables.fixtures(spark, tables_dir))


def played_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current matches with a known result, each match once.

    The matches ``team_appearances`` keeps: an exact winner code and both
    full-time goals, even when a side has no team id.
    """
    return current_matches(spark, tables_dir).where(
        has_known_result("winner", "full_time_home", "full_time_away"))


def upcoming_matches(spark: SparkSession, tables_dir: str, moment: Column) -> DataFrame:
    """Current matches that are still planned and kick off at or after ``moment``, with their ``kickoff``."""
    planned = current_matches(spark, tables_dir).where(F.upper("status").isin("TIMED", "SCHEDULED"))
    return planned.withColumn("kickoff", parse_kickoff("utc_date")).where(F.col("kickoff") >= moment)
