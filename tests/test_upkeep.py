"""Batch upserts of landed rows: equal to current matches, and resumable."""

from __future__ import annotations

import datetime as dt

from formtable.operators.versions import current_versions
from formtable.plans import upkeep
from formtable.plans.upkeep_sql import FIXTURES_UPSERT_SQL
from tests.compare import assert_same, duck


def test_upsert_equals_current_matches(spark, odd_dir):
    assert_same(upkeep.fixtures_upsert(spark, odd_dir), duck(odd_dir), FIXTURES_UPSERT_SQL)


SCHEMA = ("match_id long, competition_id long, season_id long, utc_date string, last_updated string, "
          "home_id long, home_name string, away_id long, away_name string, winner string, "
          "full_time_home int, full_time_away int, ingested_at timestamp, status string")


def landed(spark, rows):
    """Made-up versions: (match, season, hour of the update, hour of landing) from 1 March 2024."""
    start = dt.datetime(2024, 3, 1)
    return spark.createDataFrame(
        [(m, 1, s, f"2024-03-01T{m % 24:02}:00:00Z", (start + dt.timedelta(hours=u)).isoformat() + "Z", m, f"T{m}",
          m + 1, f"T{m + 1}", "DRAW", u, u, start + dt.timedelta(hours=i), "FINISHED") for m, s, u, i in rows], SCHEMA)


def test_only_the_newest_rows_are_shuffled(spark):
    plan = current_versions(landed(spark, [(1, 1, 1, 1)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("WindowGroupLimit", plan.index("Exchange")) > 0
