"""Physical plans of the core reports: one scan, limited shuffles, no Python."""

from __future__ import annotations

import pytest

from formtable.plans import feeds, form_reports, views


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name,exchanges", [
    ("home_form_literal", 1), ("overall_form_literal", 2), ("top_teams_literal", 2),
    ("overall_form", 3), ("form_by_competition", 3),
])
def test_form_plans(spark, mid_dir, no_aqe, name, exchanges):
    text = plan_text(getattr(form_reports, name)(spark, mid_dir))
    assert text.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in text
    assert text.count("Exchange hashpartitioning") <= exchanges
    assert "Python" not in text and "ArrowEval" not in text


def test_top_teams_uses_take_ordered(spark, mid_dir, no_aqe):
    text = plan_text(form_reports.top_teams(spark, mid_dir))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, mid_dir, no_aqe):
    text = plan_text(form_reports.home_form_literal(spark, mid_dir))
    schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "referees" not in schema and "odds_msg" not in schema


def test_recent_matches_view_holds_recent_matches(spark, small_dir):
    made = views.form_views_sql(spark, small_dir)
    assert sorted(spark.table(views.RECENT_MATCHES_VIEW).collect(), key=repr) == \
        sorted(form_reports.recent_matches(spark, small_dir).collect(), key=repr)
    assert made.selectExpr("max(wins + draws + losses)").first()[0] == 5
    assert views.form_views_sql(spark, small_dir, 2).selectExpr("max(wins + draws + losses)").first()[0] == 2
    assert views.form_views_sql(spark, small_dir, 7).selectExpr("max(wins + draws + losses)").first()[0] > 5
    assert "rangepartitioning" not in made._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["matches_flat", "resultset_check", "payload_quarantine", "snapshot_staleness", "feed_form_literal"])
def test_bodies_are_decoded_once(spark, mid_dir, no_aqe, name):
    text = plan_text(getattr(feeds, name)(spark, mid_dir))
    assert not [line for line in text.split("\n") if "from_json" in line and "Filter" in line]
    assert text.count("from_json") == text.count("FileScan parquet")
