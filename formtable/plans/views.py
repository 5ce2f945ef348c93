"""Publish recent matches and form tables as SQL views and query them with bound parameters.

Analysts query the literal venue forms in SQL. The views are registered under
stable names; one parameterised statement returns both venues, with view names
bound through ``IDENTIFIER(:name)`` and numbers through named markers, so no
value is ever pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.operators import form
from formtable.plans.form_reports import N, literal_venue_forms, recent_matches

RECENT_MATCHES_VIEW = "formtable_recent_matches"
HOME_FORM_VIEW = "formtable_recent_form_home"
AWAY_FORM_VIEW = "formtable_recent_form_away"

# Goals are the home side's at both venues, as in the legacy tables.
_VENUE_FORM_SQL = """
SELECT venue, team, count_if(winner = '{own}') AS wins, count_if(winner = 'DRAW') AS draws,
       count_if(winner = '{other}') AS losses,
       sum(full_time_home) AS goals_scored, sum(full_time_away) AS goals_conceded,
       avg(full_time_home) AS avg_scored, avg(full_time_away) AS avg_conceded
FROM IDENTIFIER(:matches) WHERE venue = '{venue}' AND recency <= :n
GROUP BY venue, team
"""
VENUE_FORMS_UNION_SQL = (_VENUE_FORM_SQL.format(venue="home", own="HOME_TEAM", other="AWAY_TEAM")
                         + "UNION ALL"
                         + _VENUE_FORM_SQL.format(venue="away", own="AWAY_TEAM", other="HOME_TEAM"))


def publish_form_views(spark: SparkSession, tables_dir: str, n: int = N) -> dict[str, str]:
    """Register the latest ``n`` matches per team and venue, and both literal venue forms."""
    recent_matches(spark, tables_dir, n).createOrReplaceTempView(RECENT_MATCHES_VIEW)
    vf = literal_venue_forms(spark, tables_dir, n)
    vf.where(F.col("venue") == "home").select(*form.VENUE_FORM_COLUMNS) \
        .createOrReplaceTempView(HOME_FORM_VIEW)
    vf.where(F.col("venue") == "away").select(*form.VENUE_FORM_COLUMNS) \
        .createOrReplaceTempView(AWAY_FORM_VIEW)
    return {"matches": RECENT_MATCHES_VIEW, "home": HOME_FORM_VIEW, "away": AWAY_FORM_VIEW}


def form_views_sql(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """Both literal venue forms over the latest ``n`` published matches, in one bound statement."""
    views = publish_form_views(spark, tables_dir, max(n, N))
    return spark.sql(VENUE_FORMS_UNION_SQL, args={"matches": views["matches"], "n": n})
