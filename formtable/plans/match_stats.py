"""Match statistics: results and goals per competition, season, pair, referee.

All reports start from current matches with a known result (each match once)
or from team appearances. Every aggregate is a ``groupBy`` with a partial
aggregation before the shuffle, so a hot competition sends one partial row per
map task, not its matches. Windows run on already aggregated rows (one per
team and season or matchday), whose partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formtable.functions.kickoff import parse_kickoff
from formtable.functions.results import (AWAY_WIN, DRAW, HOME_WIN, has_known_result,
                                         normalised_code)
from formtable.operators.appearances import team_appearances as build_appearances
from formtable.plans.inputs import appearances, current_matches, played_matches
from formtable.session import checkpointed
from formtable.sources import tables

REGULAR_SEASON = "REGULAR_SEASON"


def _goals() -> F.Column:
    return F.col("full_time_home") + F.col("full_time_away")


def venue_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home wins, draws and away wins per competition and season."""
    agg = played_matches(spark, tables_dir).groupBy("competition_id", "season_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == HOME_WIN).alias("home_wins"),
        F.count_if(F.col("winner") == DRAW).alias("draws"),
        F.count_if(F.col("winner") == AWAY_WIN).alias("away_wins"),
        F.sum("full_time_home").cast("bigint").alias("home_goals"),
        F.sum("full_time_away").cast("bigint").alias("away_goals"))
    return agg.withColumn("home_win_share",
                          (F.col("home_wins") / F.col("matches")).cast("double"))


def home_advantage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home advantage per competition and season, with its change from the season before.

    Per (competition, season): played matches, home win, draw and away win
    shares, and the average home-minus-away goal difference. Seasons of a
    competition are ordered by their start date (earliest given on its
    matches; missing starts last, then by season id), and each row carries the
    previous season's id and the change in home win share and goal difference,
    to show whether playing at home is worth less than it used to be.

    The aggregate is partial before its shuffle; the window then runs over one
    row per competition and season, so a hot competition is a handful of rows.
    """
    per_season = played_matches(spark, tables_dir).groupBy("competition_id", "season_id").agg(
        F.min("season_start").alias("season_start"),
        F.count(F.lit(1)).alias("matches"),
        F.avg((F.col("winner") == HOME_WIN).cast("double")).alias("home_win_share"),
        F.avg((F.col("winner") == DRAW).cast("double")).alias("draw_share"),
        F.avg((F.col("winner") == AWAY_WIN).cast("double")).alias("away_win_share"),
        F.avg((F.col("full_time_home") - F.col("full_time_away")).cast("double"))
        .alias("home_goal_diff"))
    in_order = Window.partitionBy("competition_id").orderBy(
        F.col("season_start").asc_nulls_last(), F.col("season_id").asc())
    return (per_season
            .withColumn("prev_season_id", F.lag("season_id").over(in_order))
            .withColumn("home_win_share_change",
                        F.col("home_win_share") - F.lag("home_win_share").over(in_order))
            .withColumn("home_goal_diff_change",
                        F.col("home_goal_diff") - F.lag("home_goal_diff").over(in_order)))


def goals_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, goals, average goals, share of 3+ goal matches and the maximum."""
    return played_matches(spark, tables_dir).groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(_goals()).cast("bigint").alias("goals"),
        F.avg(_goals()).cast("double").alias("avg_goals"),
        F.avg((_goals() >= 3).cast("double")).alias("over_2_5_share"),
        F.max(_goals()).cast("int").alias("max_goals"))


def scoreline_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each home-away final score occurs per competition, with its share."""
    counts = played_matches(spark, tables_dir).groupBy(
        "competition_id", "full_time_home", "full_time_away").agg(
        F.count(F.lit(1)).alias("matches"))
    per_comp = Window.partitionBy("competition_id")
    return counts.withColumn(
        "share", (F.col("matches") / F.sum("matches").over(per_comp)).cast("double"))


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current matches per competition and normalised status, and how many have a result."""
    cur = current_matches(spark, tables_dir)
    return cur.groupBy("competition_id", normalised_code("status").alias("status")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(has_known_result("winner", "full_time_home", "full_time_away"))
        .alias("with_result"))


def _record(prefix: str = "") -> list:
    """Played, W/D/L, goals, goal difference and points of grouped appearances."""
    wins = F.count_if(F.col("outcome") == "W")
    draws = F.count_if(F.col("outcome") == "D")
    return [
        F.count(F.lit(1)).alias(f"{prefix}played"),
        wins.alias(f"{prefix}wins"),
        draws.alias(f"{prefix}draws"),
        F.count_if(F.col("outcome") == "L").alias(f"{prefix}losses"),
        F.sum("goals_for").cast("bigint").alias(f"{prefix}scored"),
        F.sum("goals_against").cast("bigint").alias(f"{prefix}conceded"),
    ]


def season_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every played match of a team in a season, counted in full."""
    rec = appearances(spark, tables_dir).groupBy("season_id", "team_id").agg(*_record())
    points = F.lit(3) * F.col("wins") + F.col("draws")
    return rec.select(
        "season_id", "team_id", "played", "wins", "draws", "losses", "scored", "conceded",
        (F.col("scored") - F.col("conceded")).alias("goal_diff"),
        points.cast("bigint").alias("points"),
        (F.lit(100) * points / (F.lit(3) * F.col("played"))).cast("double").alias("pctg"))


def _league_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_matches(spark, tables_dir).where(F.col("stage") == REGULAR_SEASON)
    return build_appearances(cur, carry=("matchday",))


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings of each league season from its regular-season matches."""
    rec = _league_appearances(spark, tables_dir).groupBy(
        "competition_id", "season_id", "team_id").agg(*_record())
    goal_diff = F.col("scored") - F.col("conceded")
    points = (F.lit(3) * F.col("wins") + F.col("draws")).cast("bigint")
    ranked = rec.withColumn("goal_diff", goal_diff).withColumn("points", points)
    order = Window.partitionBy("competition_id", "season_id").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("scored").desc(),
        F.col("team_id").asc())
    return ranked.select(
        "competition_id", "season_id", "team_id",
        F.row_number().over(order).alias("position"),
        "played", "wins", "draws", "losses", "scored", "conceded", "goal_diff", "points")


def standings_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running points and position of each team after every matchday of a season.

    A team's position on matchday m ranks every team of the season that has
    played by m, with the totals each had then. The ranking grid holds one row
    per (matchday of the season, team already seen), so it grows with
    teams x matchdays of a season, never with pairs of teams; totals are carried
    forward with ``last(ignorenulls)`` over each team's matchdays.
    """
    app = _league_appearances(spark, tables_dir).where(F.col("matchday").isNotNull())
    season = ["competition_id", "season_id"]
    per_day = app.groupBy(*season, "matchday", "team_id").agg(
        F.count(F.lit(1)).alias("day_played"),
        F.sum(F.when(F.col("outcome") == "W", 3).when(F.col("outcome") == "D", 1)
              .otherwise(0)).alias("day_points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("day_goal_diff"))
    # One row per team and matchday, read by three branches below: stored once
    # in the checkpoint folder so the match records are scanned a single time.
    per_day = checkpointed(per_day)
    by_team = Window.partitionBy(*season, "team_id").orderBy("matchday")
    running = per_day.select(
        *season, "matchday", "team_id",
        F.sum("day_played").over(by_team).cast("bigint").alias("cum_played"),
        F.sum("day_points").over(by_team).cast("bigint").alias("cum_points"),
        F.sum("day_goal_diff").over(by_team).cast("bigint").alias("cum_goal_diff"),
        F.lit(True).alias("played_today"))
    first_day = running.groupBy(*season, "team_id").agg(F.min("matchday").alias("first_day"))
    days = running.select(*season, "matchday").distinct()
    grid = days.join(first_day, season).where(F.col("matchday") >= F.col("first_day")) \
        .select(*season, "matchday", "team_id")
    filled = grid.join(running, [*season, "matchday", "team_id"], "left")
    carry = by_team.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = filled.select(
        *season, "matchday", "team_id", "played_today",
        *[F.last(c, ignorenulls=True).over(carry).alias(c)
          for c in ("cum_played", "cum_points", "cum_goal_diff")])
    order = Window.partitionBy(*season, "matchday").orderBy(
        F.col("cum_points").desc(), F.col("cum_goal_diff").desc(), F.col("team_id").asc())
    return (filled.withColumn("position", F.row_number().over(order))
            .where(F.col("played_today").isNotNull())
            .select(*season, "matchday", "team_id", "cum_played", "cum_points",
                    "cum_goal_diff", "position"))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of every pair of teams that have met, whichever side was home."""
    m = played_matches(spark, tables_dir).where(
        F.col("home_id").isNotNull() & F.col("away_id").isNotNull()
        & (F.col("home_id") != F.col("away_id")))
    home_is_a = F.col("home_id") < F.col("away_id")
    a_code = F.when(home_is_a, F.lit(HOME_WIN)).otherwise(F.lit(AWAY_WIN))
    b_code = F.when(home_is_a, F.lit(AWAY_WIN)).otherwise(F.lit(HOME_WIN))
    pairs = m.select(
        F.least("home_id", "away_id").alias("team_a"),
        F.greatest("home_id", "away_id").alias("team_b"),
        (F.col("winner") == a_code).alias("a_won"),
        (F.col("winner") == DRAW).alias("drawn"),
        (F.col("winner") == b_code).alias("b_won"),
        F.when(home_is_a, F.col("full_time_home")).otherwise(F.col("full_time_away")).alias("ga"),
        F.when(home_is_a, F.col("full_time_away")).otherwise(F.col("full_time_home")).alias("gb"),
        parse_kickoff("utc_date").alias("kickoff"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if("a_won").alias("wins_a"),
        F.count_if("drawn").alias("draws"),
        F.count_if("b_won").alias("wins_b"),
        F.sum("ga").cast("bigint").alias("goals_a"),
        F.sum("gb").cast("bigint").alias("goals_b"),
        F.max("kickoff").alias("last_kickoff"))


def halftime_turnarounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose half-time leader drew or lost."""
    m = played_matches(spark, tables_dir).where(
        F.col("half_time_home").isNotNull() & F.col("half_time_away").isNotNull())
    leader = (F.when(F.col("half_time_home") > F.col("half_time_away"), F.lit("home"))
              .when(F.col("half_time_home") < F.col("half_time_away"), F.lit("away")))
    leader_code = F.when(F.col("ht_leader") == "home", F.lit(HOME_WIN)).otherwise(F.lit(AWAY_WIN))
    return (m.withColumn("ht_leader", leader)
            .where(F.col("ht_leader").isNotNull() & (F.col("winner") != leader_code))
            .select("match_id", "competition_id", "season_id", "ht_leader",
                    "half_time_home", "half_time_away", "full_time_home", "full_time_away",
                    "winner",
                    F.when(F.col("winner") == DRAW, F.lit("draw"))
                    .otherwise(F.lit("reversed")).alias("result")))


def _referee_rows(matches: DataFrame) -> DataFrame:
    """One row per element of each match's referee list, with its 1-based place."""
    return matches.select(
        "match_id", "competition_id",
        F.posexplode("referees").alias("pos", "ref")).select(
        "match_id", "competition_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("ref.id").alias("referee_id"),
        F.col("ref.name").alias("referee_name"),
        F.col("ref.type").alias("role"),
        F.col("ref.nationality").alias("nationality"))


def referee_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per referee assignment of a current match."""
    return _referee_rows(current_matches(spark, tables_dir))


def referee_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per main referee: matches with a known result, how they ended, average goals.

    Assignments are unnested from the same current, played matches they are
    counted over, so no join back to the matches is needed.
    """
    played = played_matches(spark, tables_dir)
    refs = (played.select("match_id", "winner", _goals().alias("goals"),
                          F.explode("referees").alias("ref"))
            .where((F.col("ref.type") == "REFEREE") & F.col("ref.id").isNotNull())
            .select("match_id", "winner", "goals", F.col("ref.id").alias("referee_id"),
                    F.col("ref.name").alias("referee_name")))
    per_match = refs.groupBy("referee_id", "match_id").agg(
        F.first("winner").alias("winner"), F.first("goals").alias("goals"),
        F.count(F.lit(1)).alias("listed"), F.mode("referee_name").alias("name"))
    return per_match.groupBy("referee_id").agg(
        F.mode("name").alias("referee_name"),
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == HOME_WIN).alias("home_wins"),
        F.count_if(F.col("winner") == DRAW).alias("draws"),
        F.count_if(F.col("winner") == AWAY_WIN).alias("away_wins"),
        F.avg("goals").cast("double").alias("avg_goals"))


def approx_team_count(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct team ids per competition (HyperLogLog++ sketch).

    The sketch is merged from partial sketches, so the cost per competition is
    fixed however many rows it has.
    """
    fx = tables.fixtures(spark, tables_dir)
    ids = fx.select("competition_id",
                    F.explode(F.array("home_id", "away_id")).alias("team_id"))
    return ids.groupBy("competition_id").agg(
        F.approx_count_distinct("team_id", rsd).cast("double").alias("approx_teams"))


def approx_goal_quantiles(spark: SparkSession, tables_dir: str,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of goals per played match.

    ``percentile_approx`` keeps a mergeable summary per group; its rank error is
    at most matches / accuracy.
    """
    m = played_matches(spark, tables_dir)
    q = m.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.percentile_approx(_goals(), [0.5, 0.9], accuracy).alias("q"))
    return q.select("competition_id", "matches", F.col("q")[0].cast("int").alias("q50"),
                    F.col("q")[1].cast("int").alias("q90"))
