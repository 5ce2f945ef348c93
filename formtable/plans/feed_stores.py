"""Upkeep of what is stored from feeds: response bodies that are still needed, and the team catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.operators.versions import latest_per_key
from formtable.plans.feeds import OK_STATUS, decoded_rows, feed_matches, newest_first, usable_fetches
from formtable.session import new_work_dir
from formtable.sources import tables

DETAILS = {"name": "name", "short_name": "shortName", "tla": "tla", "crest": "crest"}  # and their names in feeds


# ------------------------------------------------------------------ response bodies

def retain_bodies(fetches: DataFrame, out_dir: str) -> str:
    """Store only the fetches still needed under ``out_dir``, and a record of all; returns the record's path.

    A fetch is needed if some match has its newest version there, or if it is the latest usable
    one of its competition. ``out_dir`` is a new folder of tables, whose ``feed_fetches`` hold
    the kept rows unchanged. The old store is only read, so it can go once this has returned.
    """
    spark = fetches.sparkSession
    decoded_rows(fetches).write.mode("overwrite").parquet(f"{out_dir}/decoded")
    rows = spark.read.parquet(f"{out_dir}/decoded")
    newest = latest_per_key(feed_matches(rows), ["match_id"], newest_first("requested_at", "fetch_id"))
    served = newest.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("matches_served"))
    usable = rows.where("reason is null").select(
        "fetch_id", "requested_at", F.col("fetched_competition").alias("competition_id"), F.lit(True).alias("usable")).distinct()
    latest = usable.groupBy("competition_id").agg(F.max(F.struct("requested_at", "fetch_id")).alias("last"))
    record = (fetches.select("fetch_id", "competition_id").join(usable.select("fetch_id", "usable"), "fetch_id", "left")
              .join(served, "fetch_id", "left").join(latest.select(F.col("last.fetch_id").alias("fetch_id"), F.lit(True).alias("latest")), "fetch_id", "left")
              .select("fetch_id", "competition_id", F.coalesce("usable", F.lit(False)).alias("usable"),
                      F.coalesce("matches_served", F.lit(0)).alias("matches_served"),
                      (F.col("matches_served").isNotNull() | F.col("latest").isNotNull()).alias("keep")))
    record.write.mode("overwrite").parquet(f"{out_dir}/record")
    kept = spark.read.parquet(f"{out_dir}/record").where("keep").select("fetch_id")
    fetches.join(kept, "fetch_id", "left_semi").select(*fetches.columns).write.mode("overwrite").parquet(tables.table_path(out_dir, "feed_fetches"))
    return f"{out_dir}/record"


def feed_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetch with the number of matches that it still serves, and whether its body was kept."""
    return spark.read.parquet(retain_bodies(tables.feed_fetches(spark, tables_dir), new_work_dir(spark, "feed-retention")))


# ------------------------------------------------------------------ team catalogue

def team_mentions(fetches: DataFrame) -> DataFrame:
    """``(team_id, seen)``: the newest details of each team in the matches of decoded bodies.

    Newest by the match's last update, then by the request, and then by the place in the document.
    """
    docs = usable_fetches(fetches).where((F.col("http_status") == OK_STATUS) & F.col("decoded"))
    matches = docs.select("requested_at", "fetch_id", F.posexplode("doc.matches").alias("place", "m"))

    def side(team: str) -> Column:
        own = F.col(f"m.{team}")
        return F.struct(own["id"].cast("bigint").alias("team_id"), F.lit(team == "awayTeam").alias("away"), F.struct(
            F.col("m.lastUpdated").alias("last_updated"), *[own[given].alias(name) for name, given in DETAILS.items()]).alias("seen"))

    sides = matches.select("requested_at", "fetch_id", "place", F.col("m.lastUpdated").alias("at"), F.inline(F.array(side("homeTeam"), side("awayTeam"))))
    return sides.where("team_id is not null").groupBy("team_id").agg(
        F.max_by("seen", F.struct("at", "requested_at", "fetch_id", "place", "away")).alias("seen"))


def refreshed_catalogue(teams: DataFrame, mentions: DataFrame) -> DataFrame:
    """``teams`` with new clubs added and newer details taken over, and the ``action`` for each row.

    A null never replaces a value, and a row whose details stay the same keeps its ``last_updated``.
    """
    both = teams.withColumn("_stored", F.lit(True)).join(mentions, "team_id", "full")
    newer = F.coalesce(F.col("seen.last_updated") > F.col("last_updated"), F.lit(False)) | F.col("_stored").isNull()
    taken = {name: F.when(newer, F.coalesce(f"seen.{name}", name)).otherwise(F.col(name)) for name in DETAILS}
    altered = F.lit(False)
    for name, value in taken.items():
        altered = altered | ~value.eqNullSafe(F.col(name))
    action = F.when(F.col("_stored").isNull(), "added").when(altered, "changed").otherwise("unchanged")
    both = both.withColumns({"action": action, "_new": F.struct(*[value.alias(name) for name, value in taken.items()])})
    updated = F.when(F.col("action") == "unchanged", F.col("last_updated")).otherwise(F.col("seen.last_updated"))
    return both.withColumns({"last_updated": updated, **{name: F.col(f"_new.{name}") for name in DETAILS}}).select(*teams.columns, "action")


def team_catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the refreshed team catalogue, with all its columns, and tell what became of each team."""
    path = f"{new_work_dir(spark, 'team-catalogue')}/teams"
    refreshed_catalogue(tables.teams(spark, tables_dir), team_mentions(tables.feed_fetches(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path).select("team_id", *DETAILS, "last_updated", "action")
