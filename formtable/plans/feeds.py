"""Feed jobs over raw fetch responses: decode, check, flatten, refresh, ingest.

Each fetch row carries one response body. Bodies are decoded in the JVM with
the declared schema (``formtable.sources.payloads``); every report below is a
DataFrame plan over the decoded column, so the work is spread over the fetch
rows and no body passes through the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formtable.functions.kickoff import utc_literal
from formtable.operators import form, snapshots
from formtable.operators.appearances import literal_appearances, team_appearances
from formtable.operators.versions import latest_per_key
from formtable.session import new_work_dir
from formtable.sources import tables
from formtable.sources.payloads import (body_problem, comparable, decode_documents,
                                        decode_payloads, encode_documents, null_match_leaves)
from formtable.sources.published import publish

OK_STATUS = 200
SPLIT = dt.datetime(2025, 6, 15)
AS_OF = dt.datetime(2025, 6, 22, 12)
TTL_DAYS = 7
N = 5
DAY_MICROS = 86_400_000_000


# ------------------------------------------------------------------ decoding

def decoded_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch row with ``doc``, ``decoded`` and ``usable`` added."""
    return usable_fetches(tables.feed_fetches(spark, tables_dir))


def usable_fetches(fetches: DataFrame) -> DataFrame:
    """Fetch rows with ``doc``, ``decoded`` and ``usable``: a successful body that is a feed document with matches."""
    ff = decode_payloads(fetches)
    usable = ((F.col("http_status") == OK_STATUS) & F.col("decoded")
              & F.col("doc.matches").isNotNull())
    return ff.withColumn("usable", F.coalesce(usable, F.lit(False)))


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope fields and match count of each fetch body that is present."""
    ff = decoded_fetches(spark, tables_dir).where(F.col("payload").isNotNull())
    m = F.col("doc.matches")
    return ff.select(
        "fetch_id", "decoded",
        F.col("doc.competition.id").alias("competition_id"),
        F.col("doc.competition.code").alias("competition_code"),
        F.col("doc.resultSet.count").alias("result_count"),
        F.col("doc.resultSet.played").alias("result_played"),
        F.col("doc.resultSet.first").alias("result_first"),
        F.col("doc.resultSet.last").alias("result_last"),
        F.when(m.isNotNull(), F.size(m)).alias("n_matches"))


def _successful(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_fetches(spark, tables_dir).where(F.col("http_status") == OK_STATUS)


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful fetches whose body cannot serve as a feed document, with the reason."""
    ff = _successful(spark, tables_dir).withColumn("reason", body_problem())
    return ff.where(F.col("reason").isNotNull()).select(
        "fetch_id", "competition_id", "requested_at", "reason",
        F.coalesce(F.length("payload"), F.lit(0)).alias("body_chars"))


def resultset_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded documents whose declared result count disagrees with their matches."""
    ff = _successful(spark, tables_dir).where(
        F.col("decoded") & F.col("doc.matches").isNotNull())
    declared, actual = F.col("doc.resultSet.count"), F.size("doc.matches")
    return ff.where(declared.isNull() | (declared != actual)).select(
        "fetch_id", "competition_id", declared.alias("declared_count"),
        actual.alias("actual_count"))


def feed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each decoded document to JSON and decode it again: is it unchanged?"""
    ff = _successful(spark, tables_dir).where(F.col("decoded"))
    again = decode_documents(encode_documents(F.col("doc")))
    return ff.select(
        "fetch_id",
        comparable(F.col("doc")).eqNullSafe(comparable(again)).alias("same"),
        null_match_leaves(F.col("doc.matches")).cast("bigint").alias("n_leaves_null"))


def match_fields(m: Column) -> list[Column]:
    """Flat columns of a match element, named as in the flat match records (``home_name`` etc.)."""
    return [
        m["id"].alias("match_id"),
        m["competition"]["id"].alias("competition_id"),
        m["competition"]["code"].alias("competition_code"),
        m["season"]["id"].alias("season_id"),
        m["utcDate"].alias("utc_date"),
        m["status"].alias("status"),
        m["matchday"].alias("matchday"),
        m["stage"].alias("stage"),
        m["lastUpdated"].alias("last_updated"),
        m["homeTeam"]["id"].alias("home_id"),
        m["homeTeam"]["name"].alias("home_name"),
        m["awayTeam"]["id"].alias("away_id"),
        m["awayTeam"]["name"].alias("away_name"),
        m["score"]["winner"].alias("winner"),
        m["score"]["fullTime"]["home"].alias("full_time_home"),
        m["score"]["fullTime"]["away"].alias("full_time_away"),
        F.when(m["referees"].isNotNull(), F.size(m["referees"])).alias("n_referees")]


def flat_elements(docs: DataFrame, keep: tuple[str, ...] = ("fetch_id",),
                  include_null: bool = False) -> DataFrame:
    """One row per match element of each ``doc``, with flat match columns.

    Null elements are dropped unless ``include_null``, when they give a row of
    nulls.
    """
    rows = docs.select(*keep, F.explode("doc.matches").alias("m"))
    if not include_null:
        rows = rows.where(F.col("m").isNotNull())
    return rows.select(*keep, *match_fields(F.col("m")))


def matches_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null match element of every decoded body, as fetched."""
    ff = _successful(spark, tables_dir).where(F.col("decoded"))
    flat = flat_elements(ff, keep=("fetch_id", "requested_at"))
    return flat.select(
        "fetch_id", "requested_at", "match_id", "competition_id", "competition_code",
        "season_id", "utc_date", "status", "matchday", "stage", "last_updated", "home_id",
        F.col("home_name").alias("home_team"), "away_id", F.col("away_name").alias("away_team"),
        "winner", F.col("full_time_home").alias("home_goals"),
        F.col("full_time_away").alias("away_goals"), "n_referees")


# ------------------------------------------------------------------ health

def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch attempts per competition: successes, failure kinds, unusable bodies, gaps.

    Gaps are found within each day, then between days, so that no task holds all
    fetches of a competition.
    """
    status, at = F.col("http_status"), F.unix_micros("requested_at")
    day = F.floor(at / F.lit(DAY_MICROS)).alias("day")
    ff = decoded_fetches(spark, tables_dir).select(
        "competition_id", "requested_at", "http_status", "usable", at.alias("at"), day)
    earlier = F.lag("at").over(Window.partitionBy("competition_id", "day").orderBy("at"))
    counts = {
        "attempts": F.lit(True),
        "ok": status == OK_STATUS,
        "timeouts": status.isNull(),
        "rate_limited": status == 429,
        "server_errors": status.between(500, 599),
        "other_errors": (status != OK_STATUS) & (status != 429) & ~status.between(500, 599),
        "unusable": (status == OK_STATUS) & ~F.col("usable")}
    daily = ff.withColumn("gap", F.col("at") - earlier).groupBy("competition_id", "day").agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
        F.max(F.when(F.col("usable"), F.col("requested_at"))).alias("last_usable_at"),
        F.max("gap").alias("gap"), F.min("at").alias("first"), F.max("at").alias("last"))
    night = F.col("first") - F.lag("last").over(Window.partitionBy("competition_id").orderBy("day"))
    return daily.withColumn("gap", F.greatest("gap", night)).groupBy("competition_id").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.max("last_usable_at").alias("last_usable_at"),
        F.coalesce(F.max("gap") / F.lit(DAY_MICROS), F.lit(0.0)).alias("max_gap_days"))


# ------------------------------------------------------------------ snapshots

def fetch_snapshots(fetches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fetch rows as snapshots: ``competition_id, snapshot_id, fetched_at, ok``."""
    return fetches.select("competition_id", F.col("fetch_id").alias("snapshot_id"),
                          F.col("requested_at").alias("fetched_at"),
                          F.col("usable").alias("ok"), *keep)


def snapshot_staleness(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                       ttl_days: int = TTL_DAYS) -> DataFrame:
    """Each competition's latest usable snapshot up to ``as_of`` and whether it is stale."""
    snaps = fetch_snapshots(decoded_fetches(spark, tables_dir))
    return snapshots.staleness(snaps, utc_literal(as_of), ttl_days)


def _split(spark, tables_dir, split: dt.datetime, as_of: dt.datetime,
           keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    snaps = fetch_snapshots(decoded_fetches(spark, tables_dir), keep)
    cut, end = utc_literal(split), utc_literal(as_of)
    current = snaps.where(F.col("fetched_at") < cut)
    incoming = snaps.where((F.col("fetched_at") >= cut) & (F.col("fetched_at") <= end))
    return current, incoming


def refresh_store(spark: SparkSession, decision: DataFrame, store_dir: str) -> str:
    """Store the refreshed snapshots' bodies, replacing only their competitions.

    The chosen rows are first staged in their own folder and read back from
    there, so the store is never overwritten while it is being read; the
    partition overwrite then replaces only the competitions that were
    refreshed. Other stored competitions are untouched.
    """
    staging = f"{store_dir}/_staging/{new_work_dir(spark, 'refresh').rsplit('/', 1)[-1]}"
    (decision.where(F.col("action") == snapshots.REFRESHED)
     .select("competition_id", "snapshot_id", "fetched_at", "payload")
     .write.mode("overwrite").parquet(staging))
    staged = spark.read.parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("competition_id").parquet(f"{store_dir}/snapshots"))
    return f"{store_dir}/snapshots"


def snapshot_refresh(spark: SparkSession, tables_dir: str, split: dt.datetime = SPLIT,
                     as_of: dt.datetime = AS_OF, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Refresh action per competition; the refreshed bodies are stored on the way."""
    current, incoming = _split(spark, tables_dir, split, as_of, keep=("payload",))
    decision = snapshots.refresh_decision(current, incoming, utc_literal(as_of), ttl_days,
                                          keep=("payload",))
    store = new_work_dir(spark, "snapshot-store")
    decision_path = f"{store}/decision"
    decision.write.mode("overwrite").parquet(decision_path)
    stored = spark.read.parquet(decision_path)
    refresh_store(spark, stored, store)
    return stored.select("competition_id", "snapshot_id", "fetched_at", "action")


# ------------------------------------------------------------------ form from feeds

def feed_form_literal(spark: SparkSession, tables_dir: str, n: int = N) -> DataFrame:
    """The legacy combined ranking, per competition, from its latest usable document.

    Null match elements take part as rows of nulls, as they would in a script
    that explodes the document.
    """
    snaps = fetch_snapshots(decoded_fetches(spark, tables_dir), keep=("doc",))
    latest = snapshots.latest_snapshot(snaps, usable_only=True)
    rows = latest.select(F.col("competition_id").alias("feed_competition"), "doc")
    flat = flat_elements(rows, keep=("feed_competition",), include_null=True)
    by = ["feed_competition"]
    app = literal_appearances(flat, carry=tuple(by))
    overall = form.literal_overall_form(
        form.literal_venue_form(form.literal_recent(app, n, by), by), n, by)
    return overall.withColumnRenamed("feed_competition", "competition_id")


def newest_first(*ties: str) -> list[Column]:
    """Order of a match's versions: last update, then ``ties``, greatest first."""
    return [F.col(c).desc_nulls_last() for c in ("last_updated", *ties)]


def run_refresh_and_publish(spark: SparkSession, tables_dir: str, out_dir: str,
                            split: dt.datetime = SPLIT, as_of: dt.datetime = AS_OF,
                            ttl_days: int = TTL_DAYS, n: int = N) -> str:
    """Weekly job: refresh snapshots, flatten the chosen documents, publish overall form.

    Everything is stored under fixed names in ``out_dir``: the decision, the
    snapshots and the published form (``read_published``), whose new version's path
    is returned. Each write replaces what it is about, so a run stopped midway and
    started again in the same folder publishes the same table.
    """
    current, incoming = _split(spark, tables_dir, split, as_of, keep=("payload", "doc"))
    decision = snapshots.refresh_decision(current, incoming, utc_literal(as_of), ttl_days,
                                          keep=("payload", "doc"))
    decision.write.mode("overwrite").parquet(f"{out_dir}/decision")
    chosen = spark.read.parquet(f"{out_dir}/decision")
    refresh_store(spark, chosen, out_dir)
    docs = chosen.where(F.col("action") != snapshots.MISSING).select(
        F.col("snapshot_id").alias("fetch_id"), "doc")
    flat = flat_elements(docs).where(F.col("match_id").isNotNull())
    matches = latest_per_key(flat, ["match_id"], newest_first("fetch_id"))
    overall = form.overall_form_of(team_appearances(matches), n)
    return publish(overall.withColumn("team_id", F.col("team_id").cast("bigint")), f"{out_dir}/overall_form")


def refresh_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The form table that the weekly job publishes."""
    out_dir = new_work_dir(spark, "refresh-and-publish")
    return spark.read.parquet(run_refresh_and_publish(spark, tables_dir, out_dir))


# ------------------------------------------------------------------ ingest

INGEST_COLUMNS = ["match_id", "competition_id", "utc_date", "status", "last_updated",
                  "home_id", "home_team", "away_id", "away_team", "home_goals", "away_goals",
                  "winner", "fetch_id"]


def decoded_rows(fetches: DataFrame) -> DataFrame:
    """Successful bodies, each decoded once: a row per match element, or one without a match.

    ``reason`` tells why a body cannot be used; such a body has one row.
    """
    ok = decode_payloads(fetches.where(F.col("http_status") == OK_STATUS))
    rows = ok.select("fetch_id", F.col("competition_id").alias("fetched_competition"), "requested_at",
                     body_problem().alias("reason"),
                     F.coalesce(F.length("payload"), F.lit(0)).alias("body_chars"),
                     F.col("doc.matches").alias("matches"))
    # A step of its own, so that nothing about the body is worked out again for each match.
    rows = rows.select("*", F.explode_outer("matches").alias("m"))
    return rows.select("fetch_id", "fetched_competition", "requested_at", "reason", "body_chars",
                       *match_fields(F.col("m")))


def bad_bodies(rows: DataFrame) -> DataFrame:
    """The unusable bodies among ``decoded_rows``."""
    return rows.where(F.col("reason").isNotNull()).select(
        "fetch_id", F.col("fetched_competition").alias("competition_id"), "requested_at", "reason",
        "body_chars")


def feed_matches(rows: DataFrame) -> DataFrame:
    """The matches among ``decoded_rows``, every version, with the columns that ingest stores."""
    return rows.where(F.col("match_id").isNotNull()).select(
        "match_id", "competition_id", "utc_date", "status", "last_updated", "home_id",
        F.col("home_name").alias("home_team"), "away_id", F.col("away_name").alias("away_team"),
        F.col("full_time_home").alias("home_goals"), F.col("full_time_away").alias("away_goals"),
        "winner", "fetch_id", "requested_at", "season_id")


def run_feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Decode, quarantine bad bodies, and store the flat matches table by competition.

    The decoded rows are stored once and serve both outputs. All are full rewrites
    of their folders, so running the job again, or after a stop, stores the same
    tables.
    """
    paths = {"quarantine": f"{out_dir}/quarantine", "matches": f"{out_dir}/matches"}
    decoded_rows(tables.feed_fetches(spark, tables_dir)).write.mode("overwrite") \
        .parquet(f"{out_dir}/decoded")
    rows = spark.read.parquet(f"{out_dir}/decoded")
    bad_bodies(rows).write.mode("overwrite").parquet(paths["quarantine"])
    newest = latest_per_key(feed_matches(rows), ["match_id"], newest_first("requested_at", "fetch_id"))
    (newest.select(*INGEST_COLUMNS).hint("rebalance", "competition_id")
     .write.mode("overwrite").partitionBy("competition_id").parquet(paths["matches"]))
    return paths


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The stored flat matches table, columns in their declared order and types."""
    return spark.read.parquet(path).select(
        F.col("match_id").cast("int"), F.col("competition_id").cast("int"),
        *[c for c in INGEST_COLUMNS if c not in ("match_id", "competition_id")])


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the stored matches table."""
    paths = run_feed_ingest(spark, tables_dir, new_work_dir(spark, "feed-ingest"))
    return read_ingested(spark, paths["matches"])
