"""Feed jobs: DuckDB reference SQL, laws of the round trip, ingest and refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formtable.plans import feeds
from formtable.plans import feeds_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("feed_scan", feeds.feed_scan, S.FEED_SCAN_SQL),
    ("payload_quarantine", feeds.payload_quarantine, S.PAYLOAD_QUARANTINE_SQL),
    ("resultset_check", feeds.resultset_check, S.RESULTSET_CHECK_SQL),
    ("fetch_health", feeds.fetch_health, S.FETCH_HEALTH_SQL),
    ("snapshot_staleness", feeds.snapshot_staleness, S.SNAPSHOT_STALENESS_SQL),
    ("snapshot_refresh", feeds.snapshot_refresh, S.SNAPSHOT_REFRESH_SQL),
    ("matches_flat", feeds.matches_flat, S.MATCHES_FLAT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_round_trip_keeps_every_document(spark, request, which):
    out = feeds.feed_payloads(spark, request.getfixturevalue(which))
    assert out.count() > 0
    assert out.where(~F.col("same")).count() == 0


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_ingest_keeps_newest_version_and_is_repeatable(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    flat = feeds.matches_flat(spark, tables_dir).where(F.col("match_id").isNotNull())
    first = feeds.run_feed_ingest(spark, tables_dir, str(tmp_path))
    once = sorted(feeds.read_ingested(spark, first["matches"]).collect())
    feeds.run_feed_ingest(spark, tables_dir, str(tmp_path))
    twice = sorted(feeds.read_ingested(spark, first["matches"]).collect())
    assert once == twice
    assert len(once) == flat.select("match_id").distinct().count()
    newest = {r["match_id"]: r["m"] for r in
              flat.groupBy("match_id").agg(F.max("last_updated").alias("m")).collect()}
    assert all(r["last_updated"] == newest[r["match_id"]] for r in once)


def test_refresh_store_replaces_only_refreshed_competitions(spark, mid_dir, tmp_path):
    store = str(tmp_path)
    rows = [(1, 10, "refreshed", "a"), (2, 20, "refreshed", "b")]
    first = spark.createDataFrame(rows, "competition_id int, snapshot_id int, action string, "
                                        "payload string").withColumn("fetched_at",
                                                                     F.current_timestamp())
    feeds.refresh_store(spark, first, store)
    second = spark.createDataFrame([(1, 11, "refreshed", "c"), (2, 21, "kept_stale", "x")],
                                   "competition_id int, snapshot_id int, action string, "
                                   "payload string").withColumn("fetched_at",
                                                                F.current_timestamp())
    path = feeds.refresh_store(spark, second, store)
    got = {(r[0], r[1]) for r in spark.read.parquet(path)
           .select("competition_id", "snapshot_id").collect()}
    assert got == {(1, 11), (2, 20)}


@pytest.mark.parametrize("name,fn,sql", [
    ("feed_form_literal", feeds.feed_form_literal, S.FEED_FORM_LITERAL_SQL),
    ("refresh_and_publish", feeds.refresh_and_publish, S.REFRESH_AND_PUBLISH_SQL),
], ids=["feed_form_literal", "refresh_and_publish"])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_feed_form_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)


def test_text_after_the_object_is_malformed(spark):
    # Made-up bodies.
    bodies = {'{"matches":[]}': None, ' {"matches":[null],\n"x":1}\n': None, '{"matches":[]} xyz': "malformed",
              '{"matches":[]}{"matches":[]}': "malformed", '{"matches":[]}}': "malformed", '{"matches":[': "malformed",
              '[{"matches":[]}]': "malformed", '{"matches":[]},{}': "malformed", "{}": "no_matches", " \n": "empty",
              '{"matches":"x"}': "no_matches", None: "empty"}
    df = feeds.decode_payloads(spark.createDataFrame([(b,) for b in bodies], "payload string"))
    got = {r.payload: r.reason for r in df.select("payload", feeds.body_problem().alias("reason")).collect()}
    assert got == bodies


def test_counts_null_leaves(spark):
    body = '{"matches":[{"id":1,"homeTeam":{"id":5,"name":"A"},"referees":[]}]}'  # made up
    df = feeds.decode_payloads(spark.createDataFrame([(body,), ('{"matches":[]}',)], "payload string"))
    full, none = [r[0] for r in df.select(feeds.null_match_leaves(F.col("doc.matches"))).collect()]
    fields = spark.createDataFrame([], feeds.decode_payloads(df.select("payload")).schema["doc"].dataType)
    match = fields.schema["matches"].dataType.elementType

    def leaves(kind):
        return sum(leaves(f.dataType) for f in kind.fields) if hasattr(kind, "fields") else 1

    assert (full, none) == (leaves(match) - 1 - 3, 0)  # without the list of referees and three values


def test_weekly_job_stopped_midway_publishes_the_same_table(spark, mid_dir, tmp_path, monkeypatch):
    whole = sorted(feeds.refresh_and_publish(spark, mid_dir).collect())
    with monkeypatch.context() as m:
        m.setattr(feeds.form, "overall_form_of", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            feeds.run_refresh_and_publish(spark, mid_dir, str(tmp_path))
    for _ in range(2):
        path = feeds.run_refresh_and_publish(spark, mid_dir, str(tmp_path))
        assert sorted(spark.read.parquet(path).collect()) == whole
    assert dict(spark.read.parquet(path).dtypes)["team_id"] == "bigint"


def test_equal_updates_fall_to_the_higher_fetch(spark):
    rows = spark.createDataFrame([(1, "u", 5, 2), (1, "u", 9, 1)], "match_id int, last_updated string, fetch_id int, requested_at int")
    assert feeds.latest_per_key(rows, ["match_id"], feeds.newest_first("fetch_id")).first().fetch_id == 9
