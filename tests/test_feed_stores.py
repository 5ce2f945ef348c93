"""Kept response bodies and the refreshed team catalogue."""

from __future__ import annotations

import json

import pytest

from formtable.plans import feed_stores
from formtable.plans.feed_stores import feed_retention, refreshed_catalogue, retain_bodies, team_catalog_refresh, team_mentions
from formtable.plans.feed_stores_sql import FEED_RETENTION_SQL
from formtable.plans.feeds import feed_ingest
from formtable.sources import tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_retention_matches_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(feed_retention(spark, tables_dir), duck(tables_dir), FEED_RETENTION_SQL)


def test_kept_bodies_serve_every_match(spark, mid_dir, tmp_path):
    fetches = tables.feed_fetches(spark, mid_dir)
    retain_bodies(fetches, f"{tmp_path}/once")
    kept = tables.feed_fetches(spark, f"{tmp_path}/once")
    assert 0 < kept.count() < fetches.count() and kept.schema == fetches.schema
    assert sorted(feed_ingest(spark, f"{tmp_path}/once").collect()) == sorted(feed_ingest(spark, mid_dir).collect())
    again = spark.read.parquet(retain_bodies(kept, f"{tmp_path}/twice"))
    assert again.where("not keep").count() == 0


def by_hand(teams, fetches):
    """The refreshed catalogue, with plain dictionaries."""
    newest = {}
    for f in fetches:
        try:
            doc = json.loads(f["payload"]) if f["http_status"] == 200 and f["payload"] else None
        except ValueError:
            continue
        for place, m in enumerate((doc.get("matches") if isinstance(doc, dict) else None) or []):
            for away in (False, True):
                team = (m or {}).get("awayTeam" if away else "homeTeam")
                if team and type(team.get("id")) is int:
                    rank = (m.get("lastUpdated") or "", f["requested_at"], f["fetch_id"], place, away)
                    newest[team["id"]] = max(newest.get(team["id"], (rank, {})), (rank, team), key=lambda x: x[0])
    out = {t["team_id"]: (*(t[c] for c in feed_stores.DETAILS), t["last_updated"], "unchanged") for t in teams}
    for i, (rank, team) in newest.items():
        seen = [team.get(given) for given in feed_stores.DETAILS.values()]
        if i not in out:
            out[i] = (*seen, rank[0] or None, "added")
        elif rank[0] > out[i][4]:
            new = [s if s is not None else old for s, old in zip(seen, out[i])]
            if new != list(out[i][:4]):
                out[i] = (*new, rank[0], "changed")
    return out


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_catalogue(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.team_id: tuple(r)[1:] for r in team_catalog_refresh(spark, tables_dir).collect()}
    teams, fetches = tables.teams(spark, tables_dir), tables.feed_fetches(spark, tables_dir)
    assert got == by_hand(teams.collect(), fetches.collect())
    mentions = team_mentions(fetches)
    once = refreshed_catalogue(teams, mentions)
    assert once.columns == [*teams.columns, "action"]
    assert refreshed_catalogue(once.drop("action"), mentions).where("action != 'unchanged'").count() == 0


def test_nulls_and_new_clubs(spark):
    teams = spark.createDataFrame([(1, "A", "a", None, "x", "2", 7), (2, "B", None, None, None, "2", 8), (3, "C", None, None, None, "2", 9)],
                                  "team_id long, name string, short_name string, tla string, crest string, last_updated string, founded int")
    seen = spark.createDataFrame([(1, ("3", None, "aa", None, "x")), (2, ("1", "Z", "z", "z", "z")), (4, (None, "D", None, None, None)), (3, ("9", "C", None, None, None))],
                                 "team_id long, seen struct<last_updated:string,name:string,short_name:string,tla:string,crest:string>")
    assert sorted(tuple(r) for r in refreshed_catalogue(teams, seen).collect()) == [
        (1, "A", "aa", None, "x", "3", 7, "changed"), (2, "B", None, None, None, "2", 8, "unchanged"),
        (3, "C", None, None, None, "2", 9, "unchanged"), (4, "D", None, None, None, None, None, "added")]
