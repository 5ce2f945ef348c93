"""Checks of fetched feeds: against a walk with plain JSON, day by day, and with planted faults."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructType

from formtable.plans.feed_checks import departures, fetch_coverage_gaps, schema_drift, uncovered
from formtable.plans.feed_checks_sql import FETCH_COVERAGE_GAPS_SQL
from formtable.sources.feed_schema import feed_schema
from tests.compare import assert_same, duck


def walk(value, declared, path=""):
    below = f"{path}." if path else ""
    if value is None:
        return
    if isinstance(declared, StructType):
        if not isinstance(value, dict):
            yield path, "type"
            return
        known = {f.name: f.dataType for f in declared.fields}
        for name, v in value.items():
            yield from walk(v, known[name], below + name) if name in known else [(below + name, "unknown")]
    elif isinstance(declared, ArrayType):
        for v in value if isinstance(value, list) else []:
            yield from walk(v, declared.elementType, path + "[]")
        if not isinstance(value, list):
            yield path, "type"
    elif isinstance(declared, MapType):
        if not isinstance(value, dict):
            yield path, "type"
            return
        yield from ((below + name, "type") for name, v in value.items() if isinstance(v, (dict, list)))
    elif isinstance(declared, IntegerType):
        if type(value) is not int or not -2**31 <= value < 2**31:
            yield path, "type"
    elif isinstance(value, (dict, list)):
        yield path, "type"


def by_walk(fetches):
    found = defaultdict(lambda: [0, set(), dt.datetime.max])
    for r in fetches:
        try:
            doc = json.loads(r["payload"]) if r["http_status"] == 200 and r["payload"] else None
        except ValueError:
            continue
        for problem in walk(doc, feed_schema()) if isinstance(doc, dict) else ():
            seen = found[problem]
            seen[0] += 1
            seen[1].add(r["fetch_id"])
            seen[2] = min(seen[2], r["requested_at"])
    return sorted((*k, n, len(ids), at) for k, (n, ids, at) in found.items())


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_drift_is_what_a_plain_walk_finds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    fetches = spark.read.parquet(f"{tables_dir}/feed_fetches.parquet").collect()
    assert sorted(tuple(r) for r in schema_drift(spark, tables_dir).collect()) == by_walk(fetches)


# Made-up bodies with faults at several depths.
BODIES = ['{"matches":[{"id":4294967296,"Id":1,"score":{"fullTime":{"home":"2","away":1.0,"extra":null}}},7,null]}',
          '{"matches":{"id":1},"competition":[],"filters":{"a":1,"b":[2],"c":{"d":3},"e":null},"x":{"y":1}}',
          '{"matches":[{"referees":[{"id":1,"name":true},{"id":[1],"name":{"n":1}}],"utcDate":5}],"resultSet":"none"}',
          '{"matches":[],"filters":7}', '{"matches":[', "", " ", "[1]", '{"matches":[{"id":-2147483648,"score":null}]} x']


def test_planted_faults(spark, tmp_path):
    start = dt.datetime(2025, 1, 1)
    rows = [(i, 1, start - dt.timedelta(days=i), 200, body) for i, body in enumerate(BODIES * 2)] + [
        (99, 1, start, 500, '{"message":"made up"}'), (98, 1, start, 200, None)]
    spark.createDataFrame(rows, "fetch_id long, competition_id long, requested_at timestamp, http_status int, payload string") \
        .write.parquet(f"{tmp_path}/feed_fetches.parquet")
    got = sorted(tuple(r) for r in schema_drift(spark, str(tmp_path)).collect())
    fetches = spark.read.parquet(f"{tmp_path}/feed_fetches.parquet").collect()
    assert got == by_walk(fetches)
    assert {(p, k) for p, k, *_ in got} >= {
        ("matches[].Id", "unknown"), ("matches[].id", "type"), ("matches[].score.fullTime.away", "type"), ("matches[]", "type"),
        ("matches", "type"), ("filters.b", "type"), ("x", "unknown"), ("matches[].referees[].name", "type"), ("filters", "type")}


def test_the_schema_below_a_value_is_not_worked_out(spark):
    declared = StructType().add("a", ArrayType(StructType().add("b", "string"))).add("c", MapType(StringType(), StringType()))
    found = spark.sql("select parse_json('{\"a\":[{\"b\":[1]},{\"b\":2,\"d\":{}}],\"c\":null}') as v from range(1)").select(
        departures(F.col("v"), declared))
    assert "schemaofvariant" not in found._jdf.queryExecution().analyzed().toString().lower().replace("_", "")
    assert sorted(map(tuple, found.first()[0])) == [("a[].b", "type"), ("a[].d", "unknown")]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_gaps_match_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(fetch_coverage_gaps(spark, tables_dir), duck(tables_dir), FETCH_COVERAGE_GAPS_SQL)


def test_gaps_between_odd_ranges(spark):
    day = dt.date(2025, 1, 1)

    def on(n):
        return None if n is None else day + dt.timedelta(days=n)

    ranges = {1: [(2, 8), (3, 4), (9, 9), (12, 30)], 2: [(-5, 3), (-9, -6), (7, 6), (None, 9), (5, None), (3, 5), (3, 5)],
              3: [], 4: [(-1, 10)], 5: [(10, 10)], 6: [(11, 20)]}
    rows = spark.createDataFrame([(k, on(a), on(b)) for k, v in ranges.items() for a, b in v], "k int, date_from date, date_to date")
    keys = spark.createDataFrame([(k,) for k in ranges], "k int")
    got = {(r.k, (r.gap_from - day).days, (r.gap_to - day).days) for r in uncovered(rows, keys, "k", day, on(10)).collect()}
    want = set()
    for k, held in ranges.items():
        free = [d for d in range(11) if not any(a is not None and b is not None and a <= d <= b for a, b in held)]
        for d in free:
            if d - 1 not in free:
                want.add((k, d, next(e for e in range(d, 12) if e + 1 not in free)))
    assert got == want
