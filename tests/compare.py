"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((_norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, columns_only=False):
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == cols, (df.columns, cols)
    if columns_only:
        return
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, [str(d)[:600] for d in diffs[:3]]
