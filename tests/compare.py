"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["articles", "section_rows", "annotation_log", "deliveries", "documents"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"expected-result SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(got: Counter, want: Counter, label: str = "") -> None:
    extra = got - want
    lost = want - got
    assert not extra and not lost, f"{label}: only in Spark {list(extra.items())[:3]}; only in the expected rows {list(lost.items())[:3]}"
