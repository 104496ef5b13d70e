"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

TABLES = ("taxi_trips", "trip_requests", "card_transactions", "trip_csv_lines", "card_csv_lines")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-7, abs_tol: float = 1e-7):
    """The Spark frame and the SQL result hold the same bag of rows (columns by name)."""
    names, expected = duck_rows(data_dir, sql)
    assert [n.lower() for n in names] == [c.lower() for c in spark_df.columns], (names, spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got = sorted(got, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    expected = sorted(expected, key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    for g, e in zip(got, expected):
        assert all(close(x, y, rel, abs_tol) for x, y in zip(g, e)), (g, e)
