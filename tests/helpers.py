"""Comparison helpers: Spark results against DuckDB reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("raw_customers", "user_events", "sale_records", "products", "hotel_prospects", "hotel_reviews", "visibility_checks")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected_names, expected_rows, rel=1e-9, abs_tol=1e-9):
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(expected_names), (spark_df.columns, expected_names)
    exp = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(got) == len(exp), (len(got), len(exp))
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(same_value(x, y, rel, abs_tol) for x, y in zip(g, e)), (g, e)


def assert_matches_sql(spark_df, data_dir: str, sql: str, **tol):
    names, rows = duck_rows(data_dir, sql)
    assert_same_rows(spark_df, names, rows, **tol)


def sorted_rows(rows):
    """Rows sorted with NULLs allowed anywhere."""
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))
