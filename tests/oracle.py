"""Compare a DataFrame with the result of reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["ledger", "feed_lines", "feed_files", "product_catalog", "lineitem", "orders", "customer", "nation", "region", "part"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered_by: list[str] | None = None) -> int:
    """The DataFrame holds the same columns and rows (as a multiset) as the SQL; returns the row count.

    ``ordered_by`` names columns whose sequence must also agree, row by row.
    """
    columns, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    actual_rows = [tuple(r) for r in spark_df.collect()]
    actual = normalise(actual_rows)
    want = normalise(expected)
    if ordered_by:
        idx = [columns.index(c) for c in ordered_by]
        assert [tuple(r[i] for i in idx) for r in actual] == [tuple(r[i] for i in idx) for r in want]
    a_sorted = sorted(actual, key=_sort_key)
    w_sorted = sorted(want, key=_sort_key)
    assert len(a_sorted) == len(w_sorted), (len(a_sorted), len(w_sorted))
    for a, w in zip(a_sorted, w_sorted):
        assert a == w, (a, w)
    return len(actual)
