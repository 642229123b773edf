"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

BOOK_TABLES = ["loans", "applications", "applicants", "contacts", "assets", "status_monthly", "presentations",
               "installments", "disbursements", "loan_documents", "restructures", "serviceable_pins"]


def duckdb_book(book_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*BOOK_TABLES, "bank_accounts", "udyam", "provisions", "sale_list"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{book_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(spark_result, sql_result, name: str = "") -> None:
    s_cols, s_rows = spark_result
    q_cols, q_rows = sql_result
    assert s_cols == q_cols, f"{name}: columns differ\n{s_cols}\n{q_cols}"
    s_sorted, q_sorted = sorted(s_rows, key=_key), sorted(q_rows, key=_key)
    assert len(s_sorted) == len(q_sorted), f"{name}: {len(s_sorted)} rows vs {len(q_sorted)} rows"
    for a, b in zip(s_sorted, q_sorted):
        assert a == b, f"{name}: first difference\nspark {a}\nsql   {b}"
