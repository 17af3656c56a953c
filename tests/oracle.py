"""Comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["kg_statements", "statement_log", "core_rows", "country_rows", "population_rows", "admin_rows",
          "city_snapshots", "snapshot_runs", "city_documents", "language_codes"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, sql: str, root: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_raw = duck_rows(sql, root)
    assert s_cols == d_cols, (s_cols, d_cols)
    d_rows = [tuple(norm(x) for x in r) for r in d_raw]
    s_sorted, d_sorted = sorted(s_rows, key=sort_key), sorted(d_rows, key=sort_key)
    if s_sorted != d_sorted:
        only_s = [r for r in s_sorted if r not in set(d_sorted)][:5]
        only_d = [r for r in d_sorted if r not in set(s_sorted)][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\nonly spark: {only_s}\nonly duckdb: {only_d}")
