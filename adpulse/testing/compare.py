"""Run a reference query in DuckDB over Parquet tables and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = ("ad_events", "app_events", "ad_requests", "products", "economy", "tasks")


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def compare(df, sql: str, tables_dir: str, ordered: bool = False) -> list[str]:
    """Differences between a DataFrame and a reference query (empty when equal)."""
    problems = []
    cols, ref = duckdb_rows(sql, tables_dir)
    got_cols = df.columns
    if list(cols) != list(got_cols):
        problems.append(f"columns differ: {got_cols} vs {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    ref = [tuple(_norm(v) for v in r) for r in ref]
    if len(got) != len(ref):
        problems.append(f"row count {len(got)} vs {len(ref)}")
    a, b = (got, ref) if ordered else (sorted(got, key=_key), sorted(ref, key=_key))
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems
