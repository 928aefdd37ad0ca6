"""Comparison helpers for query results."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

RAW_TABLES = ["plants", "shipments", "stock_levels", "shipment_feed", "stock_changes", "cost_run_requests"]


def duckdb_over(data_dir: str):
    """DuckDB connection with the raw tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    return v


def canonical_rows(rows, digits: int = 9):
    """Rows as sortable tuples with floats rounded to ``digits`` significant digits."""
    out = [tuple(_canon(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_rel, digits: int = 9):
    got = [tuple(r) for r in spark_df.collect()]
    exp = duck_rel.fetchall()
    assert list(spark_df.columns) == [d[0] for d in duck_rel.description], (spark_df.columns, duck_rel.description)
    a, b = canonical_rows(got, digits), canonical_rows(exp, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y):
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
