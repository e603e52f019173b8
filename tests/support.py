"""Helpers shared by the tests: DuckDB runs of the SQL statements and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["listings", "listing_changes", "listing_files", "states"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual_names, actual_rows, expected_names, expected_rows, rel=1e-9, abs_tol=1e-6):
    assert list(actual_names) == list(expected_names), (actual_names, expected_names)
    a = sorted([[_canon(v) for v in r] for r in actual_rows], key=_sort_key)
    e = sorted([[_canon(v) for v in r] for r in expected_rows], key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for name, va, ve in zip(actual_names, ra, re_):
            assert same_value(va, ve, rel, abs_tol), f"column {name}: {va!r} != {ve!r}\n  got {ra}\n  want {re_}"


def assert_matches_sql(df, folder: str, sql: str, rel=1e-9, abs_tol=1e-6):
    names, rows = duckdb_rows(folder, sql)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], names, rows, rel, abs_tol)
