"""Comparison helpers: run a report on Spark and its reference SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

from placeflow.plans import sql as ref_sql


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_for(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows, columns) -> None:
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y), f"column {c}: spark {x!r} vs sql {y!r}\nspark row {a}\nsql row {b}"


def check_against_sql(df, name: str, folder: Path) -> int:
    """Assert that ``df`` equals the reference SQL ``name`` over ``folder``; return the row count."""
    con = duck_for(folder)
    columns = df.columns
    duck_rows = con.execute(f"SELECT {', '.join(columns)} FROM ({ref_sql.load(name)})").fetchall()
    spark_rows = df.collect()
    rows_match(spark_rows, duck_rows, columns)
    return len(spark_rows)
