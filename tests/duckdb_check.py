"""Compare a Spark result with DuckDB running SQL that states the same result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb

TABLE_NAMES = [
    "truck_transactions",
    "trucks",
    "payment_methods",
    "landed_rows",
    "lake_files",
    "lake_transactions",
]


def expected_sql(name: str) -> str:
    """The SQL stored beside the job of that name, stating its result."""
    return resources.files("kerbside.plans").joinpath(f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v if math.isfinite(v) else str(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols):
    """Multiset equality of rows, numbers compared with a small tolerance."""
    assert list(spark_cols) == list(ref_cols), f"columns {spark_cols} != {ref_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} expected rows"
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def check_against_sql(df, folder: str, sql: str) -> int:
    """Run both and compare; returns the row count."""
    rows = df.collect()
    ref_cols, ref_rows = duckdb_rows(folder, sql)
    assert_same_rows([tuple(r) for r in rows], df.columns, ref_rows, ref_cols)
    return len(rows)
