"""Compare a Spark result with DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("n",)
    return ("s", v if not hasattr(v, "isoformat") else v.isoformat())


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     abs_: float = 1e-6) -> None:
    """Order-insensitive bag comparison with a float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    def key(row):
        return tuple(_norm(v) for v in row)

    a_sorted = sorted(actual, key=key)
    e_sorted = sorted(expected, key=key)
    for ra, re_ in zip(a_sorted, e_sorted):
        assert len(ra) == len(re_), (ra, re_)
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def assert_matches_sql(df, tables_dir: str, sql: str, **tol) -> None:
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, duckdb_rows(tables_dir, sql), **tol)
