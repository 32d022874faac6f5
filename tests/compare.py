"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["crags", "catalogue_files", "forecast_responses", "trip_requests", "value_domains", "grade_bands"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (Python values; NULL is None, NaN stays NaN)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def norm(value):
    """Comparable form: UTC-naive datetimes, dicts for structs, lists for arrays."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if hasattr(value, "asDict"):
        return {k: norm(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: norm(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [norm(v) for v in value]
    return value


def same(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a) or isinstance(b, float) and math.isnan(b):
            return isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    def key(v):
        if isinstance(v, float):
            return (v is None, "nan" if math.isnan(v) else f"{v + 0.0:.6g}")
        return (v is None, repr(v))
    return tuple(key(v) for v in row)


def assert_same_rows(spark_df, columns: list[str], rows: list[tuple], rel: float = 1e-6) -> None:
    """The Spark DataFrame holds exactly ``rows`` (any order), with ``columns``."""
    assert spark_df.columns == columns, f"columns {spark_df.columns} != {columns}"
    got = sorted((tuple(norm(v) for v in row) for row in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(norm(v) for v in row) for row in rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        if not all(same(a, b, rel) for a, b in zip(g, w)):
            raise AssertionError(f"row differs:\n got  {g}\n want {w}")
