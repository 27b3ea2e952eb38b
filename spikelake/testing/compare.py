"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query result.

Rows are compared as multisets after normalising values: maps and arrays
become sorted or ordered tuples, floats are rounded, NaN-like missing values
become None. Used by the test suite to check queries against their SQL
statements.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import duckdb

TABLE_NAMES = (
    "leagues",
    "tournaments",
    "teams",
    "players",
    "game_mappings",
    "game_events",
    "lake_files",
)


def _norm(value):
    if value is None:
        return None
    try:
        import pandas as pd

        if value is pd.NA or value is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted((_norm(k), _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        # A struct: compared by field name, like the dict a SQL engine returns.
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def duckdb_rows(root: str, sql: str, tables: Iterable[str] = TABLE_NAMES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_result, sql_result, limit: int = 10) -> str:
    """Empty string when both results hold the same columns and rows, else a short report."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = sql_result
    if list(s_cols) != list(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s == d:
        return ""
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (
        f"{sum(s.values())} vs {sum(d.values())} rows; "
        f"only in Spark: {only_s}; only in SQL: {only_d}"
    )
