"""Compare a DataFrame with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("sam_lines", "merged_sam_lines", "sam_files", "sort_requests")


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landing table as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def rows_of(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    """``df`` has the statement's columns, in order, and the same rows with the same counts."""
    cols, got = rows_of(df)
    rel = duckdb_over(tables_dir).sql(sql)
    assert list(cols) == list(rel.columns)
    want = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(got.values())} rows, expected {sum(want.values())}; "
        f"extra {list(extra.items())[:3]}; missing {list(missing.items())[:3]}"
    )
