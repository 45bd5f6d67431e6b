"""Row-set comparison of a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

TABLES = ("issue_rows", "export_files", "sheet_cells", "export_catalog", "worklog_feed", "cutoff_overrides")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, tables_dir: str, sql: str) -> int:
    """Assert the DataFrame holds exactly the statement's rows (columns by name, floats to 1e-6)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalised(df.collect())
    want = normalised(expected)
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:5]
    extra = [r for r in got if r not in want_set][:5]
    assert len(got) == len(want) and not missing and not extra, (len(got), len(want), missing, extra)
    return len(got)
