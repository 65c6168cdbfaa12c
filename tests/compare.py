"""Comparison of a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("owners", "uploads", "ledger_entries", "csv_lines", "sheet_cells", "chart_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return abs((a - b).total_seconds()) < 1e-6
    return a == b


def assert_same(df, tables_dir: str, sql: str, key: list[str], rel: float = 1e-9) -> None:
    """The Spark DataFrame and the SQL give the same rows (matched by key, any order)."""
    cols, expected = sql_rows(tables_dir, sql)
    got = [r.asDict() for r in df.collect()]
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    exp = [dict(zip(cols, r)) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))

    def k(row):
        return tuple((v is None, str(_norm(v))) for v in (row[c] for c in key))

    gmap = {k(r): r for r in got}
    assert len(gmap) == len(got), "duplicate keys in result"
    for e in exp:
        g = gmap.get(k(e))
        assert g is not None, f"missing row {e}"
        for c in cols:
            if c == "label" and g[c] != e[c] and _label_of_own_value(g):
                # Means summed in another order can differ in the last bit and fall on the other
                # side of a rounding tie; the label must then match our own value.
                continue
            assert _close(g[c], e[c], rel=rel), f"column {c}: got {g[c]!r}, expected {e[c]!r} in {e}"


def _label_of_own_value(row) -> bool:
    v = row.get("value")
    if not isinstance(v, float) or math.isinf(v) or math.isnan(v):
        return False
    return row["label"] == f"{v:.2f}"
