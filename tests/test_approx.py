"""Approximate statistics against exact ones: rank error of quantiles, exactness where promised."""

import bisect

import duckdb
import pytest

from chartprep.plans import ledger_profile as P


def _rank_ok(sorted_vals, value, target, slack):
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value) - 1
    assert lo <= hi, f"{value} is not one of the values"
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack


def test_approx_bar_median_rank_error(spark, odd):
    rows = duckdb.connect().execute(
        f"SELECT region, unit_price FROM (SELECT DISTINCT * FROM read_parquet('{odd}/ledger_entries.parquet')) "
        "WHERE region IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)"
    ).fetchall()
    by = {}
    for r, v in rows:
        by.setdefault(r, []).append(v)
    got = {r["x"]: r for r in P.approx_bar_median(spark, odd).collect()}
    for region, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[region]["n"] == n
        assert _rank_ok(vals, got[region]["value"], (n - 1) / 2, max(0.01 * n, 0.5))


def test_approx_numeric_quartiles_rank_error(spark, odd):
    rows = duckdb.connect().execute(
        f"SELECT upload_id, 'units', units::DOUBLE FROM (SELECT DISTINCT * FROM read_parquet('{odd}/ledger_entries.parquet')) WHERE units IS NOT NULL "
        f"UNION ALL SELECT upload_id, 'unit_price', unit_price FROM (SELECT DISTINCT * FROM read_parquet('{odd}/ledger_entries.parquet')) "
        "WHERE unit_price IS NOT NULL AND NOT isnan(unit_price)"
    ).fetchall()
    by = {}
    for u, c, v in rows:
        by.setdefault((u, c), []).append(v)
    for r in P.approx_numeric_quartiles(spark, odd).collect():
        vals = sorted(by.get((r["upload_id"], r["column_name"]), []))
        n = len(vals)
        assert r["count"] == n
        if n == 0:
            assert r["p25"] is None and r["p50"] is None and r["p75"] is None
            continue
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, r[c], q * (n - 1), max(0.01 * n, 0.5)), (r, c)


def test_cardinality_prescreen_is_exact_where_promised(spark, odd):
    exact = {}
    con = duckdb.connect()
    src = f"(SELECT DISTINCT * FROM read_parquet('{odd}/ledger_entries.parquet'))"
    for c in ("entry_day", "region", "channel", "category", "product_line", "note"):
        for u, n in con.execute(f"SELECT upload_id, count(DISTINCT {c}) FROM {src} GROUP BY upload_id").fetchall():
            exact[(u, c)] = n
    for u, n in con.execute(f"SELECT upload_id, count(DISTINCT paid) FROM {src} GROUP BY upload_id").fetchall():
        exact[(u, "paid")] = n
    for u, n in con.execute(f"SELECT upload_id, count(DISTINCT month_start) FROM {src} GROUP BY upload_id").fetchall():
        exact[(u, "month_start")] = n
    got = P.approx_cardinality_prescreen(spark, odd).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r["upload_id"], r["column_name"])]
        assert r["small"] == (2 <= n <= 25)
        if n <= 30:
            assert r["n_distinct_est"] == n
        else:
            assert abs(r["n_distinct_est"] - n) <= 0.1 * n
