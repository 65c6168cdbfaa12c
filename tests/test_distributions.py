"""Histograms and density curves against NumPy and a brute-force kernel sum."""

import math

import duckdb
import numpy as np
import pytest
from chartprep.plans import distributions as D
from tests.compare import assert_same


def _finite_prices(tables_dir, hue=False):
    con = duckdb.connect()
    sql = (
        f"SELECT unit_price, channel FROM (SELECT DISTINCT * FROM read_parquet('{tables_dir}/ledger_entries.parquet')) "
        "WHERE isfinite(unit_price)" + (" AND channel IS NOT NULL" if hue else "")
    )
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_histogram_counts_match_numpy(spark, request, folder):
    d = request.getfixturevalue(folder)
    vals = np.array([r[0] for r in _finite_prices(d)])
    counts, edges = np.histogram(vals, bins="auto")
    got = sorted(D.histogram_counts(spark, d).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in got] == counts.tolist()
    assert np.allclose([r["bin_left"] for r in got], edges[:-1], rtol=0, atol=0)
    assert got[-1]["bin_right"] == edges[-1]
    bins = sorted(D.histogram_bins(spark, d).collect(), key=lambda r: r["bin"])
    assert [(r["bin_left"], r["bin_right"]) for r in bins] == list(zip(edges[:-1].tolist(), edges[1:].tolist()))


def test_histogram_by_hue_matches_numpy(spark, odd):
    rows = _finite_prices(odd, hue=True)
    vals = np.array([r[0] for r in rows])
    edges = np.histogram_bin_edges(vals, bins="auto")
    got = D.histogram_by_hue(spark, odd).collect()
    hues = sorted({r[1] for r in rows})
    assert len(got) == len(hues) * (len(edges) - 1)
    for h in hues:
        c, _ = np.histogram(np.array([r[0] for r in rows if r[1] == h]), bins=edges)
        mine = [r["n"] for r in sorted((r for r in got if r["hue"] == h), key=lambda r: r["bin"])]
        assert mine == c.tolist()


def _kde_brute(vals, lo, hi, w):
    n = len(vals)
    s = float(np.std(vals, ddof=1))
    h = s * n ** (-0.2)
    grid = np.linspace(lo, hi, 200)
    dens = np.array([np.sum(np.exp(-0.5 * ((g - vals) / h) ** 2)) for g in grid]) / (n * h * math.sqrt(2 * math.pi))
    return grid, dens, dens * n * w


def test_density_curve_matches_brute_force(spark, odd):
    vals = np.array([r[0] for r in _finite_prices(odd)])
    edges = np.histogram_bin_edges(vals, bins="auto")
    grid, dens, scaled = _kde_brute(vals, vals.min(), vals.max(), edges[1] - edges[0])
    got = sorted(D.density_curve(spark, odd).collect(), key=lambda r: r["point"])
    assert len(got) == 200
    assert np.allclose([r["x"] for r in got], grid, rtol=1e-12)
    assert np.allclose([r["density"] for r in got], dens, rtol=1e-9, atol=1e-300)
    assert np.allclose([r["scaled"] for r in got], scaled, rtol=1e-9, atol=1e-300)


def test_density_by_hue_matches_brute_force(spark, odd):
    rows = _finite_prices(odd, hue=True)
    allv = np.array([r[0] for r in rows])
    edges = np.histogram_bin_edges(allv, bins="auto")
    got = D.density_curve_by_hue(spark, odd).collect()
    for h in sorted({r[1] for r in rows}):
        v = np.array([r[0] for r in rows if r[1] == h])
        mine = sorted((r for r in got if r["hue"] == h), key=lambda r: r["point"])
        if len(v) < 2 or np.std(v) == 0:
            assert not mine
            continue
        _, dens, scaled = _kde_brute(v, allv.min(), allv.max(), edges[1] - edges[0])
        assert np.allclose([r["density"] for r in mine], dens, rtol=1e-9, atol=1e-300)


def test_upload_size_histogram_matches_numpy(spark, sf001):
    con = duckdb.connect()
    vals = np.array([r[0] for r in con.execute(f"SELECT n_bytes::DOUBLE FROM read_parquet('{sf001}/uploads.parquet') WHERE n_bytes IS NOT NULL").fetchall()])
    counts, _ = np.histogram(vals, bins="auto")
    got = sorted(D.upload_size_histogram(spark, sf001).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in got] == counts.tolist()


@pytest.mark.parametrize("job,sql", [(D.scatter_points, D.SCATTER_POINTS_SQL), (D.scatter_points_by_hue, D.SCATTER_POINTS_BY_HUE_SQL)])
def test_scatter_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, ["upload_id", "row_no"])


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (D.histogram_bins, D.HISTOGRAM_BINS_SQL, ["bin"]),
        (D.histogram_counts, D.HISTOGRAM_COUNTS_SQL, ["bin"]),
        (D.histogram_by_hue, D.HISTOGRAM_BY_HUE_SQL, ["hue", "bin"]),
        (D.upload_size_histogram, D.UPLOAD_SIZE_HISTOGRAM_SQL, ["bin"]),
    ],
    ids=["bins", "counts", "by_hue", "upload_sizes"],
)
def test_histograms_match_sql(spark, odd, job, sql, key):
    assert_same(job(spark, odd), odd, sql, key, rel=1e-12)



@pytest.mark.parametrize(
    "job,sql,key",
    [(D.density_curve, D.DENSITY_CURVE_SQL, ["point"]), (D.density_curve_by_hue, D.DENSITY_CURVE_BY_HUE_SQL, ["hue", "point"])],
    ids=["density", "density_by_hue"],
)
def test_density_matches_sql(spark, odd, job, sql, key):
    assert_same(job(spark, odd), odd, sql, key, rel=1e-9)
