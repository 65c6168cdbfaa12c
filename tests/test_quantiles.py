"""Exact order statistics against a brute-force sort, including the refinement rounds."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartprep.operators.quantiles import approx_quantiles, exact_quantiles, kth_smallest


def _rows():
    rnd = random.Random(7)
    rows = []
    # A hot group with heavy tails, ties and infinities; small groups; a single-value group.
    for _ in range(3000):
        rows.append(("hot", rnd.lognormvariate(3, 2) * rnd.choice([1, 1, 1, -1])))
    rows += [("hot", 5.0)] * 400 + [("hot", float("inf"))] * 3
    rows += [("small", float(i)) for i in (1, 2, 3, 4)]
    rows += [("one", 7.5), ("ties", 2.0), ("ties", 2.0), ("ties", 2.0), ("nulls", None)]
    return rows


def _numpy_quantile(values, q):
    a = np.sort(np.array(values, dtype=float))
    with np.errstate(invalid="ignore"):
        return float(np.quantile(a, q))


@pytest.mark.parametrize("slice_limit", [10, 100, 2_000_000])
def test_exact_quantiles_match_numpy(spark, slice_limit):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    out = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], slice_limit=slice_limit, buckets=16)
    got = {r["g"]: r for r in out.collect()}
    assert "nulls" not in got
    for g in ("hot", "small", "one", "ties"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g]["n"] == len(vals)
        for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exp = _numpy_quantile(vals, q)
            assert math.isclose(got[g][c], exp, rel_tol=1e-12), (g, q, got[g][c], exp)


def test_kth_smallest(spark):
    df = spark.createDataFrame([("a", float(i)) for i in range(50, 0, -1)] + [("b", 3.0)], "g string, v double")
    got = {r["g"]: r["kth"] for r in kth_smallest(df, ["g"], "v", 10).collect()}
    assert got == {"a": 10.0, "b": 3.0}


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(3)
    vals = [rnd.random() for _ in range(20000)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    r = approx_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()[0]
    s = sorted(vals)
    for i, q in enumerate((0.25, 0.5, 0.75)):
        rank = s.index(r[f"q{i}"])
        assert abs(rank - q * (len(s) - 1)) <= 0.01 * len(s)


def test_median_beside_minus_infinity(spark):
    rows = [("a", float("-inf")), ("a", 5.0), ("b", 5.0), ("b", float("inf"))]
    got = {r.k: r.m for r in exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", [0.5], ["m"]).collect()}
    assert got == {"a": float("-inf"), "b": float("inf")}
