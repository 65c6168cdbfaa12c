"""Differential tests against plain Python and NumPy, and invariants of the chart tables."""

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartprep.functions import numbers
from chartprep.operators.quantiles import exact_quantiles
from chartprep.plans import distributions, ledger_charts

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INF = re.compile(r"^[+-]?(inf|infinity)$", re.I)
SPACES = numbers.WHITE_SPACE


def _python_parse(raw):
    if raw is None:
        return None
    s = raw.replace("$", "").replace(",", "").replace("%", "").strip(SPACES)
    if NUMBER.match(s) or INF.match(s):
        return float(s)
    return None


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789+-.eE$,% \tinfINFtyd_x ", max_size=12), min_size=1, max_size=200))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(numbers.parse_number(numbers.strip_numeric_symbols("raw"))).collect()]
    for t, g in zip(texts, got):
        e = _python_parse(t)
        assert (g is None and e is None) or (g == e) or (math.isinf(e) and g == e), (t, g, e)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.floats(allow_nan=False, min_value=-1e6, max_value=1e6)), min_size=1, max_size=300))
def test_exact_quantiles_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"], slice_limit=8, buckets=4).collect()}
    for g in {k for k, _ in rows}:
        vals = np.array([v for k, v in rows if k == g])
        for q, c in ((0.25, "a"), (0.5, "b"), (0.75, "c")):
            exp = float(np.quantile(vals, q))
            assert math.isclose(got[g][c], exp, rel_tol=1e-9, abs_tol=1e-9), (g, q, got[g][c], exp)


def test_chart_invariants(spark, sf001):
    counts = distributions.histogram_counts(spark, sf001)
    n_finite = spark.read.parquet(f"{sf001}/ledger_entries.parquet").select("upload_id", "row_no", "unit_price").distinct().where(
        ~F.isnan("unit_price") & F.col("unit_price").isNotNull() & (F.abs("unit_price") != float("inf"))
    ).count()
    assert counts.agg(F.sum("n")).collect()[0][0] == n_finite
    pie = ledger_charts.pie_chart(spark, sf001).agg(F.sum("pct")).collect()[0][0]
    assert abs(pie - 100.0) < 1e-9
    rings = ledger_charts.nested_pie_chart(spark, sf001).groupBy("level").agg(F.sum("pct").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in rings)
    offsets = ledger_charts.stacked_segment_offsets(spark, sf001).collect()
    by_x = {}
    for r in offsets:
        by_x.setdefault(r["x"], []).append(r)
    for segs in by_x.values():
        pos = sorted((r for r in segs if r["value"] >= 0), key=lambda r: r["start"])
        for a, b in zip(pos, pos[1:]):
            assert a["end"] == b["start"]
        neg = sorted((r for r in segs if r["value"] < 0), key=lambda r: -r["start"])
        for a, b in zip(neg, neg[1:]):
            assert a["end"] == b["start"]
