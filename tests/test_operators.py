"""Operators on small hand-made tables: missing keys, all-missing groups, NaN, signs, ties."""

import math

import pytest
from pyspark.sql import functions as F

from chartprep.functions import numbers
from chartprep.operators import grouped, shares
from chartprep.operators.rank import number_rows
from chartprep.plans import ledger_charts

SALES = [
    ("N", "web", 10.0), ("N", "web", 30.0), ("N", "shop", -5.0), ("S", "web", None),
    ("S", None, 7.0), ("W", "shop", None), (None, "web", 100.0),
]


@pytest.fixture(params=["null", "nan"])
def sales(spark, request):
    rows = SALES if request.param == "null" else [(r, c, float("nan") if a is None else a) for r, c, a in SALES]
    return spark.createDataFrame(rows, "region string, channel string, amount double")


def _by(df, key="x", col="value"):
    return {r[key]: r[col] for r in df.collect()}


def test_bar_aggregates(sales):
    mean = _by(grouped.bar(sales, "region", "amount", "mean"))
    assert mean["N"] == pytest.approx(35 / 3) and mean["S"] == 7 and mean["W"] is None and len(mean) == 3
    assert _by(grouped.bar(sales, "region", "amount", "sum")) == {"N": 35.0, "S": 7.0, "W": 0.0}
    assert _by(grouped.bar(sales, "region", "amount", "median")) == {"N": 10.0, "S": 7.0, "W": None}
    assert _by(grouped.bar(sales, "region", "amount", "count")) == {"N": 3, "S": 1, "W": 0}


def test_bar_sort_orders(sales):
    asc = grouped.bar(sales, "region", "amount", "mean", sort="ascending")
    desc = grouped.bar(sales, "region", "amount", "mean", sort="descending")
    assert [r["x"] for r in sorted(asc.collect(), key=lambda r: r["position"])] == ["S", "N", "W"]
    assert [r["x"] for r in sorted(desc.collect(), key=lambda r: r["position"])] == ["N", "S", "W"]


def test_multi_and_stacked(sales):
    multi = {(r["x"], r["hue"]): r["value"] for r in grouped.multi_bar(sales, "region", "amount", "channel").collect()}
    assert multi == {("N", "shop"): -5.0, ("N", "web"): 20.0, ("S", "web"): None, ("W", "shop"): None}
    matrix = grouped.stacked_matrix(sales, "region", "amount", "channel", "mean")
    cells = {(r["x"], r["hue"]): (r["value"], r["hue_position"]) for r in matrix.collect()}
    assert cells == {
        ("N", "shop"): (-5.0, 1), ("N", "web"): (20.0, 2), ("S", "shop"): (0.0, 1), ("S", "web"): (0.0, 2),
        ("W", "shop"): (0.0, 1), ("W", "web"): (0.0, 2),
    }
    offsets = {(r["x"], r["hue"]): (r["start"], r["end"]) for r in grouped.stacked_offsets(matrix).collect()}
    assert offsets[("N", "shop")] == (0.0, -5.0) and offsets[("N", "web")] == (0.0, 20.0)
    with pytest.raises(ValueError):
        grouped.multi_bar(sales, "region", "amount", "region")


def test_pie_and_nested(sales):
    pie = {r["x"]: (r["n"], r["label"]) for r in shares.pie_shares(sales, "region").collect()}
    assert pie == {"N": (3, "N: 50.0%"), "S": (2, "S: 33.3%"), "W": (1, "W: 16.7%")}
    nested = shares.nested_shares(sales, "region", "channel").where("level = 'inner'")
    labels_ = {r["label"] for r in nested.collect()}
    assert labels_ == {"N – web: 40.0%", "N – shop: 20.0%", "S – web: 20.0%", "W – shop: 20.0%"}


TOKENS = [
    ("$1,234.50", 1234.5), ("12%", 12.0), ("1,5", 15.0), ("-$3", -3.0), ("1e3", 1000.0), (".5", 0.5),
    ("5.", 5.0), ("+5", 5.0), ("\t7\t", 7.0), ("inf", float("inf")), ("-Infinity", float("-inf")),
    ("(5)", None), ("€5", None), ("1 000", None), ("1_000", None), ("7d", None), ("1f", None),
    ("0x1p3", None), ("nan", None), ("", None), (None, None), ("12..5", None), ("$", None),
]


def test_number_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKENS], "raw string")
    got = [r[0] for r in df.select(numbers.parse_number(numbers.strip_numeric_symbols("raw"))).collect()]
    assert got == [v for _, v in TOKENS]


def test_number_rows_is_stable_under_repartition(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    a = number_rows(df.repartition(13), [F.col("v").asc()], partition_by=["g"], small_rows=10)
    rows = a.collect()
    for g in range(7):
        mine = sorted((r["v"], r["position"]) for r in rows if r["g"] == g)
        assert [p for _, p in mine] == list(range(1, len(mine) + 1))


def test_flagship_filter_reaches_the_scan(spark, odd):
    rows = spark.read.parquet(f"{odd}/ledger_entries.parquet").select(
        "upload_id", "row_no", "region", "channel", "unit_price"
    ).distinct()
    kept = grouped.filter_equals(rows, ("channel", "web")).where(F.col("region").isNotNull())
    values = grouped.aggregate_values(kept, ["region"], "unit_price", "mean")
    plan = values._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,web), IsNotNull(region)]" in plan
    assert "ReadSchema: struct<upload_id:bigint,row_no:bigint,region:string,channel:string,unit_price:double>" in plan



def test_number_rows_small_and_large_paths_agree(spark):
    df = spark.range(0, 3000).select((F.col("id") % 5).alias("g"), (F.col("id") * 7919 % 3000).alias("v"))
    order = [F.col("v").desc()]
    small = {(r["g"], r["v"]): r["position"] for r in number_rows(df, order, ["g"]).collect()}
    large = {(r["g"], r["v"]): r["position"] for r in number_rows(df, order, ["g"], small_rows=100).collect()}
    assert small == large
    glob = number_rows(df, order, small_rows=100).collect()
    assert sorted(r["position"] for r in glob) == list(range(1, 3001))
