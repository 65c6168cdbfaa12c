"""The statistics screen of one wide table, and promotion of number-like text columns."""

import datetime as dt

import pytest

from chartprep.operators import table

SALES = [
    ("N", "web", 10.0), ("N", "web", 30.0), ("N", "shop", -5.0), ("S", "web", None),
    ("S", None, 7.0), ("W", "shop", None), (None, "web", 100.0),
]


@pytest.fixture
def sales(spark):
    return spark.createDataFrame(SALES, "region string, channel string, amount double")


def test_shape_types_and_missing(sales):
    assert table.shape(sales).collect()[0].asDict() == {"n_rows": 7, "n_columns": 3}
    roles = {r["column_name"]: r["role"] for r in table.column_types(sales).collect()}
    assert roles == {"region": "categorical", "channel": "categorical", "amount": "numeric"}
    assert {r["column_name"]: r["n_missing"] for r in table.missing_counts(sales).collect()} == {
        "region": 1, "channel": 1, "amount": 2,
    }


def test_summaries(sales):
    num = table.describe_numeric(sales).collect()[0]
    assert (num["count"], num["min"], num["p25"], num["p50"], num["p75"], num["max"]) == (5, -5.0, 7.0, 10.0, 30.0, 100.0)
    cat = {r["column_name"]: (r["count"], r["unique"], r["top"], r["freq"]) for r in table.describe_categorical(sales).collect()}
    assert cat == {"region": (6, 3, "N", 3), "channel": (6, 2, "web", 4)}
    card = {r["column_name"]: (r["n_distinct"], r["small"]) for r in table.column_cardinality(sales).collect()}
    assert card == {"region": (3, True), "channel": (2, True)}
    assert [r["value"] for r in sorted(table.filter_values(sales, "region").collect(), key=lambda r: r["position"])] == ["N", "S", "W"]


def test_eligibility(sales):
    el = {(r["chart"], r["slot"], r["column_name"]) for r in table.eligible_columns(sales).collect()}
    assert ("Simple Bar Chart", "x", "region") in el and ("Simple Bar Chart", "y", "amount") in el
    assert ("Multiple Bar Chart", "hue", "channel") in el and ("Multiple Bar Chart", "hue", "region") in el
    assert ("Histogram", "x", "amount") in el and ("Simple Bar Chart", "x", "amount") not in el


def test_datetime_summary(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 3),), (None,)], "ts timestamp_ntz")
    r = table.describe_datetime(df).collect()[0]
    assert (r["count"], r["mean"], r["p50"], r["max"]) == (2, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3))


def test_promotion_thresholds(spark):
    rows = []
    for i in range(20):
        money = "tbd" if i == 0 else f" ${i},250.50 "        # 95% parse: promoted
        edge = "tbd" if i < 2 else f"{i}%"                    # exactly 90%: stays text
        sparse = None if i < 5 else f"${i}"                   # 75%, nulls fail: stays text
        whole = f"{i:,}"                                      # every row an integer: long
        rows.append((money, edge, sparse, whole))
    df = spark.createDataFrame(rows, "money string, edge string, sparse string, whole string")
    out = table.promote_numeric_columns(df)
    assert dict(out.dtypes) == {"money": "double", "edge": "string", "sparse": "string", "whole": "bigint"}
    got = out.collect()
    assert got[0]["money"] is None and got[1]["money"] == 1250.5
    assert got[3]["edge"] == "3%" and got[19]["sparse"] == "$19"


def test_timestamps_within_one_second_are_told_apart(spark):
    times = spark.range(30).selectExpr("timestamp_ntz '2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id / 100) AS at")
    assert table.column_cardinality(times).first().n_distinct == 30
