"""Pie and nested pie tables: row counts, shares of each ring's own total, and labels.

A pie slice is always a row count.  Shares are ``n / total * 100`` in that order.  The total
comes from a scalar subquery over the counts, so no row is joined to a copy of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.functions.labels import nested_share_label, share_label
from chartprep.functions.text import as_text, quote
from chartprep.operators.grouped import filter_equals
from chartprep.operators.rank import number_rows


def value_counts(df: DataFrame, x: str, where: tuple[str, object] | None = None) -> DataFrame:
    """Rows per non-null category: ``x, n``."""
    rows = filter_equals(df, where).where(F.col(quote(x)).isNotNull())
    return rows.groupBy(as_text(F.col(quote(x)), df.schema[x].dataType).alias("x")).agg(
        F.count(F.lit(1)).alias("n")
    )


def pie_shares(df: DataFrame, x: str, where: tuple[str, object] | None = None) -> DataFrame:
    """Pie chart table: ``x, n, pct, position, label``, most frequent first, ties by key."""
    counts = value_counts(df, x, where)
    total = counts.select(F.sum("n")).scalar()
    shares = counts.withColumn("pct", F.col("n") / total * F.lit(100.0))
    ordered = number_rows(shares, [F.col("n").desc(), F.col("x").asc()])
    return ordered.select("x", "n", "pct", "position", share_label("x", "pct").alias("label"))


def nested_shares(df: DataFrame, outer: str, inner: str, where: tuple[str, object] | None = None) -> DataFrame:
    """Two-ring pie table: ``level, x, hue, n, pct, position, label``.

    Outer rows count every row with an outer key, including rows whose inner key is null;
    inner rows count (outer, inner) pairs with both keys.  Each ring's shares are of its own
    total.  Outer rows go by count; inner rows follow their parent's position, then their own
    count; ties by key.  Both rings come from one grouping of the table.
    """
    if outer == inner:
        raise ValueError("outer and inner rings must be different columns")
    rows = filter_equals(df, where).where(F.col(quote(outer)).isNotNull())
    pairs = rows.groupBy(
        as_text(F.col(quote(outer)), df.schema[outer].dataType).alias("x"),
        as_text(F.col(quote(inner)), df.schema[inner].dataType).alias("hue"),
    ).agg(F.count(F.lit(1)).alias("n"))
    outer_rows = pairs.groupBy("x").agg(F.sum("n").alias("n"))
    outer_total = outer_rows.select(F.sum("n")).scalar()
    outer_rows = number_rows(
        outer_rows.withColumn("pct", F.col("n") / outer_total * F.lit(100.0)),
        [F.col("n").desc(), F.col("x").asc()],
    )
    inner_rows = pairs.where(F.col("hue").isNotNull())
    inner_total = inner_rows.select(F.sum("n")).scalar()
    parent = outer_rows.select("x", F.col("position").alias("parent_position"))
    inner_rows = number_rows(
        inner_rows.withColumn("pct", F.col("n") / inner_total * F.lit(100.0)).join(parent, "x"),
        [F.col("parent_position").asc(), F.col("n").desc(), F.col("hue").asc()],
    )
    out_o = outer_rows.select(
        F.lit("outer").alias("level"), "x", F.lit(None).cast("string").alias("hue"), "n", "pct",
        "position", share_label("x", "pct").alias("label"),
    )
    out_i = inner_rows.select(
        F.lit("inner").alias("level"), "x", "hue", "n", "pct", "position",
        nested_share_label("x", "hue", "pct").alias("label"),
    )
    return out_o.unionByName(out_i)
