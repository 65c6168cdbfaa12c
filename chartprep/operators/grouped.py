"""Grouped summaries behind bar, grouped bar, stacked bar and line charts.

Conventions shared by every chart table:

* Rows whose group key is null form no group (a hue of a nested pie is the exception, in
  ``shares``).  Keys are compared exactly: case, spaces and accents matter.
* NaN is missing.  ``mean`` and ``median`` of a group with no values are null; ``sum`` and
  ``count`` are 0.  A NaN result (for example the mean of +inf and -inf) is null.
* Order is part of the result and is carried by a ``position`` column numbered from 1.
* ``group_by`` adds leading keys (an upload, a chart request) so that many charts are computed
  in one job; every aggregation stays partial before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartprep.functions.numbers import nan_to_null
from chartprep.functions.text import as_text, quote
from chartprep.operators.quantiles import exact_quantiles
from chartprep.operators.rank import number_rows

AGGREGATES = ("mean", "sum", "median", "count")
SORT_ORDERS = (None, "ascending", "descending")


def _field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _measure(df: DataFrame, y: str) -> Column:
    c = F.col(quote(y))
    if isinstance(_field_type(df, y), (T.DoubleType, T.FloatType)):
        return nan_to_null(c)
    return c


def check_agg(agg: str | None) -> str:
    agg = "mean" if agg is None else agg
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; expected one of {AGGREGATES}")
    return agg


def filter_equals(df: DataFrame, where: tuple[str, object] | None) -> DataFrame:
    """Keep rows whose column equals the value (typed, case-sensitive); null never matches."""
    if where is None:
        return df
    column, value = where
    return df.where(F.col(quote(column)) == F.lit(value))


def aggregate_values(
    df: DataFrame, keys: Sequence[str], y: str, agg: str = "mean", value: str = "value"
) -> DataFrame:
    """One row per distinct key tuple with ``value`` = agg(y); keys must be non-null already.

    ``mean`` gives a double, ``sum`` keeps the measure's type (long for integers), ``count``
    a long, and ``median`` an exact interpolated double computed without gathering a group.
    """
    agg = check_agg(agg)
    keys = list(keys)
    m = _measure(df, y)
    is_double = isinstance(_field_type(df, y), (T.DoubleType, T.FloatType, T.DecimalType))
    if agg == "median":
        measured = df.select(*[F.col(quote(k)).alias(k) for k in keys], m.alias("_y"))
        present = measured.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).drop("_rows")
        med = exact_quantiles(measured.where(F.col("_y").isNotNull()), keys, "_y", [0.5], [value])
        return present.join(med.drop("n"), on=keys, how="left").select(
            *keys, nan_to_null(F.col(value)).alias(value)
        )
    if agg == "mean":
        expr = nan_to_null(F.avg(m))
    elif agg == "sum":
        total = F.sum(m)
        expr = nan_to_null(F.coalesce(total, F.lit(0.0))) if is_double else F.coalesce(total, F.lit(0))
    else:
        expr = F.count(m)
    return df.groupBy(*[F.col(quote(k)).alias(k) for k in keys]).agg(expr.alias(value))


def _order_for(sort: str | None, value: str, x: str) -> list[Column]:
    if sort is None:
        return [F.col(x).asc()]
    s = sort.lower()
    if s == "ascending":
        return [F.col(value).asc_nulls_last(), F.col(x).asc()]
    if s == "descending":
        return [F.col(value).desc_nulls_last(), F.col(x).asc()]
    raise ValueError(f"unknown sort order {sort!r}")


def bar(
    df: DataFrame,
    x: str,
    y: str,
    agg: str | None = "mean",
    where: tuple[str, object] | None = None,
    sort: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Bar chart table: ``[*group_by], x (text), value, position``.

    Serves the simple and horizontal bar charts, whose data are the same.  ``sort`` is None
    (key order), ``'ascending'`` or ``'descending'`` (by value, nulls last, ties by key).
    """
    agg = check_agg(agg)
    group_by = list(group_by)
    rows = filter_equals(df, where).where(F.col(quote(x)).isNotNull())
    xtype = _field_type(df, x)
    keyed = rows.select(*group_by, F.col(quote(x)).alias("_x"), F.col(quote(y)).alias("_y"))
    values = aggregate_values(keyed, group_by + ["_x"], "_y", agg)
    numbered = number_rows(values, _order_for(sort, "value", "_x"), partition_by=group_by)
    return numbered.select(
        *group_by, as_text(F.col("_x"), xtype).alias("x"), "value", "position"
    )


def multi_bar(
    df: DataFrame,
    x: str,
    y: str,
    hue: str,
    agg: str | None = "mean",
    where: tuple[str, object] | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Grouped bar table: one row per observed (x, hue) pair; absent pairs stay absent."""
    if hue is None:
        raise ValueError("a grouped bar chart needs a hue column")
    if hue == x:
        raise ValueError("x and hue must be different columns")
    group_by = list(group_by)
    rows = filter_equals(df, where).where(F.col(quote(x)).isNotNull() & F.col(quote(hue)).isNotNull())
    keyed = rows.select(*group_by, F.col(quote(x)).alias("_x"), F.col(quote(hue)).alias("_h"), F.col(quote(y)).alias("_y"))
    values = aggregate_values(keyed, group_by + ["_x", "_h"], "_y", agg)
    return values.select(
        *group_by,
        as_text(F.col("_x"), _field_type(df, x)).alias("x"),
        as_text(F.col("_h"), _field_type(df, hue)).alias("hue"),
        "value",
    )


def stacked_matrix(
    df: DataFrame,
    x: str,
    y: str,
    hue: str,
    agg: str | None = "sum",
    where: tuple[str, object] | None = None,
) -> DataFrame:
    """Stacked bar matrix: every (x, hue) of X by H, absent or empty cells as 0.

    The distinct hues are numbered by code point; that order is ``hue_position``, the stacking
    order.  Each distinct x is paired with each hue and left-joined to the aggregated cells.
    """
    if hue is None:
        raise ValueError("a stacked bar chart needs a hue column")
    if hue == x:
        raise ValueError("x and hue must be different columns")
    agg = check_agg(agg)
    rows = filter_equals(df, where).where(F.col(quote(x)).isNotNull() & F.col(quote(hue)).isNotNull())
    keyed = rows.select(
        as_text(F.col(quote(x)), _field_type(df, x)).alias("x"),
        as_text(F.col(quote(hue)), _field_type(df, hue)).alias("hue"),
        F.col(quote(y)).alias("_y"),
    )
    cells = aggregate_values(keyed, ["x", "hue"], "_y", agg)
    vtype = cells.schema["value"].dataType
    zero = F.lit(0).cast(vtype)
    hues = number_rows(cells.select("hue").distinct(), [F.col("hue").asc()], name="hue_position")
    # The matrix has a cell for every pair, so this grid is as large as the result.
    grid = cells.select("x").distinct().crossJoin(hues)
    value = F.col("value")
    if isinstance(vtype, T.DoubleType):
        value = nan_to_null(value)
    return grid.join(cells, on=["x", "hue"], how="left").select(
        "x", "hue", F.coalesce(value, zero).alias("value"), "hue_position"
    )


def stacked_offsets(matrix: DataFrame) -> DataFrame:
    """Start and end of each stacked segment; positive and negative values stack separately.

    Input: a stacked matrix (x, hue, value, hue_position).  Each window partition is one bar,
    whose size is bounded by the number of hues.
    """
    earlier = (
        Window.partitionBy("x").orderBy("hue_position").rowsBetween(Window.unboundedPreceding, -1)
    )
    v = F.col("value")
    zero = F.lit(0).cast(matrix.schema["value"].dataType)
    pos_before = F.coalesce(F.sum(F.when(v >= 0, v).otherwise(zero)).over(earlier), zero)
    neg_before = F.coalesce(F.sum(F.when(v < 0, v).otherwise(zero)).over(earlier), zero)
    start = F.when(v >= 0, pos_before).otherwise(neg_before)
    out = matrix.withColumn("start", start.cast(matrix.schema["value"].dataType))
    return out.select("x", "hue", "value", "start", (F.col("start") + v).alias("end"))


def line_series(
    df: DataFrame,
    x: str,
    y: str,
    agg: str | None = "mean",
    hue: str | None = None,
    where: tuple[str, object] | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Line chart table: one point per x (per hue if given), numbered in x order.

    x keeps its type (a datetime stays a timestamp).  Months or categories with no rows are
    absent: gaps are not filled.  Columns: ``[*group_by], [hue], x, value, position``.
    """
    if hue is not None and hue == x:
        raise ValueError("x and hue must be different columns")
    group_by = list(group_by)
    rows = filter_equals(df, where).where(F.col(quote(x)).isNotNull())
    hue_cols = []
    if hue is not None:
        rows = rows.where(F.col(quote(hue)).isNotNull())
        hue_cols = ["hue"]
    keyed = rows.select(
        *group_by,
        *([as_text(F.col(quote(hue)), _field_type(df, hue)).alias("hue")] if hue else []),
        F.col(quote(x)).alias("x"),
        F.col(quote(y)).alias("_y"),
    )
    values = aggregate_values(keyed, group_by + hue_cols + ["x"], "_y", agg)
    return number_rows(values, [F.col("x").asc()], partition_by=group_by + hue_cols).select(
        *group_by, *hue_cols, "x", "value", "position"
    )
