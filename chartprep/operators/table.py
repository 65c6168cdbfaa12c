"""The statistics screen and chart helpers for one uploaded table of any layout.

These functions take an ordinary wide DataFrame (one column per field, as a file reader returns
it) and answer with the same long tables as the multi-table operators in ``profile``: each one
turns the needed columns into (column_name, value) rows and reuses those operators, so a table
with many columns still costs a fixed number of jobs.  Column roles come from the Spark type:
numbers are numeric, strings and booleans categorical, dates and timestamps datetime, and
anything else (arrays, maps, structs, binary) has the role ``other``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartprep.functions.numbers import (
    is_integer_literal,
    is_number_text,
    nan_to_null,
    parse_number,
    strip_numeric_symbols,
)
from chartprep.functions.text import as_text, quote
from chartprep.operators import profile
from chartprep.operators.clean import PROMOTION_THRESHOLD

_KEY = "table"


def role_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return "categorical"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    return "other"


def _names(df: DataFrame, role: str) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f.dataType) == role]


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is repeatable (a sorted top-n)."""
    if order_by:
        return df.orderBy(*[F.col(quote(c)) for c in order_by]).limit(n)
    return df.limit(n)


def shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def column_types(df: DataFrame) -> DataFrame:
    """``column_name, dtype, role`` for every column, from the schema (no job runs)."""
    rows = [(f.name, f.dataType.simpleString(), role_of(f.dataType)) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, dtype string, role string")


def _long(df: DataFrame, cols: list[str], value: Callable[[str], Column]) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), value(c).alias("v")) for c in cols]
    return df.select(F.lit(0).alias(_KEY), F.explode(F.array(*entries)).alias("_e")).select(
        _KEY, "_e.column_name", F.col("_e.v").alias("v")
    )


def _numeric_value(df: DataFrame):
    def value(c: str) -> Column:
        return nan_to_null(F.col(quote(c)).cast("double"))
    return value


def _text_value(df: DataFrame):
    types = {f.name: f.dataType for f in df.schema.fields}

    def value(c: str) -> Column:
        return as_text(F.col(quote(c)), types[c])
    return value


def describe_numeric(df: DataFrame) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max per numeric column (empty without any)."""
    cols = _names(df, "numeric")
    if not cols:
        return profile.describe_numeric(
            df.sparkSession.createDataFrame([], f"{_KEY} int, column_name string, v double"), [_KEY]
        ).drop(_KEY)
    return profile.describe_numeric(_long(df, cols, _numeric_value(df)), [_KEY]).drop(_KEY)


def describe_datetime(df: DataFrame) -> DataFrame:
    """count, mean, min, quartiles and max per datetime column (no standard deviation)."""
    cols = _names(df, "datetime")
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("timestamp_ntz").alias("ts")) for c in cols]
    if not entries:
        entries = [F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("timestamp_ntz").alias("ts"))]
    long_ts = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.column_name", "_e.ts")
    out = profile.describe_datetime(long_ts.where(F.col("column_name").isNotNull()), ["column_name"], "ts")
    return out


def describe_categorical(df: DataFrame) -> DataFrame:
    """count, unique, top, freq per text or boolean column."""
    cols = _names(df, "categorical")
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, count long, unique long, top string, freq long")
    long_text = _long(df, cols, _text_value(df)).withColumnRenamed("v", "value")
    return profile.describe_categorical(long_text, [_KEY]).drop(_KEY)


def missing_counts(df: DataFrame) -> DataFrame:
    """``column_name, n_missing`` for every column: nulls, and NaN in floating columns."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_m{len(aggs)}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_missing")) for i, f in enumerate(df.schema.fields)]
    return wide.select(F.explode(F.array(*entries)).alias("_e")).select("_e.column_name", "_e.n_missing")


def column_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values of every categorical and datetime column, and the
    2-to-25 flag."""
    cols = _names(df, "categorical") + _names(df, "datetime")
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct long, small boolean")
    # Casts keep fractions of a second, which chart text leaves out.
    long_text = _long(df, cols, lambda c: F.col(quote(c)).cast("string")).withColumnRenamed("v", "value")
    return profile.distinct_counts(long_text, [_KEY]).drop(_KEY)


def eligible_columns(df: DataFrame, chart: str | None = None) -> DataFrame:
    """``chart, slot, column_name`` for the columns each chart type may use."""
    types = column_types(df).where(F.col("role") != "other")
    card = column_cardinality(df)
    prof = types.join(card.select("column_name", "n_distinct"), on="column_name", how="left").withColumn(_KEY, F.lit(0))
    out = profile.eligible_columns(prof, [_KEY]).drop(_KEY)
    return out.where(F.col("chart") == chart) if chart else out


def filter_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-missing values of a column as text, numbered by code point."""
    long_text = _long(df, [column], _text_value(df)).withColumnRenamed("v", "value")
    return profile.filter_values(long_text, [_KEY]).select("value", "position")


def promote_numeric_columns(df: DataFrame, threshold: float = PROMOTION_THRESHOLD) -> DataFrame:
    """Replace each text column whose cells parse as numbers in more than ``threshold`` of all
    rows by its parsed numbers (long when every row is an integer literal, else double).

    One aggregation votes on every text column; its single result row is read on the driver to
    decide the output schema, which must be known before the table can be returned.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(text_cols):
        s = strip_numeric_symbols(F.col(quote(c)))
        aggs += [F.count_if(is_number_text(s)).alias(f"_p{i}"), F.count_if(is_number_text(s) & is_integer_literal(s)).alias(f"_i{i}")]
    votes = df.agg(*aggs).collect()[0]
    n = votes["_n"]
    out = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        if f.name in text_cols and n > 0:
            i = text_cols.index(f.name)
            if votes[f"_p{i}"] / n > threshold:
                parsed = parse_number(strip_numeric_symbols(c))
                if votes[f"_i{i}"] == n:
                    parsed = strip_numeric_symbols(c).try_cast("long")
                out.append(parsed.alias(f.name))
                continue
        out.append(nan_to_null(c).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c)
    return df.select(*out)
