"""Distributed row numbering.

Chart tables carry a ``position`` column (bar order, slice order, point order).  A window
without a partition, or with a partition that may hold a third of all rows, would move that
whole group into one task.  ``number_rows`` first stores the rows and counts them: a table whose
count proves it small is numbered by a plain window.  A larger one is range-partitioned on
(group, order), numbered inside each range partition, and offset by the number of rows of the
same group in earlier partitions.  The only per-group work on one task is then over the table of
(partition, group) pieces, which has at most ``partitions + groups`` rows.

Partition ids and row ids come from a range exchange, whose bounds are sampled at run time, so
the tagged rows are stored in the shared folder before use: the piece counts and the final
numbering read the same rows, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.config import shuffle_partitions, stored


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


SMALL_TABLE_ROWS = 100_000


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
    small_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``partition_by`` group, following ``order``.

    ``order`` is a list of sort expressions (for example ``[F.desc_nulls_last('value'),
    F.col('x')]``).  Ties are numbered in an arbitrary but consistent order.  Works for groups
    of any size without gathering a group into one task.

    The rows are stored once and counted.  A table of at most ``small_rows`` rows (most chart
    tables) is numbered by a plain window, which that count bounds; a larger one is numbered by
    range partitioning and per-piece offsets.
    """
    spark = df.sparkSession
    df = stored(df)
    if df.limit(small_rows + 1).count() <= small_rows:
        window = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(name, F.row_number().over(window).cast("long"))
    n_parts = partitions or shuffle_partitions(spark)
    keys = [F.col(c) for c in partition_by]
    sort = keys + list(order)
    tagged = stored(
        df.repartitionByRange(n_parts, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pieces = tagged.groupBy("_pid", *partition_by).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = (
        Window.partitionBy(*partition_by)
        .orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    pieces = pieces.select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(partition_by)],
        "_pid", "_first", "_before",
    ).withColumnRenamed("_pid", "_ppid")
    cond = tagged["_pid"] == pieces["_ppid"]
    for i, c in enumerate(partition_by):
        cond = cond & tagged[c].eqNullSafe(pieces[f"_k{i}"])
    joined = tagged.join(pieces, cond, "inner")
    out = joined.withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long")
    )
    return out.select(*df.columns, name)
