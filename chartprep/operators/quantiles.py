"""Exact and approximate quantiles per group, without gathering a group into one task.

Spark's ``percentile`` / ``median`` keep every distinct value of a group in one aggregation
buffer, which fails when one group holds a third of a 100 TB table.  ``exact_quantiles``
instead finds each wanted order statistic by repeated counting (a distributed radix select):

1. One aggregate gives each group's count ``n``.  For each quantile ``q`` the wanted ranks are
   ``floor(q*(n-1))`` and ``ceil(q*(n-1))`` (0-based), and each rank starts with the slice
   [-inf, +inf] and no rows below it.
2. While some slice holds more than ``slice_limit`` rows and more than one value, its rows are
   counted into at most ``buckets`` ordered buckets (logarithmic buckets in the first round,
   equal-width buckets in later ones), and the slice shrinks to the bucket holding the rank.
   Each round is one partially aggregated job; the bucket table per slice is bounded.
3. The remaining slices are small: each is gathered into one sorted array (at most
   ``slice_limit`` values) and the wanted ranks are read from it.  A slice whose values are all
   equal needs no sort.

Results are interpolated linearly between the two order statistics, as
``(hi_rank - pos) * lower + (pos - lo_rank) * upper`` with equal neighbours returned as they are
(so infinities survive).  The number of rounds is small: logarithmic buckets narrow a slice to a
relative width of 0.3%, and each equal-width round divides it by ``buckets`` again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.config import stored
from chartprep.operators.rank import number_rows
from chartprep.operators.running import exclusive_running_sums

DEFAULT_SLICE_LIMIT = 1_000_000
DEFAULT_BUCKETS = 65_536
_LOG_STEPS = 256  # logarithmic buckets per power of two in the first round
_LOG_OFFSET = 600_000  # keeps positive and negative logarithmic buckets apart


def _log_bucket(v: Column) -> Column:
    """A bucket number that never decreases as ``v`` grows, spanning every double."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(_LOG_STEPS))
    return (
        F.when(v == F.lit(float("inf")), F.lit(2_000_000))
        .when(v == F.lit(float("-inf")), F.lit(-2_000_000))
        .when(v > 0, F.lit(_LOG_OFFSET) + mag)
        .when(v < 0, -(F.lit(_LOG_OFFSET) + mag))
        .otherwise(F.lit(0))
        .cast("long")
    )


def _width_bucket(v: Column, lo: Column, hi: Column, buckets: int) -> Column:
    raw = F.floor((v - lo) / (hi - lo) * F.lit(float(buckets)))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("long")


def _interpolate(lower: Column, upper: Column, pos: Column) -> Column:
    """Linear interpolation ``lower + (upper - lower) * t`` between neighbouring order statistics.

    Equal neighbours (infinities included) are returned as they are; an infinity next to a finite
    value gives that infinity, and both infinities give NaN, which callers treat as missing.
    """
    t = pos - F.floor(pos)
    mixed = lower + (upper - lower) * t
    infinite = (lower == F.lit(float("-inf"))) & (upper < F.lit(float("inf")))
    return F.when((t == F.lit(0.0)) | (lower == upper) | infinite, lower).otherwise(mixed)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    targets: DataFrame,
    slice_limit: int = DEFAULT_SLICE_LIMIT,
    buckets: int = DEFAULT_BUCKETS,
    input_stored: bool = False,
) -> DataFrame:
    """The values at given 0-based ranks within each group, found by distributed counting.

    ``targets`` has the ``keys``, a target id ``__tid`` and a rank ``__r`` (0 <= r < n, where n
    counts the group's non-null values).  Returns ``keys, __tid, __val``.  ``input_stored`` says that
    ``df`` is already stored (checkpointed or read from files), so it is not stored again.
    """
    keys = list(keys)
    # The narrow (keys, value) rows are read by every pass below; they are stored once so that
    # the passes do not recompute whatever produced them (a de-duplication, a cleaning join).
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not input_stored:
        base = stored(base)
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    # Without keys the whole table is one group: its target tables have a handful of rows,
    # so they are broadcast instead of joining every row on one constant key.
    small = F.broadcast if not keys else (lambda d: d)
    if not keys:
        base = base.withColumn("_g", F.lit(0))
        counts = counts.withColumn("_g", F.lit(0))
        targets = targets.withColumn("_g", F.lit(0))
        keys = ["_g"]
    state = stored(
        targets.select(*keys, "__tid", F.col("__r").cast("long").alias("__r"))
        .join(counts, on=keys, how="inner")
        .where((F.col("__r") >= 0) & (F.col("__r") < F.col("__size")))
        .withColumn("__lo", F.lit(float("-inf")))
        .withColumn("__hi", F.lit(float("inf")))
        .withColumn("__below", F.lit(0).cast("long"))
    )
    slice_cols = keys + ["__lo", "__hi"]
    is_big = (F.col("__size") > F.lit(slice_limit)) & (F.col("__lo") < F.col("__hi"))
    for round_no in count():
        big = state.where(is_big)
        if big.limit(1).count() == 0:
            break
        slices = small(big.select(*slice_cols, "__below").distinct())
        rows = base.join(slices, on=keys, how="inner").where(
            (F.col("_v") >= F.col("__lo")) & (F.col("_v") <= F.col("__hi"))
        )
        if round_no == 0:
            b = _log_bucket(F.col("_v"))
        else:
            b = _width_bucket(F.col("_v"), F.col("__lo"), F.col("__hi"), buckets)
        hist = rows.groupBy(*slice_cols, "__below", b.alias("__b")).agg(
            F.count(F.lit(1)).alias("__cnt"), F.min("_v").alias("__bmin"), F.max("_v").alias("__bmax")
        )
        w = Window.partitionBy(*slice_cols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("__before_b", F.coalesce(F.sum("__cnt").over(w), F.lit(0)))
        moved = (
            big.join(hist, on=slice_cols + ["__below"], how="inner")
            .where(
                (F.col("__r") >= F.col("__below") + F.col("__before_b"))
                & (F.col("__r") < F.col("__below") + F.col("__before_b") + F.col("__cnt"))
            )
            .select(
                *keys, "__tid", "__r",
                F.col("__cnt").alias("__size"),
                F.col("__bmin").alias("__lo"), F.col("__bmax").alias("__hi"),
                (F.col("__below") + F.col("__before_b")).alias("__below"),
            )
        )
        state = stored(state.where(~is_big).unionByName(moved))

    flat = state.where(F.col("__lo") == F.col("__hi")).select(*keys, "__tid", F.col("__lo").alias("__val"))
    open_t = state.where(F.col("__lo") < F.col("__hi"))
    slices = small(open_t.select(*slice_cols, "__below").distinct())
    rows = base.join(slices, on=keys, how="inner").where(
        (F.col("_v") >= F.col("__lo")) & (F.col("_v") <= F.col("__hi"))
    )
    # Each remaining slice holds at most ``slice_limit`` values: one grouping sorts them into an
    # array, and every wanted rank is read from it by position.
    sorted_slices = rows.groupBy(*slice_cols, "__below").agg(F.array_sort(F.collect_list("_v")).alias("__vals"))
    picked = open_t.join(sorted_slices, on=slice_cols + ["__below"], how="inner").select(
        *keys, "__tid", F.element_at("__vals", (F.col("__r") - F.col("__below") + F.lit(1)).cast("int")).alias("__val")
    )
    found = flat.unionByName(picked)
    return found.drop("_g") if "_g" in keys else found


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    names: Sequence[str] | None = None,
    slice_limit: int = DEFAULT_SLICE_LIMIT,
    buckets: int = DEFAULT_BUCKETS,
    input_stored: bool = False,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group of ``keys``.

    ``df`` must already exclude missing values (map NaN to null first; nulls are ignored).
    Returns one row per group with at least one value: the keys, ``n`` and one double column
    per quantile, named by ``names``.
    """
    names = list(names or [f"q{i}" for i in range(len(qs))])
    keys = list(keys)
    v = F.col(value).cast("double")
    counts = df.where(v.isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    ranks = []
    for qi, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - F.lit(1))
        ranks.append(F.struct(F.lit(2 * qi).alias("__tid"), F.floor(pos).cast("long").alias("__r")))
        ranks.append(F.struct(F.lit(2 * qi + 1).alias("__tid"), F.ceil(pos).cast("long").alias("__r")))
    targets = counts.select(*keys, F.explode(F.array(*ranks)).alias("__t")).select(*keys, "__t.__tid", "__t.__r")
    found = order_statistics(df, keys, value, targets, slice_limit=slice_limit, buckets=buckets, input_stored=input_stored)
    picked = found.groupBy(*keys).agg(
        *[F.max(F.when(F.col("__tid") == F.lit(t), F.col("__val"))).alias(f"_t{t}") for t in range(2 * len(qs))]
    )
    if keys:
        out = counts.join(picked, on=keys, how="inner")
    else:
        out = counts.select("n", *[picked.select(c).scalar().alias(c) for c in picked.columns])
    return out.select(
        *keys,
        "n",
        *[
            _interpolate(
                F.col(f"_t{2 * qi}"), F.col(f"_t{2 * qi + 1}"),
                F.lit(float(q)) * (F.col("n") - F.lit(1)).cast("double"),
            ).alias(names[qi])
            for qi, q in enumerate(qs)
        ],
    )


def counted_quantiles(df: DataFrame, keys: Sequence[str], value: str, times: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """``exact_quantiles`` of values that are given once per group, with how many times they occur.

    A running count over the ordered values gives the ranks that each of them takes.
    """
    keys = list(keys)
    ordered = number_rows(df.select(*keys, value, times), [F.col(value).asc()], partition_by=keys, name="_place")
    ranked = exclusive_running_sums(ordered, keys, "_place", [times])
    counts = df.groupBy(*keys).agg(F.sum(times).alias("n"))
    before, pos = F.col(f"{times}_before"), [F.lit(float(q)) * (F.col("n") - F.lit(1)).cast("double") for q in qs]

    def at(rank: Column) -> Column:
        return F.max(F.when((before <= rank) & (rank < before + F.col(times)), F.col(value).cast("double")))

    found = ranked.join(counts, on=keys).groupBy(*keys, "n").agg(
        *[at(end(p)).alias(f"_{side}{i}") for i, p in enumerate(pos) for side, end in (("lower", F.floor), ("upper", F.ceil))]
    )
    return found.select(*keys, "n", *[_interpolate(F.col(f"_lower{i}"), F.col(f"_upper{i}"), p).alias(names[i]) for i, p in enumerate(pos)])


def kth_smallest(df: DataFrame, keys: Sequence[str], value: str, k: int, name: str = "kth") -> DataFrame:
    """Per group, the k-th smallest value (1-based), or the largest when the group has fewer."""
    keys = list(keys)
    v = F.col(value).cast("double")
    counts = df.where(v.isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    targets = counts.select(*keys, F.lit(0).alias("__tid"), (F.least(F.col("n"), F.lit(k)) - F.lit(1)).alias("__r"))
    found = order_statistics(df, keys, value, targets)
    return found.select(*keys, F.col("__val").alias(name))


# At this many fractions a quantile is off by at most an eighth of a percent, besides the sketch's own error.
SKETCH_FRACTIONS = 400


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Approximate quantiles per group: each is one of the group's values whose rank is within
    1% of ``n`` of ``q * (n - 1)``, and the nearest rank in groups of fewer than 400 values.

    One aggregation keeps a mergeable sketch per group (``percentile_approx``), whose memory does not
    grow with the group, and reads 400 evenly spaced fractions from it; each quantile is the one
    nearest to its rank.  Returns ``keys, count`` and one column per quantile; these are null in groups
    without values.
    """
    names = list(names or [f"q{i}" for i in range(len(qs))])
    v = F.col(value).cast("double")
    fractions = [i / SKETCH_FRACTIONS for i in range(1, SKETCH_FRACTIONS + 1)]
    sketched = df.groupBy(*keys).agg(F.count(v).alias("count"), F.percentile_approx(v, fractions, 10_000).alias("_sketch"))

    def nearest(q: float) -> Column:
        rank = F.round(F.lit(float(q)) * (F.col("count") - 1))
        place = F.round((rank + 0.5) / F.col("count") * SKETCH_FRACTIONS).cast("int")
        return F.when(F.col("count") > 0, F.get("_sketch", F.greatest(place, F.lit(1)) - 1))

    return sketched.select(*keys, "count", *[nearest(q).alias(name) for q, name in zip(qs, names)])
