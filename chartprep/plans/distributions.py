"""Histograms, density curves and scatter points over the whole ledger and the uploads table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.operators import distribution
from chartprep.sources.tables import ledger, read_table


def histogram_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic bins for unit price over the whole ledger."""
    return distribution.histogram_bins(ledger(spark, tables_dir, ["unit_price"]), "unit_price")


def histogram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of unit price on the automatic bins, empty bins included."""
    return distribution.histogram(ledger(spark, tables_dir, ["unit_price"]), "unit_price")


def histogram_by_hue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layered histograms of unit price per sales channel on one shared set of bins."""
    df = ledger(spark, tables_dir, ["unit_price", "channel"])
    return distribution.histogram(df, "unit_price", hue="channel")


def density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of unit price at 200 points, scaled to counts."""
    return distribution.kde_curve(ledger(spark, tables_dir, ["unit_price"]), "unit_price")


def density_curve_by_hue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One density curve of unit price per sales channel on a shared grid."""
    df = ledger(spark, tables_dir, ["unit_price", "channel"])
    return distribution.kde_curve(df, "unit_price", hue="channel")


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units against unit price, one point per ledger row."""
    df = ledger(spark, tables_dir, ["units", "unit_price"])
    return distribution.scatter_points(df, "units", "unit_price", ["upload_id", "row_no"])


def scatter_points_by_hue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units against unit price, each point tagged with its sales channel."""
    df = ledger(spark, tables_dir, ["units", "unit_price", "channel"])
    return distribution.scatter_points(df, "units", "unit_price", ["upload_id", "row_no"], hue="channel")


def upload_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of uploaded file sizes on automatic bins."""
    uploads = read_table(spark, tables_dir, "uploads", ["upload_id", "n_bytes"])
    return distribution.histogram(uploads.where(F.col("n_bytes").isNotNull()), "n_bytes")


SCATTER_POINTS_SQL = """
SELECT DISTINCT upload_id, row_no, units::DOUBLE AS x, unit_price AS y FROM ledger_entries
WHERE units IS NOT NULL AND isfinite(unit_price)
"""

SCATTER_POINTS_BY_HUE_SQL = """
SELECT DISTINCT upload_id, row_no, units::DOUBLE AS x, unit_price AS y, channel AS hue FROM ledger_entries
WHERE units IS NOT NULL AND isfinite(unit_price) AND channel IS NOT NULL
"""


def _bins_sql(values_sql: str, hue: bool = False) -> str:
    """SQL for the automatic bins of the values ``v`` (with ``hue``) of ``values_sql``."""
    return f"""
WITH vals AS ({values_sql}),
st AS (SELECT count(v) AS n, min(v) AS lo, max(v) AS hi,
              quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.75) AS p75 FROM vals HAVING count(v) > 0),
lay AS (SELECT *, CASE WHEN hi - lo = 0 THEN 1 ELSE CAST(ceil((hi - lo) / least(greatest(
            2.0 * (p75 - p25) * pow(n::DOUBLE, -1.0 / 3.0), (hi - lo) / sqrt(n::DOUBLE) / 2.0),
            (hi - lo) / (log2(n::DOUBLE) + 1.0))) AS INTEGER) END AS k,
          CASE WHEN hi - lo = 0 THEN lo - 0.5 ELSE lo END AS f,
          CASE WHEN hi - lo = 0 THEN hi + 0.5 ELSE hi END AS l FROM st),
lay2 AS (SELECT *, (l - f) / k AS step FROM lay),
bins AS (SELECT CAST(b AS INTEGER) AS bin,
           CASE WHEN b >= k THEN l ELSE f + b * step END AS bin_left,
           CASE WHEN b + 1 >= k THEN l ELSE f + (b + 1) * step END AS bin_right
         FROM lay2, range(0, (SELECT k FROM lay2)) r(b)),
i0 AS (SELECT vals.*, least(CAST(floor((v - f) / (l - f) * k) AS INTEGER), k - 1) AS i, f, l, k, step FROM vals, lay2),
i1 AS (SELECT *, CASE WHEN v < (CASE WHEN i >= k THEN l ELSE f + i * step END) THEN i - 1 ELSE i END AS j FROM i0),
i2 AS (SELECT *, CASE WHEN v >= (CASE WHEN j + 1 >= k THEN l ELSE f + (j + 1) * step END) AND j <> k - 1
                      THEN j + 1 ELSE j END AS bin FROM i1)
"""


def _histogram_sql(values_sql: str) -> str:
    return _bins_sql(values_sql) + """
SELECT bins.bin, bin_left, bin_right, coalesce(c.n, 0)::BIGINT AS n
FROM bins LEFT JOIN (SELECT bin, count(*) AS n FROM i2 GROUP BY bin) c ON c.bin = bins.bin
"""


_FINITE_PRICES = "SELECT unit_price AS v FROM (SELECT DISTINCT * FROM ledger_entries) l WHERE isfinite(unit_price)"

HISTOGRAM_BINS_SQL = _bins_sql(_FINITE_PRICES) + "SELECT bin, bin_left, bin_right FROM bins"
HISTOGRAM_COUNTS_SQL = _histogram_sql(_FINITE_PRICES)
UPLOAD_SIZE_HISTOGRAM_SQL = _histogram_sql("SELECT n_bytes::DOUBLE AS v FROM uploads WHERE n_bytes IS NOT NULL")
HISTOGRAM_BY_HUE_SQL = _bins_sql(
    "SELECT unit_price AS v, channel AS hue FROM (SELECT DISTINCT * FROM ledger_entries) l "
    "WHERE isfinite(unit_price) AND channel IS NOT NULL"
) + """
SELECT h.hue, bins.bin, bin_left, bin_right, coalesce(c.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT hue FROM vals) h CROSS JOIN bins
LEFT JOIN (SELECT hue, bin, count(*) AS n FROM i2 GROUP BY hue, bin) c ON c.hue = h.hue AND c.bin = bins.bin
"""


def _density_sql(values_sql: str, hue: bool) -> str:
    """SQL for the density curves of ``v`` (per ``hue``): the full kernel sum at 200 points."""
    hue_sel = "hue, " if hue else ""
    hue_join = "AND vals.hue = c.hue" if hue else ""
    return _bins_sql(values_sql) + f""",
c AS (SELECT {hue_sel}count(v) AS nc, stddev_samp(v) AS sc FROM vals {"GROUP BY hue" if hue else ""}),
c2 AS (SELECT *, sc * pow(nc::DOUBLE, -0.2) AS h FROM c WHERE nc >= 2 AND sc > 0),
g AS (SELECT CAST(p AS INTEGER) AS point,
             CASE WHEN p = 199 THEN hi ELSE lo + p * ((hi - lo) / 199) END AS gx, step
      FROM lay2, range(0, 200) r(p))
SELECT {"c2.hue, " if hue else ""}g.point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - vals.v) / c2.h) * ((g.gx - vals.v) / c2.h))) / (any_value(c2.nc) * any_value(c2.h) * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * ((g.gx - vals.v) / c2.h) * ((g.gx - vals.v) / c2.h))) / (any_value(c2.nc) * any_value(c2.h) * sqrt(2 * pi()))
         * any_value(c2.nc) * any_value(g.step) AS scaled
FROM c2 CROSS JOIN g JOIN vals ON TRUE {hue_join.replace("c.hue", "c2.hue")}
GROUP BY {"c2.hue, " if hue else ""}g.point, g.gx
"""


DENSITY_CURVE_SQL = _density_sql(_FINITE_PRICES, hue=False)
DENSITY_CURVE_BY_HUE_SQL = _density_sql(
    "SELECT unit_price AS v, channel AS hue FROM (SELECT DISTINCT * FROM ledger_entries) l "
    "WHERE isfinite(unit_price) AND channel IS NOT NULL",
    hue=True,
)
