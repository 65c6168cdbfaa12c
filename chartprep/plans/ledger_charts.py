"""Chart tables over the whole ledger.

Each job reads ``ledger_entries`` (each (upload_id, row_no) once), keeps only the columns it
needs, and calls one chart operator.  The SQL constants state the same results in plain SQL
over views named like the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.config import job_dir
from chartprep.functions.labels import value_label
from chartprep.operators import grouped, shares
from chartprep.sources.tables import ledger

# The ledger with each row once, for the SQL statements below.
LEDGER_ONCE_SQL = "(SELECT DISTINCT * FROM ledger_entries)"


def bar_chart_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per region, in key order."""
    df = ledger(spark, tables_dir, ["region", "unit_price"])
    return grouped.bar(df, "region", "unit_price", "mean")


BAR_CHART_MEAN_SQL = f"""
SELECT region AS x, CASE WHEN isnan(avg(unit_price)) THEN NULL ELSE avg(unit_price) END AS value,
       row_number() OVER (ORDER BY region) AS position
FROM (SELECT region, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price
      FROM {LEDGER_ONCE_SQL}) t
WHERE region IS NOT NULL GROUP BY region
"""


def bar_chart_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units per category, in key order; returns subtract."""
    df = ledger(spark, tables_dir, ["category", "units"])
    return grouped.bar(df, "category", "units", "sum")


BAR_CHART_SUM_SQL = f"""
SELECT category AS x, CAST(coalesce(sum(units), 0) AS BIGINT) AS value,
       row_number() OVER (ORDER BY category) AS position
FROM {LEDGER_ONCE_SQL} t WHERE category IS NOT NULL GROUP BY category
"""


def bar_chart_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median unit price per sales channel, in key order."""
    df = ledger(spark, tables_dir, ["channel", "unit_price"])
    return grouped.bar(df, "channel", "unit_price", "median")


BAR_CHART_MEDIAN_SQL = f"""
SELECT channel AS x, quantile_cont(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END, 0.5) AS value,
       row_number() OVER (ORDER BY channel) AS position
FROM {LEDGER_ONCE_SQL} t WHERE channel IS NOT NULL GROUP BY channel
"""


def bar_chart_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of known unit prices per paid flag ('False', 'True')."""
    df = ledger(spark, tables_dir, ["paid", "unit_price"])
    return grouped.bar(df, "paid", "unit_price", "count")


BAR_CHART_COUNT_SQL = f"""
SELECT CASE WHEN paid THEN 'True' ELSE 'False' END AS x,
       count(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END) AS value,
       row_number() OVER (ORDER BY paid) AS position
FROM {LEDGER_ONCE_SQL} t WHERE paid IS NOT NULL GROUP BY paid
"""


def bar_chart_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units per category, highest first, nulls last, ties by category."""
    df = ledger(spark, tables_dir, ["category", "units"])
    return grouped.bar(df, "category", "units", "mean", sort="descending")


BAR_CHART_SORTED_SQL = f"""
SELECT x, value, row_number() OVER (ORDER BY value DESC NULLS LAST, x) AS position
FROM (SELECT category AS x, avg(units) AS value FROM {LEDGER_ONCE_SQL} t
      WHERE category IS NOT NULL GROUP BY category) g
"""


def flagship_chart(df: DataFrame, out_path: str | None = None) -> DataFrame:
    """The default chart: mean unit price per region for web sales, highest first, labelled.

    The equality filter is applied before grouping (and reaches the Parquet scan).  When
    ``out_path`` is given the chart table is written there as Parquet and read back.
    """
    chart = grouped.bar(df, "region", "unit_price", "mean", where=("channel", "web"), sort="descending")
    chart = chart.select("x", "value", "position", value_label("value").alias("label"))
    if out_path is None:
        return chart
    chart.write.mode("overwrite").parquet(out_path)
    return chart.sparkSession.read.parquet(out_path)


def flagship_bar_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default bar chart end to end, written under the shared folder and read back."""
    df = ledger(spark, tables_dir, ["region", "channel", "unit_price"])
    return flagship_chart(df, job_dir(spark, "flagship_bar_chart", fresh=True))


FLAGSHIP_BAR_CHART_SQL = f"""
SELECT x, value, row_number() OVER (ORDER BY value DESC NULLS LAST, x) AS position,
       CASE WHEN value IS NULL THEN NULL WHEN value = 'inf'::DOUBLE THEN 'inf'
            WHEN value = '-inf'::DOUBLE THEN '-inf' ELSE printf('%.2f', value) END AS label
FROM (SELECT region AS x,
             CASE WHEN isnan(avg(p)) THEN NULL ELSE avg(p) END AS value
      FROM (SELECT region, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS p
            FROM {LEDGER_ONCE_SQL} t WHERE channel = 'web') f
      WHERE region IS NOT NULL GROUP BY region) g
"""


def per_upload_bar_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units per region for every upload at once, numbered per upload."""
    df = ledger(spark, tables_dir, ["region", "units"])
    return grouped.bar(df, "region", "units", "mean", group_by=["upload_id"])


PER_UPLOAD_BAR_MEAN_SQL = f"""
SELECT upload_id, region AS x, avg(units) AS value,
       row_number() OVER (PARTITION BY upload_id ORDER BY region) AS position
FROM {LEDGER_ONCE_SQL} t WHERE region IS NOT NULL GROUP BY upload_id, region
"""


def multiple_bar_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per observed (category, channel) pair."""
    df = ledger(spark, tables_dir, ["category", "channel", "unit_price"])
    return grouped.multi_bar(df, "category", "unit_price", "channel", "mean")


MULTIPLE_BAR_CHART_SQL = f"""
SELECT category AS x, channel AS hue,
       CASE WHEN isnan(avg(p)) THEN NULL ELSE avg(p) END AS value
FROM (SELECT category, channel, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS p
      FROM {LEDGER_ONCE_SQL} t) f
WHERE category IS NOT NULL AND channel IS NOT NULL GROUP BY category, channel
"""


def stacked_bar_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units per region and channel, the full matrix with zeros."""
    df = ledger(spark, tables_dir, ["region", "channel", "units"])
    return grouped.stacked_matrix(df, "region", "units", "channel", "sum")


def _stacked_sql(measure: str, agg: str, cast: str) -> str:
    return f"""
WITH f AS (SELECT region, channel, {measure} AS m FROM {LEDGER_ONCE_SQL} t
           WHERE region IS NOT NULL AND channel IS NOT NULL),
     xs AS (SELECT DISTINCT region AS x FROM f),
     hs AS (SELECT hue, row_number() OVER (ORDER BY hue) AS hue_position
            FROM (SELECT DISTINCT channel AS hue FROM f) d),
     cells AS (SELECT region AS x, channel AS hue, {agg}(m) AS v FROM f GROUP BY region, channel)
SELECT xs.x, hs.hue,
       CAST(coalesce(CASE WHEN isnan(cells.v::DOUBLE) THEN NULL ELSE cells.v END, 0) AS {cast}) AS value,
       hs.hue_position
FROM xs CROSS JOIN hs LEFT JOIN cells ON cells.x = xs.x AND cells.hue = hs.hue
"""


STACKED_BAR_SUM_SQL = _stacked_sql("units", "sum", "BIGINT")


def stacked_bar_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per region and channel, the full matrix with zeros."""
    df = ledger(spark, tables_dir, ["region", "channel", "unit_price"])
    return grouped.stacked_matrix(df, "region", "unit_price", "channel", "mean")


STACKED_BAR_MEAN_SQL = _stacked_sql(
    "CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END", "avg", "DOUBLE"
)


def stacked_segment_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of each segment of the stacked units matrix."""
    return grouped.stacked_offsets(stacked_bar_sum(spark, tables_dir))


STACKED_SEGMENT_OFFSETS_SQL = f"""
WITH m AS ({STACKED_BAR_SUM_SQL}),
s AS (SELECT x, hue, value,
        CAST(coalesce(CASE WHEN value >= 0
             THEN sum(CASE WHEN value >= 0 THEN value ELSE 0 END) OVER w
             ELSE sum(CASE WHEN value < 0 THEN value ELSE 0 END) OVER w END, 0) AS BIGINT) AS start
      FROM m WINDOW w AS (PARTITION BY x ORDER BY hue_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT x, hue, value, start, start + value AS "end" FROM s
"""


def horizontal_bar_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total parsed amount per category, smallest first."""
    from chartprep.operators.clean import with_parsed

    df = with_parsed(ledger(spark, tables_dir, ["category", "amount_text"]), "amount_text", "amount")
    return grouped.bar(df, "category", "amount", "sum", sort="ascending")


def line_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per month, in time order; months without rows are absent."""
    df = ledger(spark, tables_dir, ["month_start", "unit_price"])
    return grouped.line_series(df, "month_start", "unit_price", "mean")


LINE_CHART_SQL = f"""
SELECT month_start AS x, CASE WHEN isnan(avg(p)) THEN NULL ELSE avg(p) END AS value,
       row_number() OVER (ORDER BY month_start) AS position
FROM (SELECT month_start, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS p
      FROM {LEDGER_ONCE_SQL} t) f
WHERE month_start IS NOT NULL GROUP BY month_start
"""


def line_chart_by_hue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units per month for each sales channel, each line in time order."""
    df = ledger(spark, tables_dir, ["month_start", "channel", "units"])
    return grouped.line_series(df, "month_start", "units", "mean", hue="channel")


LINE_CHART_BY_HUE_SQL = f"""
SELECT channel AS hue, month_start AS x, avg(units) AS value,
       row_number() OVER (PARTITION BY channel ORDER BY month_start) AS position
FROM {LEDGER_ONCE_SQL} t WHERE month_start IS NOT NULL AND channel IS NOT NULL
GROUP BY channel, month_start
"""


def pie_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per category with shares and labels, most frequent first."""
    return shares.pie_shares(ledger(spark, tables_dir, ["category"]), "category")


def _pie_sql(key: str, where: str) -> str:
    return f"""
SELECT x, n, pct, row_number() OVER (ORDER BY n DESC, x) AS position,
       x || ': ' || printf('%.1f', pct) || '%' AS label
FROM (SELECT x, n, n / sum(n) OVER () * 100 AS pct
      FROM (SELECT {key} AS x, count(*) AS n FROM {LEDGER_ONCE_SQL} t
            WHERE {key} IS NOT NULL AND {where} GROUP BY {key}) c) s
"""


PIE_CHART_SQL = _pie_sql("category", "TRUE")


def pie_chart_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions among paid rows: counts, shares and labels."""
    df = ledger(spark, tables_dir, ["region", "paid"])
    return shares.pie_shares(df, "region", where=("paid", True))


PIE_CHART_FILTERED_SQL = _pie_sql("region", "paid")


def nested_pie_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per region (outer ring) and per region and channel (inner ring)."""
    df = ledger(spark, tables_dir, ["region", "channel"])
    return shares.nested_shares(df, "region", "channel")


NESTED_PIE_CHART_SQL = f"""
WITH f AS (SELECT region, channel FROM {LEDGER_ONCE_SQL} t WHERE region IS NOT NULL),
o AS (SELECT region AS x, count(*) AS n FROM f GROUP BY region),
o2 AS (SELECT x, n, n / sum(n) OVER () * 100 AS pct, row_number() OVER (ORDER BY n DESC, x) AS position FROM o),
i AS (SELECT region AS x, channel AS hue, count(*) AS n FROM f WHERE channel IS NOT NULL GROUP BY region, channel),
i2 AS (SELECT i.x, i.hue, i.n, i.n / sum(i.n) OVER () * 100 AS pct,
              row_number() OVER (ORDER BY o2.position, i.n DESC, i.hue) AS position
       FROM i JOIN o2 ON i.x = o2.x)
SELECT 'outer' AS level, x, NULL::VARCHAR AS hue, n, pct, position, x || ': ' || printf('%.1f', pct) || '%' AS label FROM o2
UNION ALL
SELECT 'inner', x, hue, n, pct, position, x || ' – ' || hue || ': ' || printf('%.1f', pct) || '%' FROM i2
"""


def value_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct known unit price with its two-decimal label."""
    prices = spark.read.parquet(f"{tables_dir.rstrip('/')}/ledger_entries.parquet").select("unit_price")
    distinct = prices.where(F.col("unit_price").isNotNull() & ~F.isnan("unit_price")).distinct()
    return distinct.select(F.col("unit_price").alias("value"), value_label("unit_price").alias("label"))


VALUE_LABELS_SQL = """
SELECT DISTINCT unit_price AS value,
       CASE WHEN unit_price = 'inf'::DOUBLE THEN 'inf' WHEN unit_price = '-inf'::DOUBLE THEN '-inf'
            ELSE printf('%.2f', unit_price) END AS label
FROM ledger_entries WHERE unit_price IS NOT NULL AND NOT isnan(unit_price)
"""
