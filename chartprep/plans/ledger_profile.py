"""Per-upload cleaning and profiling of ledger-layout uploads.

Each upload is its own table.  The cleaner votes per upload on the money and percent columns
(``amount_text``, ``discount_text``): a column whose cells parse for more than 90% of the
upload's rows becomes numeric there and keeps its name.  All uploads are cleaned and profiled
together by a fixed number of jobs; no job loops over uploads or columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartprep.config import job_dir, stored
from chartprep.functions.numbers import nan_to_null, parse_number, strip_numeric_symbols
from chartprep.functions.text import as_text
from chartprep.operators import clean, profile
from chartprep.operators.quantiles import approx_quantiles
from chartprep.operators.rank import number_rows
from chartprep.sources.tables import LEDGER_COLUMNS, LEDGER_TEXT_COLUMNS, in_pieces, ledger, read_table

KEYS = ["upload_id"]
# The columns whose promotion changes a ledger upload's clean table.
VOTED_COLUMNS = ("amount_text", "discount_text")
# Parsed column names for the voted columns.
PARSED = {"amount_text": "amount", "discount_text": "discount"}
# Types of the ledger columns that cleaning never changes.
FIXED_TYPES = {
    "entry_day": "string", "month_start": "timestamp", "region": "string", "channel": "string",
    "category": "string", "product_line": "string", "units": "long", "unit_price": "double",
    "paid": "boolean", "note": "string",
}
STRING_COLUMNS = ("entry_day", "region", "channel", "category", "product_line", "note")


def ledger_promotion_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload and text column: rows, parsed cells, the promotion decision and its type."""
    df = ledger(spark, tables_dir, list(LEDGER_TEXT_COLUMNS))
    return clean.promotion_votes(df, KEYS, LEDGER_TEXT_COLUMNS)


_PARSE_SQL = (
    "CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "OR regexp_full_match(lower({s}), '[+-]?(inf|infinity)') THEN TRY_CAST({s} AS DOUBLE) END"
)
_STRIP_SQL = (
    "regexp_replace(regexp_replace(replace(replace(replace({c}, '$', ''), ',', ''), '%', ''), "
    "'^[\\t\\n\\x0B\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ''), "
    "'[\\t\\n\\x0B\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+$', '')"
)


def strip_sql(c: str) -> str:
    """SQL for the cleaning of number-like text (symbols removed, outer white space stripped)."""
    return _STRIP_SQL.format(c=c)


def parse_sql(c: str) -> str:
    """SQL for the number of already-stripped text, or NULL."""
    return _PARSE_SQL.format(s=c)


def _votes_sql(columns) -> str:
    parts = []
    for c in columns:
        s = strip_sql(c)
        p = parse_sql(f"({s})")
        parts.append(
            f"SELECT upload_id, '{c}' AS column_name, count(*) AS n_rows, count({p}) AS n_parsed, "
            f"count({p}) / count(*) > 0.9 AS promoted, "
            f"CASE WHEN count({p}) / count(*) > 0.9 THEN CASE WHEN count(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({s} AS BIGINT) IS NOT NULL THEN 1 END) = count(*) THEN 'long' ELSE 'double' END END AS parsed_type "
            f"FROM (SELECT DISTINCT * FROM ledger_entries) t GROUP BY upload_id"
        )
    return "\nUNION ALL\n".join(parts)


LEDGER_PROMOTION_VOTES_SQL = _votes_sql(LEDGER_TEXT_COLUMNS)


def cleaned_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger as cleaned tables hold it, all uploads together; see ``clean_rows``."""
    return clean_rows(ledger(spark, tables_dir, once=False))


def clean_rows(rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Ledger rows as the cleaned tables of their uploads hold them, each once.

    Adds ``amount`` / ``discount`` (parsed values where the upload promotes the column, else
    null) and ``<col>__promoted`` / ``<col>__type``; ``amount_text`` / ``discount_text`` keep
    the original text only where the upload does not promote them.  ``unit_price`` has NaN
    turned into null, infinities kept.  With ``files``, one row per upload, only these uploads are
    cleaned, and their rows get its other columns.
    """
    rows = in_pieces(rows)
    votes = clean.promotion_votes(rows, KEYS, VOTED_COLUMNS, piece=["piece"])
    wide = clean.votes_wide(votes, ["piece"], VOTED_COLUMNS)
    if files is not None:
        wide = wide.withColumn("upload_id", F.col("piece.upload_id")).join(files, "upload_id").drop("upload_id")
    out = clean.apply_promotion(rows, wide, ["piece"], VOTED_COLUMNS, how="left" if files is None else "inner")
    return out.select(
        "upload_id", "row_no", "entry_day", "month_start", "region", "channel", "category",
        "product_line",
        F.col("amount_text__num").alias("amount"), F.col("amount_text__text").alias("amount_text"),
        F.col("discount_text__num").alias("discount"), F.col("discount_text__text").alias("discount_text"),
        "units", nan_to_null(F.col("unit_price")).alias("unit_price"), "paid", "note",
        F.coalesce(F.col("amount_text__promoted"), F.lit(False)).alias("amount_text__promoted"),
        F.col("amount_text__type"),
        F.coalesce(F.col("discount_text__promoted"), F.lit(False)).alias("discount_text__promoted"),
        F.col("discount_text__type"), *[c for c in (files.columns if files is not None else ()) if c != "upload_id"],
    )


def ledger_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned ledger (every column) with each upload's decisions, and read it back."""
    out = job_dir(spark, "ledger_cleaning", fresh=True)
    cleaned_ledger(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/cleaned")
    back = spark.read.parquet(f"{out}/cleaned")
    decisions = back.groupBy("upload_id").agg(
        *[F.first(F.col(f"{c}__promoted")).alias(f"{c}__promoted") for c in VOTED_COLUMNS],
        *[F.first(F.col(f"{c}__type")).alias(f"{c}__type") for c in VOTED_COLUMNS],
    )
    decisions.write.mode("overwrite").parquet(f"{out}/decisions")
    return back.select("upload_id", "row_no", "amount", "amount_text", "discount", "discount_text", "unit_price")


def _cleaned_sql() -> str:
    votes = _votes_sql(VOTED_COLUMNS)
    a = parse_sql(f"({strip_sql('amount_text')})")
    d = parse_sql(f"({strip_sql('discount_text')})")
    return f"""
WITH v AS ({votes}),
l AS (SELECT DISTINCT * FROM ledger_entries)
SELECT l.upload_id, l.row_no,
  CASE WHEN va.promoted THEN {a} END AS amount,
  CASE WHEN va.promoted THEN NULL ELSE l.amount_text END AS amount_text,
  CASE WHEN vd.promoted THEN {d} END AS discount,
  CASE WHEN vd.promoted THEN NULL ELSE l.discount_text END AS discount_text,
  CASE WHEN isnan(l.unit_price) THEN NULL ELSE l.unit_price END AS unit_price
FROM l JOIN v va ON va.upload_id = l.upload_id AND va.column_name = 'amount_text'
       JOIN v vd ON vd.upload_id = l.upload_id AND vd.column_name = 'discount_text'
"""


LEDGER_CLEANING_SQL = _cleaned_sql()


def amount_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every money cell cleaned and parsed: the stripped text and its number."""
    rows = ledger(spark, tables_dir, ["amount_text"])
    s = strip_numeric_symbols(F.col("amount_text"))
    return rows.select("upload_id", "row_no", s.alias("stripped"), parse_number(s).alias("amount"))


AMOUNT_PARSING_SQL = f"""
SELECT upload_id, row_no, stripped, {parse_sql('stripped')} AS amount
FROM (SELECT DISTINCT upload_id, row_no, {strip_sql('amount_text')} AS stripped FROM ledger_entries) t
"""


def dataset_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of every upload by row number, exactly as stored.

    Repeats of a row share its rank, so the rank is the position among the rows once each.  The limit on it
    already holds in each scan task, so of a large upload only a few rows per task are shuffled.
    """
    raw = read_table(spark, tables_dir, "ledger_entries", ["upload_id", "row_no", *LEDGER_COLUMNS])
    position = F.dense_rank().over(Window.partitionBy("upload_id").orderBy("row_no"))
    head = raw.withColumn("position", position.cast("int")).where(F.col("position") <= n).distinct()
    return head.select("upload_id", "row_no", "position", *LEDGER_COLUMNS)


DATASET_PREVIEW_SQL = """
SELECT * FROM (
  SELECT upload_id, row_no, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY row_no) AS INTEGER) AS position,
         entry_day, month_start, region, channel, category, product_line, amount_text, discount_text,
         units, unit_price, paid, note
  FROM (SELECT DISTINCT * FROM ledger_entries) t) p
WHERE position <= 10
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and data columns of every upload (cleaning changes neither)."""
    rows = ledger(spark, tables_dir, [])
    return rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(LEDGER_COLUMNS)).cast("int").alias("n_columns")
    )


TABLE_SHAPE_SQL = """
SELECT upload_id, count(*) AS n_rows, CAST(12 AS INTEGER) AS n_columns
FROM (SELECT DISTINCT upload_id, row_no FROM ledger_entries) t GROUP BY upload_id
"""


def _column_types(votes_wide: DataFrame) -> DataFrame:
    entries = []
    for c in LEDGER_COLUMNS:
        if c in VOTED_COLUMNS:
            dtype = F.when(F.col(f"{c}__promoted"), F.col(f"{c}__type")).otherwise(F.lit("string"))
        else:
            dtype = F.lit(FIXED_TYPES[c])
        entries.append(F.struct(F.lit(c).alias("column_name"), dtype.alias("dtype")))
    types = votes_wide.select("upload_id", F.explode(F.array(*entries)).alias("t")).select(
        "upload_id", "t.column_name", "t.dtype"
    )
    role = F.create_map(*[x for kv in profile.ROLE_OF_TYPE.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return types.withColumn("role", role[F.col("dtype")])


def _ledger_votes_wide(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("upload_id").agg(
        *[F.first(F.col(f"{c}__promoted")).alias(f"{c}__promoted") for c in VOTED_COLUMNS],
        *[F.first(F.col(f"{c}__type")).alias(f"{c}__type") for c in VOTED_COLUMNS],
    )


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload's column types after cleaning and the chart role each type gives."""
    rows = ledger(spark, tables_dir, list(VOTED_COLUMNS))
    votes = clean.votes_wide(clean.promotion_votes(rows, KEYS, VOTED_COLUMNS), KEYS, VOTED_COLUMNS)
    return _column_types(votes)


def _numeric_long(cleaned: DataFrame) -> DataFrame:
    entries = [
        F.struct(F.lit("units").alias("column_name"), F.col("units").cast("double").alias("v"), F.lit(True).alias("keep")),
        F.struct(F.lit("unit_price").alias("column_name"), F.col("unit_price").alias("v"), F.lit(True).alias("keep")),
    ]
    for c in VOTED_COLUMNS:
        entries.append(
            F.struct(F.lit(c).alias("column_name"), F.col(PARSED[c]).alias("v"), F.col(f"{c}__promoted").alias("keep"))
        )
    return (
        cleaned.select("upload_id", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e.keep"))
        .select("upload_id", "e.column_name", "e.v")
    )


def text_values(cleaned: DataFrame) -> DataFrame:
    """upload_id, column_name and value of every cell in a categorical column of cleaned rows."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(True).alias("keep"))
        for c in STRING_COLUMNS
    ]
    entries.append(
        F.struct(F.lit("paid").alias("column_name"), as_text(F.col("paid"), T.BooleanType()).alias("value"), F.lit(True).alias("keep"))
    )
    for c in VOTED_COLUMNS:
        entries.append(
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), (~F.col(f"{c}__promoted")).alias("keep"))
        )
    return (
        cleaned.select("upload_id", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e.keep"))
        .select("upload_id", "e.column_name", "e.value")
    )


def _datetime_long(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "upload_id", F.lit("month_start").alias("column_name"),
        F.date_format("month_start", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("value"),
    )


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column of every upload."""
    return profile.describe_numeric(_numeric_long(cleaned_ledger(spark, tables_dir)), KEYS)


def datetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, min, quartiles and max of ``month_start`` per upload."""
    rows = ledger(spark, tables_dir, ["month_start"])
    return profile.describe_datetime(rows, KEYS, "month_start")


def categorical_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, unique, top and freq of every text and boolean column of every upload."""
    return profile.describe_categorical(text_values(cleaned_ledger(spark, tables_dir)), KEYS)


def missing_counts(cleaned: DataFrame) -> DataFrame:
    """upload_id, column_name and the number of missing cells of cleaned rows."""

    def missing(c: str) -> Column:
        if c in VOTED_COLUMNS:
            return F.when(F.col(f"{c}__promoted"), F.col(PARSED[c]).isNull()).otherwise(F.col(c).isNull())
        return F.col(c).isNull()

    wide = cleaned.groupBy("upload_id").agg(
        *[F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(LEDGER_COLUMNS)]
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
        for i, c in enumerate(LEDGER_COLUMNS)
    ]
    return wide.select("upload_id", F.explode(F.array(*entries)).alias("e")).select(
        "upload_id", "e.column_name", "e.n_missing"
    )


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per column of every upload, failed parses in promoted columns included."""
    return missing_counts(cleaned_ledger(spark, tables_dir))


def _cardinality(cleaned: DataFrame) -> DataFrame:
    return profile.distinct_counts(text_values(cleaned).unionByName(_datetime_long(cleaned)), KEYS)


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values of each categorical and datetime column per upload."""
    return _cardinality(cleaned_ledger(spark, tables_dir))


def column_profiles(cleaned: DataFrame) -> DataFrame:
    """upload_id, column_name, dtype, role and n_distinct (null for numbers) of cleaned rows."""
    types = _column_types(_ledger_votes_wide(cleaned))
    card = _cardinality(cleaned).select("upload_id", "column_name", "n_distinct")
    return types.join(card, on=["upload_id", "column_name"], how="left")


def chart_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of every upload may serve as x, y or hue of each chart type."""
    # Types and cardinalities both read the cleaned rows, so they are computed once.
    return profile.eligible_columns(column_profiles(stored(cleaned_ledger(spark, tables_dir))), KEYS)


def filter_value_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filterable values of every categorical column of every upload, sorted as text."""
    return profile.filter_values(text_values(cleaned_ledger(spark, tables_dir)), KEYS)


def upload_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole statistics screen of every upload as one table, one row per column.

    Columns: upload_id, n_rows, n_columns, column_name, dtype, role, n_missing, then the
    numeric summary (count, mean, std, min, p25, p50, p75, max), the categorical summary
    (unique, top, freq; its count is in ``count``) and the datetime summary (ts_*).
    """
    # Every part of the report reads the same cleaned rows, so they are computed once.
    cleaned = stored(cleaned_ledger(spark, tables_dir))
    shape = cleaned.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(LEDGER_COLUMNS)).cast("int")
    )
    types = _column_types(_ledger_votes_wide(cleaned))
    miss = missing_counts(cleaned)
    num = profile.describe_numeric(_numeric_long(cleaned), KEYS)
    cat = profile.describe_categorical(text_values(cleaned), KEYS).withColumnRenamed("count", "cat_count")
    dt = profile.describe_datetime(cleaned.select("upload_id", "month_start"), KEYS, "month_start")
    dt = dt.select(
        "upload_id", F.lit("month_start").alias("column_name"), F.col("count").alias("ts_count"),
        *[F.col(c).alias(f"ts_{c}") for c in ("mean", "min", "p25", "p50", "p75", "max")],
    )
    on = ["upload_id", "column_name"]
    report = (
        types.join(shape, on="upload_id", how="left")
        .join(miss, on=on, how="left")
        .join(num, on=on, how="left")
        .join(cat, on=on, how="left")
        .join(dt, on=on, how="left")
    )
    return report.select(
        "upload_id", "n_rows", "n_columns", "column_name", "dtype", "role", "n_missing",
        F.coalesce("count", "cat_count", "ts_count").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max", "unique", "top", "freq",
        "ts_mean", "ts_min", "ts_p25", "ts_p50", "ts_p75", "ts_max",
    )


def approx_cardinality_prescreen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counts of the raw categorical columns, with an exact 2-to-25 flag.

    One pass keeps a theta sketch per (upload, column).  Such a sketch holds the hashes of up to 4096
    distinct values, so its count is exact that far, and estimates larger counts within a few percent.
    """
    cols = ["entry_day", "region", "channel", "category", "product_line", "note", "paid", "month_start"]
    rows = ledger(spark, tables_dir, cols, once=False)
    # The sketch skips empty text, so every value gets a mark.
    entries = [F.struct(F.lit(c).alias("column_name"), F.concat(F.lit("="), F.col(c).cast("string")).alias("value")) for c in cols]
    long_text = rows.select("upload_id", F.explode(F.array(*entries)).alias("e")).select("upload_id", "e.column_name", "e.value")
    sketches = long_text.groupBy("upload_id", "column_name").agg(F.theta_sketch_agg("value", 12).alias("sketch"))
    n = F.theta_sketch_estimate("sketch")
    return sketches.select(
        "upload_id", "column_name", n.cast("double").alias("n_distinct_est"),
        n.between(profile.SMALL_MIN, profile.SMALL_MAX).alias("small"),
    )


def approx_numeric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of units and unit_price per upload, within 1% rank error."""
    rows = ledger(spark, tables_dir, ["units", "unit_price"])
    entries = [
        F.struct(F.lit("units").alias("column_name"), F.col("units").cast("double").alias("v")),
        F.struct(F.lit("unit_price").alias("column_name"), nan_to_null(F.col("unit_price")).alias("v")),
    ]
    long_num = rows.select("upload_id", F.explode(F.array(*entries)).alias("e")).select("upload_id", "e.column_name", "e.v")
    return approx_quantiles(long_num, ["upload_id", "column_name"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def approx_bar_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median unit price per region over the whole ledger, within 1% rank error."""
    rows = ledger(spark, tables_dir, ["region", "unit_price"]).where(F.col("region").isNotNull())
    data = rows.select(F.col("region").alias("x"), nan_to_null(F.col("unit_price")).alias("v"))
    medians = approx_quantiles(data, ["x"], "v", [0.5], ["value"]).withColumnRenamed("count", "n")
    return number_rows(medians, [F.col("x").asc()])


def _cleaned_full_sql() -> str:
    votes = _votes_sql(VOTED_COLUMNS)
    a = parse_sql(f"({strip_sql('l.amount_text')})")
    d = parse_sql(f"({strip_sql('l.discount_text')})")
    return f"""
v AS ({votes}),
l AS (SELECT DISTINCT * FROM ledger_entries),
c AS (
SELECT l.upload_id, l.row_no, l.entry_day, l.month_start, l.region, l.channel, l.category, l.product_line,
  CASE WHEN va.promoted THEN {a} END AS amount,
  CASE WHEN va.promoted THEN NULL ELSE l.amount_text END AS amount_text,
  CASE WHEN vd.promoted THEN {d} END AS discount,
  CASE WHEN vd.promoted THEN NULL ELSE l.discount_text END AS discount_text,
  l.units, CASE WHEN isnan(l.unit_price) THEN NULL ELSE l.unit_price END AS unit_price, l.paid, l.note,
  va.promoted AS a_prom, va.parsed_type AS a_type, vd.promoted AS d_prom, vd.parsed_type AS d_type
FROM l JOIN v va ON va.upload_id = l.upload_id AND va.column_name = 'amount_text'
       JOIN v vd ON vd.upload_id = l.upload_id AND vd.column_name = 'discount_text')
"""


_TEXT_LONG_SQL = """
t AS (
  SELECT upload_id, 'entry_day' AS column_name, entry_day AS value FROM c
  UNION ALL SELECT upload_id, 'region', region FROM c
  UNION ALL SELECT upload_id, 'channel', channel FROM c
  UNION ALL SELECT upload_id, 'category', category FROM c
  UNION ALL SELECT upload_id, 'product_line', product_line FROM c
  UNION ALL SELECT upload_id, 'note', note FROM c
  UNION ALL SELECT upload_id, 'paid', CASE WHEN paid THEN 'True' WHEN NOT paid THEN 'False' END FROM c
  UNION ALL SELECT upload_id, 'amount_text', amount_text FROM c WHERE NOT a_prom
  UNION ALL SELECT upload_id, 'discount_text', discount_text FROM c WHERE NOT d_prom)
"""

COLUMN_TYPES_SQL = f"""
WITH {_cleaned_full_sql()},
u AS (SELECT DISTINCT upload_id, a_prom, a_type, d_prom, d_type FROM c),
ty AS (
  SELECT upload_id, 'entry_day' AS column_name, 'string' AS dtype FROM u
  UNION ALL SELECT upload_id, 'month_start', 'timestamp' FROM u
  UNION ALL SELECT upload_id, 'region', 'string' FROM u
  UNION ALL SELECT upload_id, 'channel', 'string' FROM u
  UNION ALL SELECT upload_id, 'category', 'string' FROM u
  UNION ALL SELECT upload_id, 'product_line', 'string' FROM u
  UNION ALL SELECT upload_id, 'amount_text', CASE WHEN a_prom THEN a_type ELSE 'string' END FROM u
  UNION ALL SELECT upload_id, 'discount_text', CASE WHEN d_prom THEN d_type ELSE 'string' END FROM u
  UNION ALL SELECT upload_id, 'units', 'long' FROM u
  UNION ALL SELECT upload_id, 'unit_price', 'double' FROM u
  UNION ALL SELECT upload_id, 'paid', 'boolean' FROM u
  UNION ALL SELECT upload_id, 'note', 'string' FROM u)
SELECT upload_id, column_name, dtype,
  CASE WHEN dtype IN ('long', 'double') THEN 'numeric' WHEN dtype = 'timestamp' THEN 'datetime' ELSE 'categorical' END AS role
FROM ty
"""

NUMERIC_SUMMARY_SQL = f"""
WITH {_cleaned_full_sql()},
n AS (
  SELECT upload_id, 'units' AS column_name, units::DOUBLE AS v FROM c
  UNION ALL SELECT upload_id, 'unit_price', unit_price FROM c
  UNION ALL SELECT upload_id, 'amount_text', amount FROM c WHERE a_prom
  UNION ALL SELECT upload_id, 'discount_text', discount FROM c WHERE d_prom),
s AS (
  SELECT upload_id, column_name, count(v) AS count,
    avg(v) AS mean,
    CASE WHEN count(v) > 1 AND count(CASE WHEN isinf(v) THEN 1 END) = 0 THEN stddev_samp(v) END AS std,
    min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    max(v) AS max
  FROM n GROUP BY upload_id, column_name)
SELECT upload_id, column_name, count,
  CASE WHEN isnan(mean) THEN NULL ELSE mean END AS mean, std, min,
  CASE WHEN isnan(p25) THEN NULL ELSE p25 END AS p25,
  CASE WHEN isnan(p50) THEN NULL ELSE p50 END AS p50,
  CASE WHEN isnan(p75) THEN NULL ELSE p75 END AS p75, max
FROM s
"""

DATETIME_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT upload_id, row_no, month_start FROM ledger_entries),
m AS (SELECT upload_id, count(month_start) AS count,
        sum(epoch_us(month_start)::HUGEINT) AS sum_us,
        min(month_start) AS min,
        quantile_cont(epoch_us(month_start)::DOUBLE, 0.25) AS p25,
        quantile_cont(epoch_us(month_start)::DOUBLE, 0.5) AS p50,
        quantile_cont(epoch_us(month_start)::DOUBLE, 0.75) AS p75,
        max(month_start) AS max
      FROM l GROUP BY upload_id)
SELECT upload_id, count, make_timestamp(((2 * sum_us + count) // (2 * count))::BIGINT) AS mean, min,
  make_timestamp(round(p25)::BIGINT) AS p25, make_timestamp(round(p50)::BIGINT) AS p50,
  make_timestamp(round(p75)::BIGINT) AS p75, max
FROM m
"""

CATEGORICAL_SUMMARY_SQL = f"""
WITH {_cleaned_full_sql()}, {_TEXT_LONG_SQL},
f AS (SELECT upload_id, column_name, value, count(*) AS n FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY upload_id, column_name
                                    ORDER BY (value IS NULL), n DESC, value) AS k FROM f)
SELECT upload_id, column_name,
  coalesce(sum(CASE WHEN value IS NOT NULL THEN n END), 0)::BIGINT AS count,
  count(value) AS unique,
  max(CASE WHEN k = 1 AND value IS NOT NULL THEN value END) AS top,
  max(CASE WHEN k = 1 AND value IS NOT NULL THEN n END) AS freq
FROM r GROUP BY upload_id, column_name
"""

MISSING_VALUES_SQL = f"""
WITH {_cleaned_full_sql()},
m AS (SELECT upload_id,
  count(*) FILTER (WHERE entry_day IS NULL) AS entry_day,
  count(*) FILTER (WHERE month_start IS NULL) AS month_start,
  count(*) FILTER (WHERE region IS NULL) AS region,
  count(*) FILTER (WHERE channel IS NULL) AS channel,
  count(*) FILTER (WHERE category IS NULL) AS category,
  count(*) FILTER (WHERE product_line IS NULL) AS product_line,
  count(*) FILTER (WHERE CASE WHEN a_prom THEN amount IS NULL ELSE amount_text IS NULL END) AS amount_text,
  count(*) FILTER (WHERE CASE WHEN d_prom THEN discount IS NULL ELSE discount_text IS NULL END) AS discount_text,
  count(*) FILTER (WHERE units IS NULL) AS units,
  count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
  count(*) FILTER (WHERE paid IS NULL) AS paid,
  count(*) FILTER (WHERE note IS NULL) AS note
  FROM c GROUP BY upload_id)
SELECT upload_id, column_name, n_missing FROM m
UNPIVOT (n_missing FOR column_name IN (entry_day, month_start, region, channel, category, product_line,
                                       amount_text, discount_text, units, unit_price, paid, note))
"""

COLUMN_CARDINALITY_SQL = f"""
WITH {_cleaned_full_sql()}, {_TEXT_LONG_SQL},
a AS (SELECT * FROM t UNION ALL SELECT upload_id, 'month_start', CAST(month_start AS VARCHAR) FROM c)
SELECT upload_id, column_name, count(DISTINCT value) AS n_distinct,
  count(DISTINCT value) BETWEEN 2 AND 25 AS small
FROM a GROUP BY upload_id, column_name
"""

FILTER_VALUE_OPTIONS_SQL = f"""
WITH {_cleaned_full_sql()}, {_TEXT_LONG_SQL},
d AS (SELECT DISTINCT upload_id, column_name, value FROM t WHERE value IS NOT NULL)
SELECT upload_id, column_name, value,
  row_number() OVER (PARTITION BY upload_id, column_name ORDER BY value COLLATE "C") AS position
FROM d
"""

HORIZONTAL_BAR_CHART_SQL = f"""
SELECT x, value, row_number() OVER (ORDER BY value ASC NULLS LAST, x) AS position
FROM (SELECT category AS x,
        CASE WHEN isnan(coalesce(sum(a), 0)) THEN NULL ELSE coalesce(sum(a), 0) END AS value
      FROM (SELECT category, {parse_sql('(' + strip_sql('amount_text') + ')')} AS a
            FROM (SELECT DISTINCT * FROM ledger_entries) l) p
      WHERE category IS NOT NULL GROUP BY category) g
"""


def _eligibility_sql() -> str:
    from chartprep.operators.profile import CHART_RULES

    rules = ", ".join(f"('{c}', '{s}', '{n}')" for c, s, n in CHART_RULES)
    return f"""
WITH ty AS ({COLUMN_TYPES_SQL}),
card AS ({COLUMN_CARDINALITY_SQL}),
p AS (SELECT ty.upload_id, ty.column_name, ty.role, card.n_distinct FROM ty
      LEFT JOIN card ON card.upload_id = ty.upload_id AND card.column_name = ty.column_name),
k AS (SELECT upload_id, column_name, 'N' AS need FROM p WHERE role = 'numeric'
      UNION ALL SELECT upload_id, column_name, 'S' FROM p WHERE role = 'categorical' AND n_distinct BETWEEN 2 AND 25
      UNION ALL SELECT upload_id, column_name, 'S3' FROM p WHERE role = 'categorical' AND n_distinct BETWEEN 2 AND 3
      UNION ALL SELECT upload_id, column_name, 'D' FROM p WHERE role = 'datetime' AND n_distinct BETWEEN 2 AND 25),
r(chart, slot, need) AS (VALUES {rules})
SELECT DISTINCT k.upload_id, r.chart, r.slot, k.column_name FROM k JOIN r ON r.need = k.need
"""


CHART_ELIGIBILITY_SQL = _eligibility_sql()
